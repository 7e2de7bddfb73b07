"""Whitened vectors and the matrix splitting behind them, compared with a dense eigenvalue solver."""

import numpy as np
import pytest

from martlake.llm import queries, whitening

VECTORS = "vec_id long, embedding array<float>, whitened int"


@pytest.mark.parametrize("values", [[5.0], [3, 1], [5, 3, 3, 3, 1, 1], [2, 1, 0, -1, -2], [4] * 6, [0] * 3, [10.0**-k for k in range(20)], range(1, 65)])
def test_spectrum(values):
    n = len(values)
    q = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    a = q * np.array(values, dtype=float) @ q.T
    a = (a + a.T) / 2
    got, vectors = whitening.spectrum(a)
    size = max(np.linalg.norm(a), 1e-300)
    assert np.abs(got - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-13 * size * n
    assert np.linalg.norm(vectors.T @ vectors - np.eye(n)) < 1e-12 and np.linalg.norm(a @ vectors - vectors * got) <= 1e-13 * size * n


def test_whitened_embeddings(spark, tmp_path):
    r = np.random.default_rng(3)
    x = (r.normal(size=(400, 12)) @ r.normal(size=(12, 12)) / 5).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(7, x[7].tolist(), 0), (None, [0.0] * 12, 0)]
    odd = [(900, None, 0), (901, [None] + [1.0] * 11, 0), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0), (904, [1.0, 2.0], 0), (905, [], 0)]
    spark.createDataFrame(rows + odd, VECTORS).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    grid = np.floor(1024 * np.array([v for _, v, _ in rows], dtype=np.float32).astype(float)) + 100_000
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (grid - grid.mean(axis=0)) @ vectors / np.sqrt(values)
    assert len(found) == 8 * len(rows) and {f.n for f in found} == {len(rows)} and max(f.identity_error for f in found) < 1e-9
    own = {(f.vec_id, f.component): f for f in found}
    sign = [np.sign(own[0, c + 1].whitened * white[0, c]) for c in range(8)]
    for k, (i, _, _) in enumerate(rows):
        away = sum((len(rows) * int(v) - int(t)) ** 2 for v, t in zip(grid[k], grid.sum(axis=0)))
        for c in range(8):
            f = own[i, c + 1]
            assert f.whitened == pytest.approx(sign[c] * white[k, c], abs=1e-8) and f.deviation == away
            assert f.explained == pytest.approx(values[c] / values.sum(), rel=1e-10)


def test_few_and_extreme_vectors(spark):
    frame = lambda rows: whitening.usable(spark.createDataFrame(rows, VECTORS)).select("vec_id", whitening.on_grid("embedding").alias("x"))
    for rows in ([], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0)] * 5):
        model = whitening.fit(frame(rows), "x")
        assert model.n == len(rows) and len(model.explained) == 0
        assert [(list(r.whitened), r.deviation) for r in whitening.whiten(frame(rows), "x", model).collect()] == [([], 0)] * len(rows)
    rows = frame([(1, [3e38, 0.0], 0), (2, [0.0, 1.0], 0), (3, [0.5, 0.0], 0)])
    assert [r.deviation for r in whitening.whiten(rows, "x", whitening.fit(rows, "x")).orderBy("vec_id").collect()] == [None] * 3
