"""Vectors, URLs, archives, mixing and packing, on small tables built here."""

import gzip
import hashlib
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import archives, cap_filters, mixing, neighbours, packing, urls

VECTORS = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1), (904, [1.0, 2.0], 1)]


def clustered(seed=0):
    r = np.random.default_rng(seed)
    x = [r.normal(size=16) for _ in range(60)]
    x += [x[0] + r.normal(size=16) * 0.05 for _ in range(80)] + [x[1] + r.normal(size=16) * 0.3 for _ in range(30)] + [x[2]] * 20 + [x[3] * 5]
    return np.array(x, dtype=np.float32).astype(np.float64)


def test_links_equal_those_of_all_pairs(spark):
    x = clustered()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.array([group[near[i]].min() for i in range(len(x))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cap_filters.linked(spark.createDataFrame(rows, VECTORS)).collect()}
    assert found == {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(x))} | {r[0]: (0, r[0]) for r in ODD}


def test_nearest_neighbours(spark):
    x = clustered(1)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD
    found = neighbours.neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for q in range(0, len(x), 10):
        away = np.sqrt(np.square(x - x[q]).sum(axis=1))
        away[q] = np.inf
        best = np.lexsort((np.arange(len(x)), away))[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(away[i], rel=1e-12) for _, i, score in own)
        hits += len({r[1] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(x), 10))


def test_few_vectors_find_each_other(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [-1.0, 0.0], 0), (2, [0.0, 3.0], 0)]
    found = neighbours.neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
    assert [(r["rank"], r["vec_id"]) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2)]
    empty = spark.createDataFrame([], VECTORS)
    assert neighbours.neighbours(empty, F.lit(True)).count() == cap_filters.linked(empty).count() == 0


def test_url_rules_and_models(spark):
    rows = [("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"), ("http://net/x", "net", "/x", "net/", "block"),
            ("https://b.org/fr/1", "b.org", "/fr/1", "org/fr/", "allow"), ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
            ("http://notnet/x", "notnet", "/x", None, None), ("http://u.net", "u.net", "", None, None), (None, "", "", None, None), ("no host", "", "", None, None), ("", "", "", None, None)]
    rows += [(f"http://good{i}.org/fr/story{i}", None, None, "org/fr/", "allow") for i in range(60)] + [(f"http://cheap{i}.net/buy-pills{i}", None, None, "net/", "block") for i in range(60)]
    rows += [(f"http://good{i}.org/story", None, None, None, "allow") for i in range(9)] + [(f"http://cheap{i}.com/buy-pills", None, None, None, "block") for i in range(9)]
    pages = spark.createDataFrame([(i, r[0], "host") for i, r in enumerate(rows)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in urls.judge(pages, ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(rows):
        assert found[i]["rule"] == rule and found[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])
        assert host is None or (found[i]["host"], found[i]["path"]) == (host, path)


def test_markov_probabilities_sum_to_one():
    p = urls.markov(np.random.default_rng(0).integers(0, 3, size=(4, 4, 4)))
    assert p.sum(axis=-1) == pytest.approx(np.ones((4, 4)))


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 700
    pages = [(1, "http://a/1", big), (2, "http://a/2", big), (3, None, "short"), (4, "http://a/4", "short"), (5, "x\r\ny", None), (6, "http://a/" + "6" * 70_000, ""), (7, "http://a/7", "line\r\n\r\nWARC/1.1\r\n" * 900), (-8, "http://a/8", big)]
    written = archives.write(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/warc", "2024-01-01T00:00:00Z", chunk=1000)
    parts = archives.read(written, size=1000).collect()
    for i, url, html in pages:
        payload = (html or "").encode()
        own = sorted((r for r in parts if r["page_id"] == i), key=lambda r: r["chunk"])
        assert own[-1]["last"] and own[-1]["payload_bytes"] == len(payload) and own[-1]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        revisit = html == big and i != 2
        assert own[-1]["uri"] == re.sub(r"\s", "", url or "")
        assert (own[-1]["record_type"], own[-1]["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert revisit or b"".join(r["data"] for r in own) == payload
        assert all(len(r["data"] or b"") <= 1000 for r in own)
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path, "warc").glob("*.warc.gz"))
    assert len(re.findall(rb"WARC-Record-ID: ", raw)) == len(pages)


def test_archives_keep_every_payload_of_a_repeated_page(spark, tmp_path):
    pages = [(1, "http://a/1", "x" * 1500), (1, "http://a/1", "y" * 1500), (2, "http://a/2", "x" * 1500)]
    written = archives.write(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/warc", "2024-01-01T00:00:00Z")
    found = sorted((r["page_id"], r["record_type"], r["refers_to"] or 0, bytes(r["data"] or b"")[:1]) for r in archives.read(written).collect())
    assert found == [(1, "response", 0, b"y"), (1, "revisit", 2, b""), (2, "response", 0, b"x")]


@pytest.mark.parametrize("seed", range(6))
def test_budget_is_met_as_well_as_possible(seed):
    r = np.random.default_rng(seed)
    size, count = np.unique(r.integers(3, 40, 12)), None
    count = r.integers(1, 5, len(size))
    budget = int(r.integers(0, (size * count).sum() + 20))
    sums = {0}
    for s, n in zip(size.tolist(), count.tolist()):
        sums = {x + k * s for x in sums for k in range(n + 1)}
    take = mixing.fit_budget(size, count, budget)
    assert np.all((take >= 0) & (take <= count))
    assert budget - int((take * size).sum()) <= budget - max(x for x in sums if x <= budget) + size[0]


def test_mixture(spark):
    rows = [(i, "w " * (i % 7), s, 0) for i, s in enumerate(["a"] * 200 + ["b"] * 40 + ["é"] * 60 + [None] * 30)] + [(1000, None, "a", 0), (1001, "a b c", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix(docs, (3, 1, 2), 1.5).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows) and {r["copies"] for r in found} <= {0, 1, 2}
    source, total = {r[0]: r[2] for r in rows}, sum(r["size"] for r in found)
    limit = {s: 2 * sum(r["size"] for r in found if source[r["doc_id"]] == s) for s in ("a", "b", "é", None)}
    weight, target, left, open_ = dict(zip(("a", "b", "é", None), (3, 1, 2, 3))), {}, 1.5 * total, {"a", "b", "é", None}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > limit[s]}
        target |= {s: limit[s] for s in full} if full else {s: share * weight[s] for s in open_}
        left, open_ = left - sum(limit[s] for s in full), open_ - full if full else set()
    for s in target:
        own = [r for r in found if source[r["doc_id"]] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(target[s], abs=2)
    again = mixing.mix(docs.repartition(5), (3, 1, 2), 1.5).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in found}
    assert mixing.mix(docs.limit(0), (3, 1, 2), 1.5).count() == 0


def test_packing_holds_every_token_once(spark):
    lengths = [0, None, 1, 512, 513, 8192, 8193, 40000, *range(1, 900, 3)]
    docs = spark.createDataFrame([(i, n, 1) for i, n in enumerate(lengths)] + [(3, 512, 1)], "doc_id long, n long, piece int")
    found = packing.pack(docs, F.col("n")).collect()
    assert sum(r["tokens"] for r in found) == sum(n or 0 for n in lengths) + 512
    for i, n in enumerate(lengths):
        own = sorted((r["start"], r["tokens"]) for r in found if r["doc_id"] == i and i != 3)
        assert i == 3 or [s for s, _ in own] == [sum(t for _, t in own[:k]) for k in range(len(own))] and sum(t for _, t in own) == (n or 0)
    bins = {}
    for r in found:
        bins.setdefault((r["sequence_id"], r["capacity"]), []).append((r["position"], r["tokens"]))
    for (_, capacity), parts in bins.items():
        parts.sort()
        assert [p for p, _ in parts] == [sum(t for _, t in parts[:k]) for k in range(len(parts))]
        used = sum(t for _, t in parts)
        assert capacity == min(s for s in (512, 1024, 2048, 4096, 8192) if s >= used)
    assert len({s for s, _ in bins}) == len(bins)
    assert sum(r["tokens"] for r in found) > 0.95 * sum(c for _, c in bins)
    assert packing.pack(docs.limit(0), F.col("n")).count() == 0
