"""Embedding whitening: coordinates in which the vectors have no correlation and unit variance.

Components are numbered by falling variance and come from the covariance matrix
by spectral divide and conquer. The polar factor of the matrix less a shift has
eigenvalue 1 where the matrix is above the shift and -1 where it is below, so it
gives the projectors on both invariant subspaces; each half is split again
until single directions are left. The polar factor is found by the
dynamically weighted Halley iteration (QDWH). Sums over the vectors are Spark
jobs; the matrix, whose size is the vectors' length, is split on the driver and the
small whitening matrix goes to every task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Where a vector's whole numbers end: beyond, they are cut to this size.
LIMIT = 2**40


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    one = np.eye(len(a))
    x = a / np.linalg.norm(a)
    least = EPS  # no singular value of x that matters is smaller
    for _ in range(20):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        up = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (up - 1) ** 2 / 4
        c = up + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, one]))[0]
        new = b / c * x + (up - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        new, least = (new + new.T) / 2, min(1.0, least * (up + b * square) / (1 + c * square))
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-10 and 1 - least < 1e-10:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if the matrix only scales."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    best = None
    # the mean lies between the eigenvalues; another shift is tried where one of them is too near
    for step in itertools.chain([0.0], (s * k / (n + 1) for k in range(1, n + 2) for s in (0.5, -0.5))):
        p = (polar(a - (mean + step * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(p))
        if not 0 < rank < n:
            continue
        mixed = np.random.default_rng(0).normal(size=(n, n))
        high = np.linalg.qr(p @ mixed[:, :rank])[0]
        low = mixed[:, rank:] - p @ mixed[:, rank:]
        low = np.linalg.qr(low - high @ (high.T @ low))[0]
        error = np.linalg.norm(high.T @ a @ low) + np.linalg.norm(high.T @ low) * np.linalg.norm(a)
        if best is None or error < best[0]:
            best = error, high, low
        if error <= 10 * n * EPS * np.linalg.norm(a):
            break
    return best and best[1:]


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    halves = split(a) if len(a) > 1 else None
    if halves is None:
        return np.diag(a).copy(), np.eye(len(a))
    parts = []
    for basis in halves:
        inner = basis.T @ a @ basis
        values, vectors = spectrum((inner + inner.T) / 2)
        parts.append((values, basis @ vectors))
    values, vectors = np.concatenate([v for v, _ in parts]), np.concatenate([v for _, v in parts], axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def sums(rows: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Number of rows and the sum in each dimension of a numeric array column, exact for whole numbers."""
    one = rows.select(F.posexplode(vector).alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"), F.count("*").alias("n")).orderBy("i").collect()
    return (one[0]["n"], np.array([r["x"] for r in one])) if one else (0, np.zeros(0))


def covariance(rows: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and covariance (divided by the number) of an array column, centred before multiplying.

    A task sends one matrix, and Spark adds them up by entry.
    """
    n, total = sums(rows, vector)
    centre = total / max(n, 1)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                off = np.stack(batch[vector].to_list()) - centre
                held += off.T @ off
        i, j = np.indices(held.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "x": held.ravel()})

    found = np.zeros((len(centre), len(centre)))
    if n:
        for r in rows.select(vector).mapInPandas(products, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toLocalIterator():
            found[r["i"], r["j"]] = r["x"] / n
    return n, total, found


def on_grid(vector: Column) -> Column:
    """Vector entries as whole 1024ths, moved up by 100,000."""
    far = F.lit(float(LIMIT))
    return F.transform(vector, lambda c: F.floor(F.greatest(-far, F.least(far, 1024 * c.cast("double")))) + 100_000)


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has no NULL or non-finite entry and is as long as most such vectors."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(fine & (F.size(vector) > 0))
    usual = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(vector) == usual["n"]) if usual else rows.limit(0)


@dataclass
class Whitening:
    """Centre and scaled components of a set of vectors; ``explained`` is each component's share of the variance."""

    n: int
    total: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray


def fit(rows: DataFrame, vector: str, most: int = 8) -> Whitening:
    """The ``most`` components of largest variance; directions without variance are left out."""
    n, total, cov = covariance(rows, vector)
    values, vectors = spectrum(cov)
    some = values[:most] > max(values.max(initial=0), 0) * len(cov) * EPS
    values, vectors = values[:most][some], vectors[:, :most][:, some]
    return Whitening(n, total, vectors / np.sqrt(values), values / max(np.trace(cov), EPS))


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of (n * x - total)**2 for every row of whole numbers, None beyond 64 bits."""
    rough = np.square(x.astype(float) * n - total.astype(float)).sum(axis=1)
    if rough.max(initial=0) < 2.0**62 and n * float(np.abs(x).max(initial=0)) < 2.0**62:
        return np.square(x * n - total).sum(axis=1).tolist()
    exact = lambda row: sum((int(v) * n - int(t)) ** 2 for v, t in zip(row, total))
    found = (exact(row) if r < 2.0**63.0 * 1.001 else 2**63 for row, r in zip(x, rough))
    return [v if v < 2**63 else None for v in found]


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, the whitened coordinates, and ``deviation``, the exact squared distance from the centre times n**2 (NULL beyond 64 bits)."""

    @F.pandas_udf("whitened array<double>, deviation long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.to_list()) if len(batch) else np.zeros((0, len(model.total)), dtype=np.int64)
            white = (x - model.total / model.n) @ model.matrix
            yield pd.DataFrame({"whitened": list(white), "deviation": pd.array(deviations(x, model.n, model.total), dtype="Int64")})

    return rows.withColumn("_white", run(vector)).select(*rows.columns, "_white.whitened", "_white.deviation")
