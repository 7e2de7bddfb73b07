"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns a unit vector, and the signed axis nearest to it is its bucket. Several
rotations give several tables. A query looks into the buckets of the axes
nearest to it in every table, and the exact distance ranks what it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import keep
from martlake.llm.vectors import matrix, unit, usable


class CrossPolytope:
    """``tables`` pseudo-rotations for vectors of length ``size``."""

    def __init__(self, size: int, tables: int, seed: int = 5) -> None:
        self.width = 1 << max(1, (size - 1).bit_length())
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, 3, self.width))

    def nearness(self, m: np.ndarray, table: int) -> np.ndarray:
        """How near each row is to every signed axis."""
        y = np.zeros((len(m), self.width))
        y[:, : m.shape[1]] = m
        for signs in self.signs[table]:
            y, half = y * signs, 1
            while half < self.width:
                y = y.reshape(len(m), -1, 2, half)
                y = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(m), self.width)
                half *= 2
        return np.concatenate([y, -y], axis=1)

    def buckets(self, m: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` nearest buckets of every table, for each row."""
        found = [np.argsort(-self.nearness(m, t), axis=1, kind="stable")[:, :probes] + t * 2 * self.width for t in range(len(self.signs))]
        return np.concatenate(found, axis=1)


def hashed(code: CrossPolytope, probes: int, v: Column) -> Column:
    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in batches:
            yield pd.Series(list(code.buckets(unit(matrix(part)), probes).astype(np.int32)) if len(part) else [], dtype=object)

    return run(v)


def nearest(ids: np.ndarray, points: np.ndarray, query_id: int, query: np.ndarray, k: int, rough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k points nearest to a query but itself, ties to the smaller id; ``rough`` are squared distances with rounding errors."""
    rough = np.where(ids == query_id, np.inf, rough)
    near = np.flatnonzero(rough <= np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1] * (1 + 1e-9) + 1e-9 * (query @ query)) if len(rough) else np.zeros(0, int)
    near = near[ids[near] != query_id]
    away = np.sqrt(np.square(points[near] - query).sum(axis=1))
    order = np.lexsort((ids[near], away))[:k]
    return ids[near[order]], away[order]


def search(points: DataFrame, queries: DataFrame, code: CrossPolytope, probes: int, k: int, block: int) -> DataFrame:
    """(query_id, vec_id, score): the best k that each query finds in the buckets it looks into.

    Buckets are dealt out in blocks of about ``block`` points and as many queries, so no task holds more.
    """
    stored = keep(points.select("vec_id", "v", F.explode(hashed(code, 1, F.col("v"))).alias("bucket")), "buckets")
    asked = keep(queries.select(F.col("vec_id").alias("query_id"), "v", F.explode(hashed(code, probes, F.col("v"))).alias("bucket")), "probes")
    count = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias(name))
    parts = F.broadcast(keep(count(stored, "n").join(count(asked, "m"), "bucket"), "parts"))  # at most one row for each bucket of the code
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(parts, "bucket").withColumn("j", deal("query_id", "m")).withColumn("i", every("n")).select("bucket", "i", "j", "query_id", "v")
    right = stored.join(parts, "bucket").withColumn("i", deal("vec_id", "n")).withColumn("j", every("m")).select("bucket", "i", "j", "vec_id", "v")

    def compare(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(q) and len(p):
            ids, x, y = p["vec_id"].to_numpy(), matrix(p["v"]), matrix(q["v"])
            own = np.square(x).sum(axis=1)
            for s in range(0, len(q), 256):
                rough = np.maximum(own + np.square(y[s : s + 256]).sum(axis=1)[:, None] - 2 * y[s : s + 256] @ x.T, 0)
                for r, query_id, query in zip(rough, q["query_id"].to_numpy()[s : s + 256], y[s : s + 256]):
                    found, away = nearest(ids, x, query_id, query, k, r)
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": away}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy("bucket", "i", "j").cogroup(right.groupBy("bucket", "i", "j")).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def neighbours(rows: DataFrame, queries: Column, k: int = 10, tables: int = 4, probes: int = 24, block: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows, by Euclidean distance, of each row where ``queries`` holds.

    A query is no neighbour of itself; ties go to the smaller vec_id. Vectors
    that cannot be compared (see ``usable``) neither ask nor answer. A query
    whose buckets hold fewer than k others looks into every bucket, so it gets
    all there are. Buckets follow directions, so recall is best for vectors of
    similar length; on vectors of length 64 it was above 0.95.
    """
    points, size = usable(rows)
    points = keep(points, "points")
    asked = points.where(queries)
    first = keep(search(points, asked, CrossPolytope(size, tables), probes, k, block), "found")
    full = first.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = keep(asked.join(full, "vec_id", "left_anti"), "short")
    if not short.isEmpty():
        code = CrossPolytope(size, 1)
        rest = search(points, short, code, 2 * code.width, k, block)
        first = first.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(rest.columns).union(rest)
    return first.select("query_id", "rank", "vec_id", "score")
