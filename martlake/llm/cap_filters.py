"""Near-duplicate embeddings by spherical-cap filters.

A large set of directions is built as a product code: one of a few random unit
vectors for each of four blocks of a randomly rotated space. Because of that
structure the directions a vector points to most strongly, the caps it lies
in, are listed without trying all of them. Vectors at a small angle share
caps; a join on the caps brings them together and their exact cosine decides.

Large groups of close vectors are first gathered into balls so small that any
two members are linked. Balls are then compared as one, so a group of copies
costs time in proportion to its size, not to its number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.components import components
from martlake.session import keep
from martlake.llm.vectors import matrix, unit, usable

BLOCKS = 4


class CapCode:
    """Random product codes for vectors of length ``size``, one for each of ``codes`` rotations.

    A vector is listed in the ``caps`` strongest directions of each code. With
    the values given here, two vectors of length 64 at cosine 0.9 share a cap
    with a probability above 0.999, and closer ones more surely.
    """

    def __init__(self, size: int, caps: int = 50, codes: int = 3, seed: int = 17) -> None:
        r = np.random.default_rng(seed)
        width = max(16, -(-size // BLOCKS) * BLOCKS)
        words = min(64, width)
        self.size, self.words, self.caps = size, words, caps
        self.turn = [np.linalg.qr(r.normal(size=(width, width)))[0][:size] for _ in range(codes)]
        self.code = unit(r.normal(size=(codes * BLOCKS * words, width // BLOCKS))).reshape(codes, BLOCKS, words, -1)

    def match(self, m: np.ndarray, k: int) -> np.ndarray:
        """Inner products with each word of each block of code k."""
        return np.einsum("bwd,nbd->nbw", self.code[k], (m @ self.turn[k]).reshape(len(m), BLOCKS, -1), optimize=True)

    def listed(self, m: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The caps of each unit vector, and for each code the one direction it points to most."""
        square, caps = self.words**2, [[] for _ in m]
        strongest = np.zeros((len(m), len(self.turn)), dtype=np.int64)
        for k in range(len(self.turn)):
            match = self.match(m, k)
            for i, s in enumerate(match):
                one, two = (s[0][:, None] + s[1]).ravel(), (s[2][:, None] + s[3]).ravel()
                a, b = (np.argpartition(-x, self.caps)[: self.caps] for x in (one, two))
                best = np.argpartition(-(one[a][:, None] + two[b]).ravel(), self.caps)[: self.caps]
                caps[i].append((k * square + a[best // self.caps]) * square + b[best % self.caps])
            strongest[:, k] = match.argmax(axis=2) @ self.words ** np.arange(BLOCKS)
        return [np.concatenate(c) for c in caps], strongest


@F.pandas_udf(T.DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of two vectors in double precision."""
    return pd.Series(np.einsum("nd,nd->n", unit(matrix(a)), unit(matrix(b))) if len(a) else np.zeros(0))


def balls(rows: DataFrame, codes: int, most: float) -> DataFrame:
    """(one, ball, angle): vectors near the smallest of those that share their strongest direction, for each code in turn.

    No member is further than ``most`` radians from the vector that names the ball.
    """
    found = None
    for k in range(codes):
        free = rows.select("one", "v", F.col("strongest")[k].alias("key"))
        if found is not None:
            free = keep(free.join(found, "one", "left_anti"), "free")
        heads = keep(free.groupBy("key").agg(F.min_by(F.struct("one", "v"), "one").alias("head"), F.count("*").alias("n")).where("n > 1").select("key", "head"), "heads")
        near = (free.join(heads, "key").select("one", F.col("head.one").alias("ball"), F.acos(F.least(F.lit(1.0), cosine("v", F.col("head.v")))).alias("angle"))
                .where(F.col("angle") <= most))
        found = keep(near if found is None else found.union(near), "balls")
    return found


def linked(rows: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding).

    Two vectors are linked when their cosine is at least ``least``; n_links
    counts the others linked to a vector directly, component_id is the
    smallest vec_id it reaches over links. Vectors that cannot be compared
    (see ``usable``) have no links and their own vec_id as component; rows
    without vec_id are left out.
    """
    limit = math.acos(least)
    every = rows.where(F.col("vec_id").isNotNull()).select("vec_id").distinct()
    valid, size = usable(rows)
    code = CapCode(size)

    @F.pandas_udf("caps array<bigint>, strongest array<bigint>")
    def listed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for v in batches:
            caps, strongest = code.listed(unit(matrix(v))) if len(v) else ([], [])
            yield pd.DataFrame({"caps": caps, "strongest": list(strongest)})

    same = [F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("g")]
    valid = keep(valid.select("vec_id", "v", *same), "vectors")
    distinct = keep(valid.groupBy("h", "g").agg(F.min("vec_id").alias("one"), F.min_by("v", "vec_id").alias("v"), F.count("*").alias("copies")), "distinct")
    listing = keep(distinct.select("h", "g", "one", "v", "copies", listed("v").alias("x")).select("h", "g", "one", "v", "copies", "x.*"), "caps")

    near = balls(listing, len(code.turn), 0.45 * limit)
    members = keep(listing.join(near, "one", "left").withColumn("ball", F.coalesce("ball", "one")).withColumn("angle", F.coalesce("angle", F.lit(0.0))), "members")
    size_of = members.groupBy("ball").agg(F.max("angle").alias("radius"), F.sum("copies").alias("n"))
    centres = keep(members.where("ball = one").select("ball", "v").join(size_of, "ball"), "centres")

    caps = keep(members.select("ball", F.explode("caps").alias("cap")).distinct(), "shared")
    pairs = keep(caps.alias("x").join(caps.alias("y"), "cap").where("x.ball < y.ball").select(F.col("x.ball").alias("a"), F.col("y.ball").alias("b")).distinct(), "pairs")
    side = lambda s: centres.select(*[F.col(c).alias(d) for c, d in zip(("ball", "v", "radius", "n"), (s, f"v_{s}", f"r_{s}", f"n_{s}"))])
    gap, reach = F.acos(F.least(F.lit(1.0), cosine("v_a", "v_b"))), F.col("r_a") + F.col("r_b")
    judged = keep(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", gap.alias("gap"), reach.alias("reach"))
                  .where(F.col("gap") <= F.col("reach") + limit + 1e-6), "judged")
    whole = judged.where(F.col("gap") + F.col("reach") < limit - 1e-6)
    some = judged.where(F.col("gap") + F.col("reach") >= limit - 1e-6).select("a", "b")
    member = lambda s: members.select(*[F.col(c).alias(d) for c, d in zip(("ball", "one", "v", "copies"), (s, f"one_{s}", f"v_{s}", f"n_{s}"))])
    single = keep(some.join(member("a"), "a").join(member("b"), "b").where(cosine("v_a", "v_b") >= least).select("a", "b", "one_a", "one_b", "n_a", "n_b"), "links")

    by_ball = whole.select("a", F.col("n_b").alias("n")).union(whole.select("b", "n_a")).groupBy(F.col("a").alias("ball")).agg(F.sum("n").alias("by_ball"))
    by_one = single.select("one_a", F.col("n_b").alias("n")).union(single.select("one_b", "n_a")).groupBy(F.col("one_a").alias("one")).agg(F.sum("n").alias("by_one"))
    groups = components(whole.select("a", "b").union(single.select("a", "b"))).toDF("ball", "component")
    zero = lambda name: F.coalesce(name, F.lit(0))
    told = keep(members.select("h", "g", "one", "ball").join(centres.select("ball", "n"), "ball").join(by_ball, "ball", "left").join(by_one, "one", "left").join(groups, "ball", "left")
                .select("h", "g", (F.col("n") - 1 + zero("by_ball") + zero("by_one")).alias("n_links"), F.coalesce("component", "ball").alias("component_id")), "told")
    found = valid.select("vec_id", "h", "g").join(told, ["h", "g"]).select("vec_id", "n_links", "component_id")
    return every.join(found, "vec_id", "left").select("vec_id", zero("n_links").cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
