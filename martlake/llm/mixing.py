"""Mix sources to target weights by fitting each source's word budget exactly.

Whole passes over a source are taken first. What remains of its budget is met
with whole documents: they are counted by exact length, most of the budget is
dealt over the lengths in proportion, and a bounded-knapsack dynamic program
chooses how many more of each length close the rest. Which documents of a
length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import keep

#: Documents of one source and length are ranked within this many hash ranges.
RANGES = 256


def words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size).

    Sources take ``weights`` in turn, by code point, NULL last, and share
    ``budget`` times all sizes. A target stops at ``most`` times its source's
    size; the excess goes to the others by weight. With the sources in the order
    in which they reach their limit, each in turn gives the share per unit of
    weight that spends the budget if all before it stop; the largest is the
    one at which all limits hold. One row stands for a source.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    filled = Window.orderBy("limit_share", "turn")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    each = (sources.withColumn("turn", F.row_number().over(every) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(most))).withColumn("limit_share", F.col("limit") / F.col("weight")))
    each = each.withColumn("share", (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                           / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    common = F.max("share").over(Window.partitionBy())
    return each.select("source", "source_size", F.least("limit", common * F.col("weight")).alias("target"))


def fit_budget(size: np.ndarray, count: np.ndarray, budget: int, reach: int = 1 << 16) -> np.ndarray:
    """How many of ``count`` documents of each ``size`` to take for a sum as near ``budget`` as can be found.

    Sizes are positive and rising. Each length first gives its share of the
    budget, rounded down; then the longest that fit are added until the rest is
    below ``reach``; the rest is closed by dynamic programming over the
    shortest lengths that together cover it, each in as many pieces as there
    are binary digits in its count.
    """
    total = int((size * count).sum())
    budget = int(min(max(budget, 0), total))
    take = count * budget // max(total, 1)
    left = budget - int((take * size).sum())
    for i in range(len(size) - 1, -1, -1):
        if left < reach:
            break
        more = min(int(count[i] - take[i]), (left - reach) // int(size[i]) + 1, left // int(size[i]))
        take[i] += more
        left -= more * int(size[i])
    pieces, covered = [], 0
    for i in range(len(size)):
        free, piece = int(count[i] - take[i]), 1
        if size[i] > left or covered > 4 * left + 4096:
            break
        while free > 0:
            n = min(piece, free, max(1, left // int(size[i])))
            pieces.append((i, n))
            covered += n * int(size[i])
            free, piece = free - n, piece * 2
            if covered > 4 * left + 4096:
                break
    within = (1 << (left + 1)) - 1
    sums = [1]
    for i, n in pieces:
        sums.append((sums[-1] | sums[-1] << n * int(size[i])) & within)
        if sums[-1] >> left & 1:
            break
    at = sums[-1].bit_length() - 1
    for (i, n), earlier in reversed(list(zip(pieces, sums[:-1]))):
        if not earlier >> at & 1:
            take[i] += n
            at -= n * int(size[i])
    return take


def mix(docs: DataFrame, weights: Sequence[float], budget: float, most: int = 2, seed: int = 0, size: Column | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Which documents a mixture takes, and how often.

    Returns doc_id, size (words, or the given column), source_size, target
    (both of the document's source) and copies, from 0 to ``most``; words taken are
    size x copies. Columns named in ``also`` are carried over. Every source's taken words come as near its target (see
    ``targets``) as its lengths allow. Documents without words are taken once
    if their source's target is above 0. NULL is a source of its own; rows
    that repeat a doc_id are taken alike but counted each. An empty table
    gives an empty mixture. Reruns agree.
    """
    rows = docs.select("doc_id", "source", (words(F.col("text")) if size is None else size).cast("long").alias("size"),
                       F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(RANGES)).alias("range"), *also)
    rows = keep(rows, "sizes")
    ranges = keep(rows.groupBy("source", "size", "range").agg(F.count("*").alias("n")), "ranges")
    lengths = ranges.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = keep(targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, budget, most), "targets")

    def plan(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size", ignore_index=True)
        whole = max(int(part["source_size"][0]), 1)
        target = int(round(part["target"][0]))
        passes = min(target // whole, most)
        some = part["size"].to_numpy() > 0
        extra = np.zeros(len(part), dtype=np.int64)
        if passes < most:
            extra[some] = fit_budget(part["size"].to_numpy()[some], part["n"].to_numpy()[some], target - passes * whole)
        return pd.DataFrame({"source": part["source"], "size": part["size"], "passes": np.where(some, passes, int(target > 0)), "extra": extra})

    same = F.col("l.source").eqNullSafe(F.col("s.source"))
    chosen = keep(lengths.alias("l").join(sources.alias("s"), same).select("l.*", "source_size", "target")
                  .groupBy("source").applyInPandas(plan, "source string, size long, passes long, extra long"), "chosen")
    earlier = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    how = keep(starts.alias("r").join(chosen.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.size") == F.col("c.size")))
               .join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
               .select("r.source", "r.size", "range", "before", "passes", "extra", "source_size", "target"), "choices")
    rank = Window.partitionBy("source", "size", "range").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    place = rows.withColumn("place", F.row_number().over(rank))
    return (place.alias("d").join(how.alias("h"), F.col("d.source").eqNullSafe(F.col("h.source")) & (F.col("d.size") == F.col("h.size")) & (F.col("d.range") == F.col("h.range")))
            .select("doc_id", "d.size", "source_size", "target", (F.col("passes") + (F.col("before") + F.col("place") <= F.col("extra")).cast("int")).alias("copies"), *also))
