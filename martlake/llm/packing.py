"""Pack documents into training sequences of several permitted lengths.

Documents go, longest first, into the fullest open sequence with room for them.
When none has room a new one is opened at the length that costs least per
token it can expect to hold, given the shorter documents still to come. At the
end every sequence shrinks to the smallest permitted length for its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.session import keep


def best_fit(lengths: np.ndarray, sizes: Sequence[int], fixed_cost: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each item, and the final length of each sequence.

    ``lengths`` fall and none is above the largest of ``sizes``. A sequence
    costs its length plus ``fixed_cost``.
    """
    sizes = sorted(sizes)
    rest = np.concatenate([np.cumsum(lengths[::-1])[::-1], [0]])
    rising = -lengths
    where, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    free = 0
    for i, n in enumerate(lengths.tolist()):
        k = bisect_left(room, (n, 0))
        if k < len(room):
            left, at = room.pop(k)
        else:
            def cost(size: int) -> float:
                small = rest[max(i + 1, np.searchsorted(rising, n - size))] - free
                return (size + fixed_cost) / max(1, n + min(size - n, max(0, small)))

            left, at = min((s for s in sizes if s >= n), key=lambda s: (cost(s), s)), len(used)
            used.append(0)
            free += left
        where[i], offset[i] = at, used[at]
        used[at] += n
        free -= n
        insort(room, (left - n, at))
    return where, offset, np.array(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, dtype=np.int64)


def pack(docs: DataFrame, length: Column, sizes: Sequence[int] = (512, 1024, 2048, 4096, 8192), fixed_cost: float = 64, shard: int = 20_000) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    Returns doc_id, piece (from 0), start and tokens (the piece within the document),
    sequence_id, capacity (the sequence's final length) and position (where the
    piece begins in it). Documents longer than the largest size are cut into
    pieces of that size and a rest; every token is in exactly one piece.
    Documents of length 0 or NULL need no place and give no row; a repeated
    row is packed each time. Pieces are dealt at random into groups of about
    ``shard``, packed side by side, so a group has a bounded number of rows
    and at most a few part-filled sequences are lost to the split.
    """
    top = max(sizes)
    # pandas turns whole numbers beside a NULL into floats, which cannot hold every doc_id
    items = (docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), length.cast("long").alias("total")).where("total > 0")
             .select("doc_id", "unnamed", "total", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(top).cast("long"))).alias("piece", "start"))
             .select("doc_id", "unnamed", "piece", "start", F.least(F.col("total") - F.col("start"), F.lit(top)).alias("tokens")))
    items = keep(items, "pieces")
    groups = items.count() // shard + 1
    items = items.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["tokens", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        where, position, final = best_fit(part["tokens"].to_numpy(), sizes, fixed_cost)
        return part.assign(sequence_id=where * groups + part["group"], capacity=final[where], position=position).drop(columns="group")

    packed = items.groupBy("group").applyInPandas(run, "doc_id long, unnamed boolean, piece int, start long, tokens long, sequence_id long, capacity long, position long")
    return packed.withColumn("doc_id", F.when(~F.col("unnamed"), F.col("doc_id"))).drop("unnamed")
