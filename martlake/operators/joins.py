"""Joins that stay balanced when one key holds a large share of the rows, and that find the rows of given keys in a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``per_key``, a side grouped or deduplicated by ``key``.

    Adaptive execution splits a dominant key only between two fresh shuffles,
    and a side just grouped by the join key brings its old one along. A hash of
    the key as second join column makes Spark shuffle that side again (one row
    per key, so little data), after which the dominant key's rows are spread
    over many tasks. Small sides are still broadcast.
    """
    left = rows.withColumn("_key_hash", F.xxhash64(key))
    right = per_key.withColumn("_key_hash", F.xxhash64(key))
    return left.join(right, [key, "_key_hash"], how).drop("_key_hash")


#: Up to so many keys are sent to all tasks as they are.
FEW = 100_000
#: Places that more keys are hashed to by :func:`_sifted`: 4 MB of bits, however many keys there are.
PLACES = 1 << 25


def _sifted(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``_may``, false only where the row's key is surely not in ``keys`` (one column).

    Every key sets one bit of a bitmap of fixed size, which all tasks get, so
    that a large table needs no shuffle to leave out most of its rows.
    """
    place = F.pmod(F.xxhash64(F.col(keys.columns[0]).cast("string")), F.lit(PLACES))
    bits = keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("long")
    return rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket", "left").withColumn(
        "_may", F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False)))


def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, which has one column and is read several times."""
    if keys.count() <= FEW:
        return rows.join(F.broadcast(keys), keys.columns[0], "left_semi").select(rows.columns)
    # an inner join, as Spark would move a semi join below the sifting
    return _sifted(rows, keys).where("_may").join(keys.distinct(), keys.columns[0]).select(rows.columns)


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is not in ``keys`` or NULL. ``keys`` has one column and is read several times."""
    if keys.count() <= FEW:
        return rows.join(F.broadcast(keys), keys.columns[0], "left_anti").select(rows.columns)
    sifted = _sifted(rows, keys)
    found = keys.distinct().withColumn("_found", F.lit(True))
    unsure = sifted.where("_may").join(found, keys.columns[0], "left").where(F.col("_found").isNull())
    return sifted.where(~F.col("_may")).select(rows.columns).union(unsure.select(rows.columns))
