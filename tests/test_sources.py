import datetime as dt
import os
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from martlake.sources import files

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _png(width, height, rgb_rows, color=2, filter_type=0, depth=8, interlace=0):
    kinds = filter_type if isinstance(filter_type, list) else [filter_type] * len(rgb_rows)
    raw = b"".join(bytes([k]) + bytes(r) for k, r in zip(kinds, rgb_rows))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(
            ">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth,
                                                               color, 0, 0, interlace))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_partition_replace_leaves_other_partitions(spark, scratch_dir):
    df = spark.createDataFrame([("a", "2022-01"), ("b", "2022-01"), ("c", "2022-02")],
                               "v string, month string")
    path = os.path.join(scratch_dir, "by_month")
    files.write_parquet(df, path, partition_by=["month"])
    files.replace_partition(spark.createDataFrame([("d", "2022-02")], "v string, month string"), path, "month", "2022-02")
    back = sorted((r.v, r.month) for r in files.read_parquet(spark, path).collect())
    assert back == [("a", "2022-01"), ("b", "2022-01"), ("d", "2022-02")]
    assert files.read_parquet(spark, path).filter("month = '2022-01'").count() == 2
    files.replace_partition(df.limit(0), path, "month", "2022-02")
    assert sorted(r.v for r in files.read_parquet(spark, path).collect()) == ["a", "b"]
