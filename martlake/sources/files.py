"""Plain paths: Parquet tables at layer/schema/table, partition rewrites, and single files opened inside tasks."""

from __future__ import annotations

import re

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def table_location(root: str, layer: str, schema: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{schema}/{table}"


def opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The pyarrow file system of a URI as Spark writes it (``s3a://``, ``hdfs://``, ``file:/`` or a plain path) and the path in it."""
    uri = re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", path))
    return pyarrow.fs.FileSystem.from_uri(uri)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a frame as Parquet at ``path``, replacing what an earlier write put there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the rows of the partition ``column`` = ``value`` by those of ``df``, also if it has none.

    The other partitions stay untouched.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Expected-result SQL (DuckDB) over the landed tables: what the two Parquet queries read back.
PARQUET_ROUNDTRIP_SQL = "SELECT * FROM order_items"
PARQUET_PARTITION_WRITE_SQL = """
WITH p AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month FROM purchases),
latest AS (SELECT max(purchase_month) AS m FROM p)
SELECT p.* FROM p, latest
WHERE p.purchase_month IS DISTINCT FROM latest.m OR p.order_status = 'delivered'
"""
