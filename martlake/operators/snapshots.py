"""Row and schema changes on versioned lake tables, and reading old versions.

Every change is a new table version written through :class:`Lake`: update and
delete rewrite the rows into a fresh data folder (the folder being read is
never overwritten), adding a column records a wider schema over the same
files (existing rows read NULL), and insert appends a checked batch of rows.
Older versions stay readable by number or by time.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.session import keep, run_concurrently
from martlake.sources.lake import Lake


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_where(lake: Lake, layer: str, name: str, condition: Column,
                 assignments: dict[str, object],
                 committed_at: _dt.datetime | None = None) -> int:
    """Set columns on rows where ``condition`` is true; returns the new version.

    All assignments are evaluated against the old row (one projection), and
    rows where the condition is NULL are left unchanged.
    """
    df = lake.read(layer, name)
    hit = F.coalesce(condition, F.lit(False))
    cols = [F.when(hit, _value(assignments[c]).cast(df.schema[c].dataType))
            .otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns]
    return lake.write(df.select(*cols), layer, name, operation="update",
                      committed_at=committed_at).version


def delete_where(lake: Lake, layer: str, name: str, condition: Column,
                 committed_at: _dt.datetime | None = None) -> int:
    """Remove rows where ``condition`` is true (NULL keeps the row); returns the new version."""
    df = lake.read(layer, name)
    kept = df.filter(~F.coalesce(condition, F.lit(False)))
    return lake.write(kept, layer, name, operation="delete", committed_at=committed_at).version


def add_column(lake: Lake, layer: str, name: str, column: str, data_type: T.DataType,
               committed_at: _dt.datetime | None = None) -> int:
    """Add a nullable column at the end; existing rows read NULL. No data file is rewritten."""
    schema = lake.schema(layer, name)
    if column in schema.fieldNames():
        raise ValueError(f"{layer}.{name} already has a column {column!r}")
    wider = T.StructType(schema.fields + [T.StructField(column, data_type, True)])
    return lake.replace_schema(layer, name, wider, operation="add_column",
                               committed_at=committed_at)


_ACCEPTS: dict[type, tuple[type, ...]] = {
    T.StringType: (str,),
    T.IntegerType: (int,), T.LongType: (int,), T.ShortType: (int,), T.ByteType: (int,),
    T.DoubleType: (float, int), T.FloatType: (float, int),
    T.BooleanType: (bool,), T.DateType: (_dt.date,), T.TimestampType: (_dt.datetime,),
    T.DecimalType: (decimal.Decimal, int),
    T.BinaryType: (bytes, bytearray),
}


def check_rows(schema: T.StructType, rows: Sequence[Sequence[object]]) -> None:
    """Reject rows whose arity or value types do not match the table (values by position)."""
    for i, row in enumerate(rows):
        if len(row) != len(schema.fields):
            raise ValueError(f"row {i} has {len(row)} values; the table has "
                             f"{len(schema.fields)} columns")
        for v, f in zip(row, schema.fields):
            if v is None:
                continue
            ok = _ACCEPTS.get(type(f.dataType))
            bad_bool = isinstance(v, bool) and not isinstance(f.dataType, T.BooleanType)
            if ok is None or not isinstance(v, ok) or bad_bool:
                raise TypeError(f"row {i}: value {v!r} does not fit column {f.name} "
                                f"({f.dataType.simpleString()})")


def insert_checked(lake: Lake, layer: str, name: str, rows: Sequence[Sequence[object]],
                   committed_at: _dt.datetime | None = None) -> int:
    """Insert rows by position after checking arity and types; returns the new version.

    A rejected batch raises before anything is written, so no version appears.
    """
    schema = lake.schema(layer, name)
    check_rows(schema, rows)
    batch = lake.spark.createDataFrame([tuple(r) for r in rows], schema)
    return lake.write(batch, layer, name, mode="incremental", operation="insert",
                      committed_at=committed_at).version


def merge(lake: Lake, layer: str, name: str, delivery: DataFrame, key: str) -> int:
    """Take over changed and new rows by ``key``; returns the new version.

    A row whose key is delivered gets all values of the delivered row, a
    delivered row with a new key is added, and all others stay. Only files that
    hold delivered keys are rewritten. Exact repeats in a delivery count once, so merging
    it again changes no row. A delivery with other columns than the
    table, without a key somewhere or with two different rows for one key
    raises ValueError before anything is written.
    """
    wanted, given = lake.schema(layer, name), dict(delivery.dtypes)
    if given != {f.name: f.dataType.simpleString() for f in wanted.fields}:
        raise ValueError(f"columns of the delivery differ from {layer}.{name}: {delivery.schema.simpleString()} vs {wanted.simpleString()}")
    rows = keep(delivery.select(wanted.names).distinct(), "delivery")
    bad = rows.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).first()
    if bad:
        raise ValueError(f"delivery for {layer}.{name} has {bad['count']} different rows for {key} {bad[key]!r}")
    lake.replace_keys(rows, layer, name, key, rows.select(key), uuid.uuid4().hex)
    return lake.version(layer, name)


def history(lake: Lake, layer: str, name: str) -> DataFrame:
    """version, committed_at, operation and row_count of every version."""
    return lake.history(layer, name)


def version_as_of(lake: Lake, layer: str, name: str, version: int) -> DataFrame:
    return lake.read(layer, name, version=version)


def timestamp_as_of(lake: Lake, layer: str, name: str, when: _dt.datetime) -> DataFrame:
    """The latest version committed at or before ``when`` (an error if none is)."""
    return lake.read(layer, name, as_of=when)


def version_changes(lake: Lake, layer: str, name: str) -> DataFrame:
    """Per version: operation, rows, columns, rows added and rows removed versus the previous one.

    Rows are compared as multisets over the columns both versions share, so
    adding a column changes no rows: one grouping nets the copies of each row
    in the two versions and gives both counts. The comparisons of
    successive versions are independent and run as concurrent Spark jobs.
    """
    log = lake.history(layer, name).collect()
    frames = [lake.read(layer, name, version=e.version) for e in log]

    def diff(i: int) -> tuple:
        entry, cur = log[i], frames[i]
        if i == 0:
            changed, removed = cur.count(), 0
        else:
            prev = frames[i - 1]
            common = [c for c in cur.columns if c in prev.columns]
            both = cur.select(*common, F.lit(1).alias("_n")).union(prev.select(*common, F.lit(-1)))
            net = both.groupBy(*common).agg(F.sum("_n").alias("_n"))
            changed, removed = net.agg(F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)),
                                       F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0))).first()
        return (entry.version, entry.operation, entry.row_count, len(cur.columns),
                changed, removed)

    out = run_concurrently([(lambda i=i: diff(i)) for i in range(len(log))])
    return lake.spark.createDataFrame(
        out, "version bigint, operation string, row_count bigint, column_count int, "
             "changed_rows bigint, removed_rows bigint")
