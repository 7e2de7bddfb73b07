"""Layered lake tables: every version of a table is a list of Parquet folders.

A write puts its rows in a fresh folder under ``<root>/<layer>/<table>/data``
and then adds one row to the lake's history table, ``<root>/_history``. That row
says which folders make up the new version, so a write that stops half way
leaves a folder that no version names and readers keep the previous one.
Replacing, appending, reading an old version by number or time, and the history itself are plain
Parquet reads and writes.

After each write the table is also registered in the session catalog as a
view ``<layer>.<name>`` so it can be queried with SQL.

One writer per table is assumed, as in a nightly batch.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.operators.joins import only, without

#: One row per table version. ``parts`` are Parquet folders or files, named from the table's data folder.
PARTS = "array<struct<path:string,columns:array<string>>>"
HISTORY = f"version long, committed_at timestamp, operation string, load_id string, row_count long, schema string, parts {PARTS}"


@dataclass(frozen=True)
class WriteReport:
    """What one write produced, counted while writing (no second pass)."""

    layer: str
    table_name: str
    row_count: int
    column_count: int
    columns: tuple[str, ...]
    mode: str
    version: int
    metrics: dict | None = None


class TableNotFound(LookupError):
    """Raised when a layer table, version or point in time does not exist."""


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _shape(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


class Lake:
    """A set of layer tables rooted at one shared path (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # --------------------------------------------------------------- history
    def _history_path(self, layer: str, name: str) -> str:
        return f"{self.root}/_history/layer={layer}/table_name={name}"

    def versions(self, layer: str, name: str) -> DataFrame:
        """The history rows of one table (see ``HISTORY``)."""
        try:
            return self.spark.read.schema(HISTORY).parquet(self._history_path(layer, name))
        except AnalysisException as exc:
            raise TableNotFound(f"no table {layer}.{name} under {self.root}") from exc

    def all_versions(self) -> DataFrame:
        """The history rows of all tables, with their ``layer`` and ``table_name``."""
        return self.spark.read.schema(f"{HISTORY}, layer string, table_name string").parquet(f"{self.root}/_history")

    def history(self, layer: str, name: str) -> DataFrame:
        """Versions with commit time, operation and row count, as a DataFrame."""
        return self.versions(layer, name).select("version", "committed_at", "operation", "row_count").orderBy("version")

    def last(self, layer: str, name: str, where: Column | None = None):
        """The latest history row of a table that satisfies ``where``, or None."""
        try:
            rows = self.versions(layer, name)
        except TableNotFound:
            return None
        found = (rows if where is None else rows.where(where)).collect()
        return max(found, key=lambda r: r.version, default=None)

    def exists(self, layer: str, name: str) -> bool:
        return self.last(layer, name) is not None

    def _version(self, layer: str, name: str, version: int | None = None, as_of: _dt.datetime | None = None):
        where = F.lit(True)
        if version is not None:
            where = F.col("version") == version
        elif as_of is not None:
            where = F.col("committed_at") <= F.lit(as_of)
        found = self.last(layer, name, where)
        if found is None:
            raise TableNotFound(f"no table {layer}.{name}, or no such version of it, under {self.root}")
        return found

    def schema(self, layer: str, name: str, version: int | None = None) -> T.StructType:
        return T.StructType.fromJson(json.loads(self._version(layer, name, version).schema))

    def version(self, layer: str, name: str) -> int:
        return self._version(layer, name).version

    # ------------------------------------------------------------------ read
    def _load(self, layer: str, name: str, parts: list[str], schema: str) -> DataFrame:
        folder = f"{self.table_path(layer, name)}/data"
        return self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*(f"{folder}/{p}" for p in parts))

    def read(self, layer: str, name: str, version: int | None = None, as_of: _dt.datetime | None = None) -> DataFrame:
        """Read a table whole: the latest version, a version number, or as of a time."""
        found = self._version(layer, name, version, as_of)
        return self._load(layer, name, [p.path for p in found.parts], found.schema)

    # ----------------------------------------------------------------- write
    def _add_version(self, layer: str, name: str, previous, operation: str, load_id: str, row_count: int, schema: T.StructType,
                     parts: list[tuple[str, list[str]]], committed_at: _dt.datetime | None = None) -> int:
        version = 0 if previous is None else previous.version + 1
        # built from literals: a local Python row would start a Python worker for every write
        named = F.from_json(F.lit(json.dumps([{"path": path, "columns": list(columns)} for path, columns in parts])), PARTS)
        row = {"version": F.lit(version).cast("long"), "committed_at": F.lit(committed_at or _now()), "operation": F.lit(operation),
               "load_id": F.lit(load_id), "row_count": F.lit(int(row_count)).cast("long"), "schema": F.lit(schema.json()), "parts": named}
        self.spark.range(0, 1, 1, 1).select(*(c.alias(n) for n, c in row.items())).write.mode("append").parquet(self._history_path(layer, name))
        if self.register:
            self._register(layer, name, parts, schema)
        return version

    def _write_rows(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
                    metrics: list | None = None, helper_columns: list[str] | None = None) -> tuple[str, int, dict]:
        part = uuid.uuid4().hex
        obs = Observation(f"rows_{part}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("_rows"), *(metrics or [])).drop(*helper_columns or [])
        writer = observed.write.partitionBy(*partition_by) if partition_by else observed.write
        # ids are long hexadecimal texts, which zstd stores in about half the space of the default
        writer.option("compression", "zstd").parquet(f"{self.table_path(layer, name)}/data/{part}")
        values = dict(obs.get)
        return part, int(values.pop("_rows")), values

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "full",
              operation: str | None = None, committed_at: _dt.datetime | None = None,
              load_id: str | None = None, partition_by: list[str] | None = None,
              metrics: list | None = None, helper_columns: list[str] | None = None) -> WriteReport:
        """Write a table in mode ``full`` (replace) or ``incremental`` (append).

        Readers see the old rows until the write is whole. An incremental
        write appends exactly the given rows; its schema must equal the
        table's. Passing the same ``load_id`` again (for example when a
        stopped job is rerun) does not write the rows a second time.

        ``metrics`` are extra aggregate columns observed while the rows are
        written (``Dataset.observe``); they come back in the report without a
        second pass over the data; ``helper_columns`` are columns the metrics
        need that are dropped before writing. ``partition_by`` lays the data
        folder out in Hive-style partitions (only for full writes).
        """
        if mode not in ("full", "incremental"):
            raise ValueError(f"mode must be 'full' or 'incremental', not {mode!r}")
        if partition_by and mode == "incremental":
            raise ValueError("partitioned tables are written in full mode only")
        done = load_id and self.last(layer, name, F.col("load_id") == load_id)
        if done:
            columns = T.StructType.fromJson(json.loads(done.schema)).names
            return WriteReport(layer, name, done.row_count, len(columns), tuple(columns), mode, done.version)
        previous = self.last(layer, name)
        schema = df.drop(*helper_columns or []).schema
        appends = mode == "incremental" and previous is not None
        if appends:
            current = T.StructType.fromJson(json.loads(previous.schema))
            if _shape(current) != _shape(schema):
                raise ValueError(f"schema of rows appended to {layer}.{name} differs from the table: "
                                 f"{schema.simpleString()} vs {current.simpleString()}")
        part, rows, observed = self._write_rows(df, layer, name, partition_by, metrics, helper_columns)
        if partition_by:
            schema = T.StructType([f for f in schema.fields if f.name not in partition_by] + [schema[p] for p in partition_by])
        parts = (list(previous.parts) if appends else []) + [(part, schema.names)]
        operation = operation or ("append" if appends else "create" if previous is None else "overwrite")
        version = self._add_version(layer, name, previous, operation, load_id or part, rows + (previous.row_count if appends else 0),
                                    schema, parts, committed_at)
        return WriteReport(layer, name, rows, len(schema.names), tuple(schema.names), mode, version, observed)

    def replace_keys(self, rows: DataFrame, layer: str, name: str, key: str, keys: DataFrame, load_id: str) -> None:
        """Replace the table's rows whose ``key`` is in ``keys`` (one column of that name) by ``rows``.

        Only files that hold such rows are written anew, without them; all
        others are taken over. If there are none, this is an append. A ``load_id`` that the
        table already holds changes nothing.
        """
        if self.last(layer, name, F.col("load_id") == load_id):
            return
        previous = self._version(layer, name)
        table = self.read(layer, name)
        # a file's name from the data folder on, as in ``parts``
        inside = lambda path: F.element_at(F.split(path, f"/{name}/data/"), -1)
        located = table.select(key, inside(F.col("_metadata.file_path")).alias("file"))
        hit = only(located, keys).select("file").distinct()
        touched = {r.file: r["count"] for r in located.groupBy("file").count().join(hit, "file", "left_semi").collect()}
        parts = []
        for p in previous.parts:
            if any(f == p.path or f.startswith(f"{p.path}/") for f in touched):
                files = [f.split(f"/{name}/data/")[-1] for f in self._load(layer, name, [p.path], previous.schema).inputFiles()]
                parts += [(f, p.columns) for f in files if f not in touched]
            else:
                parts.append((p.path, p.columns))
        if touched:
            rows = without(self._load(layer, name, sorted(touched), previous.schema), keys).unionByName(rows)
        part, count, _ = self._write_rows(rows, layer, name)
        self._add_version(layer, name, previous, "merge", load_id, previous.row_count - sum(touched.values()) + count,
                          table.schema, parts + [(part, table.columns)])

    def replace_schema(self, layer: str, name: str, schema: T.StructType, operation: str,
                       committed_at: _dt.datetime | None = None) -> int:
        """Add a version with the same data and a different schema.

        Used to add columns: files written earlier lack the new column, so it
        reads as NULL on every existing row. No data file is rewritten.
        """
        previous = self._version(layer, name)
        return self._add_version(layer, name, previous, operation, uuid.uuid4().hex, previous.row_count, schema, list(previous.parts), committed_at)

    # --------------------------------------------------------------- catalog
    def _register(self, layer: str, name: str, parts: list[tuple[str, list[str]]], schema: T.StructType) -> None:
        """Name the table as a view, with one branch for all parts of equal columns."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        by_columns: dict[tuple[str, ...], list[str]] = {}
        for path, columns in parts:
            by_columns.setdefault(tuple(columns), []).append(path)
        branches = []
        for columns, paths in by_columns.items():
            exprs = ", ".join(
                f"CAST({f'`{f.name}`' if f.name in columns else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema.fields)
            where = paths[0] if len(paths) == 1 else f"{{{','.join(paths)}}}"
            branches.append(f"SELECT {exprs} FROM parquet.`{self.table_path(layer, name)}/data/{where}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS " + " UNION ALL ".join(branches))


# Expected-result SQL (DuckDB) over the landed tables: what the layer-table queries read back.
TABLE_WRITE_FULL_SQL = "SELECT * FROM buyers"
TABLE_WRITE_APPEND_SQL = "SELECT * FROM purchases UNION ALL SELECT * FROM purchases"
TABLE_SCAN_SQL = "SELECT * FROM purchases"
