"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from martlake.session import ship_code_by_value

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ("purchases", "buyers", "geolocation", "sellers", "products", "category_names",
          "order_items", "payments", "order_reviews", "product_photos")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martlake-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    ship_code_by_value()
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="martlake-scratch-")


def sf(name: str = "sf0.01") -> str:
    return f"{DATA}/{name}"


def odd_dir() -> str | None:
    path = os.path.join(os.path.dirname(DATA.rstrip("/")), "odd")
    alt = os.path.join(DATA, "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    return None


def data_dirs() -> list[str]:
    dirs = [sf("sf0.01")]
    if odd_dir():
        dirs.append(odd_dir())
    return dirs


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = f"{folder}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows(records) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(df, expected, columns: list[str] | None = None):
    got = rows(df.collect())
    exp = rows(expected)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    assert got == exp


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
