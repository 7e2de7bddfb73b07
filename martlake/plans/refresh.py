"""The nightly lakehouse refresh and its layer jobs.

bronze: the nine source tables landed unchanged (full or incremental mode);
silver: the ten cleaned tables; gold: six dimensions and the sales fact;
platinum: the sales mart. Every job reads the tables written by the layer
below from the lake, writes its own table through :class:`Lake` (atomic
replace, counted while writing) and returns the write reports. Because every
write replaces its table atomically and every keyed reduction is
deterministic, rerunning after a stop at any step, or rerunning on unchanged
input, leaves the same rows as one uninterrupted run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import cleaning, constraints, star
from martlake.session import run_concurrently
from martlake.sources.lake import Lake, WriteReport
from martlake.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, RELATIONAL_TABLES

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD, PLATINUM = "bronze", "silver", "gold", "platinum"

# Silver tables in build order, with the rule set and the bronze table each reads.
SILVER_JOBS: tuple[tuple[str, str], ...] = (
    ("clean_customers", "buyers"), ("clean_sellers", "sellers"),
    ("clean_products", "products"), ("clean_order_items", "order_items"),
    ("clean_payments", "payments"), ("clean_reviews", "order_reviews"),
    ("clean_categories", "category_names"), ("clean_orders", "purchases"),
    ("clean_geolocation", "geolocation"), ("purchase_dates", "purchases"),
)

GOLD_TABLES = ("dim_customer", "dim_seller", "dim_review", "dim_product", "dim_order",
               "dim_date", "fact_sales")
MART_TABLE = "sales_mart"


def _log_report(r: WriteReport) -> WriteReport:
    log.info("wrote %s.%s: %d rows, %d columns (%s, version %d)", r.layer, r.table_name,
             r.row_count, r.column_count, r.mode, r.version)
    return r


def reports_frame(spark: SparkSession, reports: list[WriteReport]) -> DataFrame:
    """Write reports as a DataFrame: layer, table_name, row_count, column_count."""
    return spark.createDataFrame(
        [(r.layer, r.table_name, int(r.row_count), int(r.column_count)) for r in reports],
        "layer string, table_name string, row_count bigint, column_count int")


# ----------------------------------------------------------------- bronze
def bronze_ingest(lake: Lake, sources: dict[str, DataFrame], mode: str = "full", load_id: str | None = None) -> list[WriteReport]:
    """Land each source table unchanged in bronze (replace in full, append in incremental mode).

    A load that stopped is run again under the same ``load_id``: tables that it has written already are passed over.
    """
    if mode == "incremental" and load_id is None:
        raise ValueError("an incremental load needs a load_id, so that it can be run again")
    return run_concurrently([
        (lambda n=name, d=df: _log_report(lake.write(d, BRONZE, n, mode=mode, load_id=load_id)))
        for name, df in sources.items()])


def bronze_report(spark: SparkSession, reports: list[WriteReport]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, int(r.row_count), r.mode) for r in reports],
                                 "table_name string, row_count bigint, mode string")


# ----------------------------------------------------------------- silver
def silver_table(rule: str) -> str:
    return cleaning.SILVER_TABLES[rule]


def run_silver_job(lake: Lake, rule: str, bronze_table: str) -> WriteReport:
    """Clean one bronze table with its rule set and replace the silver table."""
    cleaned = cleaning.clean(lake.read(BRONZE, bronze_table), rule)
    return _log_report(lake.write(cleaned, SILVER, silver_table(rule)))


def run_silver(lake: Lake) -> list[WriteReport]:
    return run_concurrently([(lambda r=rule, b=src: run_silver_job(lake, r, b))
                             for rule, src in SILVER_JOBS])


# ------------------------------------------------------------------- gold
def _silver(lake: Lake, rule: str) -> DataFrame:
    return lake.read(SILVER, silver_table(rule))


def build_gold_table(lake: Lake, name: str) -> DataFrame:
    """The DataFrame of one gold table, from silver tables and gold dimensions in the lake."""
    if name == "dim_customer":
        return star.dim_customer(_silver(lake, "clean_customers"), _silver(lake, "clean_geolocation"))
    if name == "dim_seller":
        return star.dim_seller(_silver(lake, "clean_sellers"))
    if name == "dim_review":
        return star.dim_review(_silver(lake, "clean_reviews"))
    if name == "dim_product":
        return star.dim_product(_silver(lake, "clean_products"), _silver(lake, "clean_categories"))
    if name == "dim_order":
        return star.dim_order(_silver(lake, "clean_orders"), _silver(lake, "clean_payments"))
    if name == "dim_date":
        return star.dim_date(_silver(lake, "purchase_dates"))
    if name in ("fact_sales", "fact_sales_single_payment"):
        build = star.fact_sales if name == "fact_sales" else star.fact_sales_single_payment
        return build(_silver(lake, "clean_orders"), _silver(lake, "clean_order_items"),
                     _silver(lake, "clean_payments"), _silver(lake, "clean_reviews"),
                     lake.read(GOLD, "dim_order"), lake.read(GOLD, "dim_product"),
                     lake.read(GOLD, "dim_customer"), lake.read(GOLD, "dim_seller"),
                     lake.read(GOLD, "dim_date"))
    raise KeyError(name)


def run_gold(lake: Lake, tables: tuple[str, ...] = GOLD_TABLES) -> list[WriteReport]:
    """Dimensions first (side by side), then the facts, which read the dimensions."""
    def job(t):
        return lambda: _log_report(lake.write(build_gold_table(lake, t), GOLD, t))
    dims = [t for t in tables if t.startswith("dim_")]
    facts = [t for t in tables if not t.startswith("dim_")]
    return run_concurrently([job(t) for t in dims]) + run_concurrently([job(t) for t in facts])


# --------------------------------------------------------------- platinum
def build_sales_mart(lake: Lake) -> DataFrame:
    return star.sales_mart(lake.read(GOLD, "fact_sales"), lake.read(GOLD, "dim_order"),
                           lake.read(GOLD, "dim_product"), lake.read(GOLD, "dim_customer"),
                           lake.read(GOLD, "dim_seller"), lake.read(GOLD, "dim_date"))


def run_platinum(lake: Lake) -> list[WriteReport]:
    return [_log_report(lake.write(build_sales_mart(lake), PLATINUM, MART_TABLE))]


# ------------------------------------------------------------ whole refresh
def daily_refresh(lake: Lake, sources: dict[str, DataFrame]) -> list[WriteReport]:
    """The nightly run: bronze (full), silver, gold, platinum; one report per written table."""
    reports = bronze_ingest(lake, sources, mode="full")
    reports += run_silver(lake)
    reports += run_gold(lake)
    reports += run_platinum(lake)
    return reports


# ------------------------------------------------------------- key checks
def enforce_primary_keys_job(lake: Lake, tables: dict[str, DataFrame],
                             keys: dict[str, str] = PRIMARY_KEYS,
                             layer: str = "quarantine") -> DataFrame:
    """Split each keyed table into kept and rejected rows, written once, and report violations.

    The rows of one table are written in a single pass, partitioned by
    ``outcome`` ('kept' / 'rejected'); the violation counts are observed
    during that same write, so the table is read and ranked only once.
    """
    def check(table: str, key: str) -> list[tuple]:
        marked = constraints.mark_primary_key(tables[table], key)
        k, rank = F.col(key), F.col("_rank")
        report = lake.write(
            marked.select(*tables[table].columns, "_rank", F.col("_outcome").alias("outcome")),
            layer, f"{table}_primary_key", partition_by=["outcome"], helper_columns=["_rank"],
            metrics=[F.count_if(k.isNull()).alias("null_rows"),
                     F.count_if(k.isNotNull() & (rank == 2)).alias("repeated_keys"),
                     F.count_if(k.isNotNull() & (rank > 1)).alias("repeated_rows")])
        m = {name: int(v) for name, v in report.metrics.items()}
        return [(table, "null_key", 1 if m["null_rows"] else 0, m["null_rows"]),
                (table, "repeated_key", m["repeated_keys"], m["repeated_rows"])]

    found = run_concurrently([(lambda t=t, k=k: check(t, k)) for t, k in keys.items()])
    rows = [r for part in found for r in part]
    return lake.spark.createDataFrame(
        rows, "table_name string, violation string, keys_affected bigint, rows_rejected bigint")


def enforce_foreign_keys_job(lake: Lake, tables: dict[str, DataFrame],
                             references: tuple[tuple[str, str, str, str], ...] = FOREIGN_KEYS,
                             layer: str = "quarantine") -> DataFrame:
    """Split each child table into kept and orphaned rows per reference, and report counts.

    Rows and orphan counts come from one write partitioned by ``outcome``;
    distinct orphan values are counted from the orphaned partition only.
    """
    def check(child: str, column: str, parent: str, parent_column: str) -> tuple:
        marked = constraints.mark_foreign_key(tables[child], column, tables[parent], parent_column)
        orphan = F.col("outcome") == "orphaned"
        name = f"{child}_{column}_reference"
        report = lake.write(
            marked.select(*tables[child].columns, F.col("_outcome").alias("outcome")),
            layer, name, partition_by=["outcome"],
            metrics=[F.count_if(orphan).alias("orphaned")])
        orphan_values = (lake.read(layer, name).filter(F.col("outcome") == "orphaned")
                         .select(column).distinct().count())
        return (child, column, report.row_count, int(report.metrics["orphaned"]), orphan_values)

    rows = run_concurrently([(lambda ref=ref: check(*ref)) for ref in references])
    return lake.spark.createDataFrame(
        rows, "child_table string, child_column string, rows_checked bigint, "
              "rows_orphaned bigint, orphan_values bigint")


__all__ = ["RELATIONAL_TABLES", "bronze_ingest", "daily_refresh", "run_silver", "run_gold",
           "run_platinum", "build_gold_table", "build_sales_mart", "enforce_primary_keys_job",
           "enforce_foreign_keys_job", "reports_frame", "bronze_report"]


# ---------------------------------------------------------- in-memory build
class StarFrames:
    """Silver, gold and platinum DataFrames built lazily from source DataFrames.

    Nothing is written; each table is a plan over the sources, built once and
    shared by the tables that depend on it, so Spark can reuse the common
    exchanges. Use it to compute a single table without running the whole
    refresh, or to check a refresh against its inputs.
    """

    def __init__(self, sources: dict[str, DataFrame]):
        self.sources = sources
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._build(name)
        return self._cache[name]

    def _build(self, name: str) -> DataFrame:
        if name in cleaning.RULES:
            rule = cleaning.RULES[name]
            return cleaning.clean(self.sources[rule.source], rule)
        s = self
        if name == "dim_customer":
            return star.dim_customer(s["clean_customers"], s["clean_geolocation"])
        if name == "dim_seller":
            return star.dim_seller(s["clean_sellers"])
        if name == "dim_review":
            return star.dim_review(s["clean_reviews"])
        if name == "dim_product":
            return star.dim_product(s["clean_products"], s["clean_categories"])
        if name == "dim_order":
            return star.dim_order(s["clean_orders"], s["clean_payments"])
        if name == "dim_date":
            return star.dim_date(s["purchase_dates"])
        if name in ("fact_sales", "fact_sales_single_payment"):
            build = star.fact_sales if name == "fact_sales" else star.fact_sales_single_payment
            return build(s["clean_orders"], s["clean_order_items"], s["clean_payments"],
                         s["clean_reviews"], s["dim_order"], s["dim_product"],
                         s["dim_customer"], s["dim_seller"], s["dim_date"])
        if name == "category_monthly_revenue":
            return star.category_monthly_revenue(s["clean_orders"], s["clean_order_items"],
                                                 s["dim_product"])
        if name == "customer_repeat_rate":
            return star.customer_repeat_rate(s["clean_orders"], s["dim_customer"])
        if name == "seller_delivery_performance":
            return star.seller_delivery_performance(s["clean_orders"], s["clean_order_items"])
        if name == "sales_mart":
            # Both facts hold the same distinct rows, so the mart skips the payment fan-out.
            return star.sales_mart(s["fact_sales_single_payment"], s["dim_order"], s["dim_product"],
                                   s["dim_customer"], s["dim_seller"], s["dim_date"])
        raise KeyError(name)


LAYER_OF = {**{r: SILVER for r in cleaning.RULES},
            **{t: GOLD for t in GOLD_TABLES + ("fact_sales_single_payment",)},
            MART_TABLE: PLATINUM, "category_monthly_revenue": PLATINUM,
            "seller_delivery_performance": PLATINUM, "customer_repeat_rate": PLATINUM}


def build_and_write(lake: Lake, sources: dict[str, DataFrame], name: str) -> DataFrame:
    """Build one silver, gold or platinum table from the sources, replace it in the lake,
    and return the written table read back."""
    layer = LAYER_OF[name]
    table = silver_table(name) if layer == SILVER else name
    _log_report(lake.write(StarFrames(sources)[name], layer, table))
    return lake.read(layer, table)


# Expected-result SQL (DuckDB) over the landed tables: the bronze landing report in full mode.
BRONZE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, 'full' AS mode FROM {t}"
    for t in RELATIONAL_TABLES)
