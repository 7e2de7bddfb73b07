"""The nightly refresh in incremental mode: take in a delivery and bring every layer up to date.

A delivery holds new rows of the source tables. Its order and customer ids say
which rows of the higher layers can change; those are built again from the
layer below, by the same functions as in the full refresh, and compared with
what the tables hold. Only keys whose rows differ are written, and only files that hold old rows of them are
rewritten; a table without such keys is left alone. What can change is
worked out from the delivery, never from what a table held before, so a run that stopped is
simply started again under the same ``load_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators import cleaning, star
from martlake.operators.joins import only
from martlake.plans.refresh import (BRONZE, GOLD, GOLD_TABLES, MART_TABLE, PLATINUM, SILVER, SILVER_JOBS, run_gold, run_platinum,
                                    run_silver, silver_table)
from martlake.session import keep, run_concurrently
from martlake.sources.lake import Lake
from martlake.sources.tables import RELATIONAL_TABLES

#: Delivered tables whose rows belong to an order or a customer. Others describe goods and places that any row may refer to.
KEYED = {"purchases": "order_id", "order_items": "order_id", "payments": "order_id", "order_reviews": "order_id", "buyers": "customer_id"}


def bring_up_to_date(lake: Lake, layer: str, name: str, fresh: DataFrame, keys: DataFrame, load_id: str) -> None:
    """Make the table's rows of ``keys`` equal to ``fresh``, writing only keys whose rows differ.

    The rows of a key are compared by their number and the sum of their hashes, so repeated rows count.
    """
    key = keys.columns[0]
    fresh = keep(fresh, f"fresh-{name}")

    def marks(rows: DataFrame, when: str) -> DataFrame:
        row = F.xxhash64(*rows.columns).cast("decimal(38,0)")
        return rows.groupBy(key).agg(F.struct(F.count("*"), F.sum(row)).alias(when))

    both = marks(only(lake.read(layer, name), keys), "old").join(marks(fresh, "new"), key, "full")
    changed = keep(both.where(~F.col("old").eqNullSafe(F.col("new"))).select(key, F.col("old").isNotNull().alias("held")), f"changed-{name}")
    held = changed.where("held").select(key)
    if changed.isEmpty():
        return
    rows = only(fresh, changed.select(key))
    if held.isEmpty():
        lake.write(rows, layer, name, mode="incremental", load_id=load_id)
    else:
        lake.replace_keys(rows, layer, name, key, held, load_id)


def update_silver(lake: Lake, delivery: dict[str, DataFrame], keys: dict[str, DataFrame], load_id: str) -> None:
    def job(rule: str, source: str):
        if rule == "purchase_dates":
            fresh = cleaning.clean(delivery[source], rule)
            own = fresh
        else:
            own = keys[KEYED[source]]
            fresh = cleaning.clean(only(lake.read(BRONZE, source), own), rule)
        return lambda: bring_up_to_date(lake, SILVER, silver_table(rule), fresh, own, load_id)

    run_concurrently([job(rule, source) for rule, source in SILVER_JOBS if source in delivery])


def update_gold(lake: Lake, keys: dict[str, DataFrame], load_id: str) -> None:
    """Dimensions, then the fact table and the mart, for all orders that the delivered ids reach."""
    silver = {rule: lake.read(SILVER, silver_table(rule)) for rule, _ in SILVER_JOBS}
    orders, customers = keys["order_id"], keys["customer_id"]
    buyers = only(silver["clean_customers"], customers)
    zips = keep(buyers.select(F.col("customer_zip_code_prefix").alias("geolocation_zip_code_prefix")).distinct(), "delivered-zips")
    reviews = keep(only(silver["clean_reviews"], orders).select("review_id").distinct(), "delivered-reviews")
    calendar = star.dim_date(silver["purchase_dates"])
    dimensions = {
        "dim_customer": (star.dim_customer(buyers, only(silver["clean_geolocation"], zips)), customers),
        "dim_review": (star.dim_review(only(silver["clean_reviews"], reviews)), reviews),
        "dim_order": (star.dim_order(only(silver["clean_orders"], orders), only(silver["clean_payments"], orders)), orders),
        "dim_date": (calendar, calendar.select("full_date")),
    }
    run_concurrently([(lambda n=n, f=f, k=k: bring_up_to_date(lake, GOLD, n, f, k, load_id)) for n, (f, k) in dimensions.items()])

    # an order's rows also change with its customer
    reached = keep(orders.union(only(silver["clean_orders"], customers).select("order_id")).distinct(), "reached-orders")
    gold = {name: lake.read(GOLD, name) for name in ("dim_order", "dim_product", "dim_customer", "dim_seller", "dim_date")}
    lines = [only(silver[rule], reached) for rule in ("clean_orders", "clean_order_items", "clean_payments", "clean_reviews")]
    their_customers = keep(lines[0].select("customer_id").distinct(), "reached-customers")
    gold["dim_order"], gold["dim_customer"] = only(gold["dim_order"], reached), only(gold["dim_customer"], their_customers)
    bring_up_to_date(lake, GOLD, "fact_sales", star.fact_sales(*lines, *gold.values()), reached, load_id)
    mart = star.sales_mart(only(lake.read(GOLD, "fact_sales"), reached), *gold.values())
    bring_up_to_date(lake, PLATINUM, MART_TABLE, mart, reached, load_id)


def incremental_refresh(lake: Lake, delivery: dict[str, DataFrame], load_id: str) -> DataFrame:
    """Append ``delivery`` (new rows by source table) to bronze and update silver, gold and platinum.

    All tables must exist, as :func:`~martlake.plans.refresh.daily_refresh`
    leaves them, and end up with the rows that it would give over old and new
    rows together. Delivered sellers, products, categories or points can touch
    any order, so with such rows the higher layers are rebuilt whole. Returns
    layer, table_name, rows_before and row_count of every table. Started again
    with the same ``load_id`` after a stop, the run completes what is missing.
    """
    delivery = {name: rows for name, rows in delivery.items() if not rows.isEmpty()}
    run_concurrently([(lambda n=n, d=d: lake.write(d, BRONZE, n, mode="incremental", load_id=load_id)) for n, d in delivery.items()])
    if set(delivery) - set(KEYED):
        run_silver(lake)
        run_gold(lake)
        run_platinum(lake)
    elif delivery:
        keys = {}
        for key, name in (("order_id", "purchases"), ("customer_id", "buyers")):
            ids = [rows.select(key) for source, rows in delivery.items() if KEYED[source] == key]
            ids = reduce(DataFrame.union, ids) if ids else lake.read(BRONZE, name).select(key).limit(0)
            keys[key] = keep(ids.distinct(), f"delivered-{key}")
        update_silver(lake, delivery, keys, load_id)
        update_gold(lake, keys, load_id)
    return row_counts(lake, load_id)


def row_counts(lake: Lake, load_id: str) -> DataFrame:
    """Rows of every layer table before the load and now; silver tables are named after their cleaning rules."""
    history = lake.all_versions()
    # versions from the first one of this load on are new; a rebuild writes under ids of its own
    start = history.where(F.col("load_id") == load_id).agg(F.min("committed_at")).first()[0]
    earlier = F.lit(True) if start is None else F.col("committed_at") < F.lit(start)
    rule = {table: name for name, table in cleaning.SILVER_TABLES.items()}
    names = [(BRONZE, t, t) for t in RELATIONAL_TABLES] + [(SILVER, t, r) for t, r in rule.items()]
    names += [(GOLD, t, t) for t in GOLD_TABLES] + [(PLATINUM, MART_TABLE, MART_TABLE)]
    now = history.groupBy("layer", "table_name").agg(
        F.max_by("row_count", F.when(earlier, F.col("version"))).alias("rows_before"), F.max_by("row_count", "version").alias("row_count"))
    return now.join(lake.spark.createDataFrame(names, "layer string, table_name string, name string"), ["layer", "table_name"]).select(
        "layer", F.col("name").alias("table_name"), "rows_before", "row_count")
