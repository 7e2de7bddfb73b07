"""Order reports over landed orders, plus preview, distinct, sampling and top-k.

The reports read the bronze orders as landed, so undelivered and repeated rows
count. Every report is one aggregation planned with a partial (map-side)
stage; scalars such as "the latest year" are scalar subqueries inside the same
plan, never values collected to the driver and pasted back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PURCHASE = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"


def order_summary(orders: DataFrame) -> DataFrame:
    """Row count, distinct customers, first and last purchase date."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min(PURCHASE).alias("first_order_date"),
        F.max(PURCHASE).alias("last_order_date"),
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Rows per exact status text (NULL is one group), largest first."""
    return orders.groupBy("order_status").count().orderBy(F.desc("count"), "order_status")


def order_calendar_features(orders: DataFrame) -> DataFrame:
    """Each order row with purchase date, year, month and weekday (1 = Sunday)."""
    d = F.to_date(PURCHASE)
    return orders.withColumns({
        "order_date": d,
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_day_of_week": F.dayofweek(d),
    })


def orders_by_year(orders: DataFrame) -> DataFrame:
    """Rows per purchase year, in year order (NULL dates form one group)."""
    return (orders.groupBy(F.year(PURCHASE).alias("order_year")).count()
            .orderBy(F.asc_nulls_first("order_year")))


def orders_by_month_latest_year(orders: DataFrame) -> DataFrame:
    """Rows per month within the latest purchase year, by month."""
    latest = orders.select(F.max(F.year(PURCHASE))).scalar()
    return (orders.filter(F.year(PURCHASE) == latest)
            .groupBy(F.month(PURCHASE).alias("order_month")).count()
            .orderBy("order_month"))


def _delivery_span(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col(DELIVERED).isNotNull())
            .select(F.datediff(DELIVERED, PURCHASE).alias("span")))


def delivery_time_stats(orders: DataFrame) -> DataFrame:
    """Mean, shortest and longest days from purchase to delivery over delivered rows."""
    return _delivery_span(orders).agg(
        F.avg("span").alias("avg_delivery_time"),
        F.min("span").alias("min_delivery_time"),
        F.max("span").alias("max_delivery_time"),
    )


# Delivery-time ranges: label and inclusive upper bound in days; the rest is '21+ days'.
DELIVERY_BUCKETS = (("0-7 days", 7), ("8-14 days", 14), ("15-21 days", 21))


def delivery_time_buckets(orders: DataFrame) -> DataFrame:
    """Delivered rows per delivery-time range (negative spans in the first, NULL in the last)."""
    span = F.col("span")
    label = F.when(span <= DELIVERY_BUCKETS[0][1], DELIVERY_BUCKETS[0][0])
    for name, upper in DELIVERY_BUCKETS[1:]:
        label = label.when(span <= upper, name)
    label = label.otherwise("21+ days")
    return (_delivery_span(orders).groupBy(label.alias("delivery_range")).count()
            .orderBy(F.desc("count"), "delivery_range"))


def top_orders_by_value(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k orders with the largest summed item price over the orders × items join.

    A repeated order or item row multiplies joined rows, as in the plain join.
    Both sides are reduced per order first (row count, price sum), so the join
    is one row per order on each side and the fan-out is a multiplication.
    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its own
    top k and only k rows per task reach the final merge.
    """
    o = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_order_rows"))
    i = items.groupBy("order_id").agg(F.sum("price").alias("_price"),
                                      F.count(F.lit(1)).alias("_item_rows"))
    return (o.join(i, "order_id", "inner")
            .select("order_id",
                    (F.col("_price") * F.col("_order_rows")).alias("total_price"),
                    (F.col("_item_rows") * F.col("_order_rows")).alias("num_items"))
            .orderBy(F.desc("total_price"), "order_id")
            .limit(k))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of a table, unchanged (which rows is not specified)."""
    return df.limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column; NULL counts as one value."""
    return df.select(col).distinct()


def sample_rows(df: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, repeatable for a seed.

    Conceptually every row occurrence gets an independent uniform key and the
    n smallest keys win. Equal rows are first counted (a partial aggregation,
    so a row repeated millions of times costs one map-side entry); for a row
    seen c times only its min(c, n) smallest keys can matter, and those are
    generated directly as the first order statistics of c uniforms. The keys
    depend only on the seed and the row's values, so the draw is the same
    whatever the partitioning. The final ``orderBy().limit()`` keeps n rows
    per task before the merge.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns).alias("_row")
    # First over hashes alone: only rows that can be drawn are read whole and shuffled.
    drawn = _smallest_keys(df.select(row_hash), ["_row"], n).select("_row").distinct()
    rows = df.select("*", row_hash).join(F.broadcast(drawn), "_row", "left_semi").select(*df.columns, "_row")
    return _smallest_keys(rows, rows.columns, n).select(df.columns)


def _smallest_keys(rows: DataFrame, cols: list[str], n: int) -> DataFrame:
    """The n row occurrences with the smallest keys, which depend on ``_row`` and the number of equal rows."""
    scale = float(1 << 53)

    def uniform(k):
        return (F.pmod(F.xxhash64("_row", k), F.lit(1 << 53)) + 0.5) / scale

    def step(acc, k):
        remaining = (F.col("_c") - k + 1).cast("double")
        nxt = acc["u"] + (1 - acc["u"]) * -F.expm1(F.log(uniform(k)) / remaining)
        return F.struct(F.array_append(acc["keys"], nxt).alias("keys"), nxt.alias("u"))

    start = F.struct(F.array().cast("array<double>").alias("keys"), F.lit(0.0).alias("u"))
    keys = F.aggregate(F.sequence(F.lit(1), F.least(F.col("_c"), F.lit(n)).cast("int")),
                       start, step)["keys"]
    return (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).select(*cols, F.explode(keys).alias("_key"))
            .orderBy("_key", *cols).limit(n).drop("_key"))


# Expected-result SQL (DuckDB) over the landed tables.
ORDER_SUMMARY_SQL = """
SELECT count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       min(order_purchase_timestamp) AS first_order_date,
       max(order_purchase_timestamp) AS last_order_date
FROM purchases
"""
ORDERS_BY_STATUS_SQL = """
SELECT order_status, count(*) AS count FROM purchases GROUP BY order_status ORDER BY count DESC
"""
ORDER_CALENDAR_FEATURES_SQL = """
SELECT *, order_purchase_timestamp AS order_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
       CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS order_day_of_week
FROM purchases
"""
ORDERS_BY_YEAR_SQL = """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year, count(*) AS count
FROM purchases GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
ORDERS_BY_MONTH_LATEST_YEAR_SQL = """
SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month, count(*) AS count
FROM purchases
WHERE year(order_purchase_timestamp) = (SELECT max(year(order_purchase_timestamp)) FROM purchases)
GROUP BY 1 ORDER BY 1
"""
DELIVERY_TIME_STATS_SQL = """
SELECT avg(span) AS avg_delivery_time, CAST(min(span) AS INTEGER) AS min_delivery_time,
       CAST(max(span) AS INTEGER) AS max_delivery_time
FROM (SELECT datediff('day', order_purchase_timestamp, order_delivered_customer_date) AS span
      FROM purchases WHERE order_delivered_customer_date IS NOT NULL)
"""
DELIVERY_TIME_BUCKETS_SQL = """
SELECT CASE WHEN span <= 7 THEN '0-7 days' WHEN span <= 14 THEN '8-14 days'
            WHEN span <= 21 THEN '15-21 days' ELSE '21+ days' END AS delivery_range,
       count(*) AS count
FROM (SELECT datediff('day', order_purchase_timestamp, order_delivered_customer_date) AS span
      FROM purchases WHERE order_delivered_customer_date IS NOT NULL)
GROUP BY 1 ORDER BY count DESC
"""
TOP_ORDERS_BY_VALUE_SQL = """
SELECT o.order_id, sum(i.price) AS total_price, count(*) AS num_items
FROM purchases o JOIN order_items i ON o.order_id = i.order_id
GROUP BY o.order_id ORDER BY total_price DESC, o.order_id LIMIT 10
"""
DISTINCT_VALUES_SQL = "SELECT DISTINCT order_status FROM purchases"
