"""Gold star schema (six dimensions and a sales fact) and the platinum sales mart.

Join strategy: no join is hinted. Adaptive execution measures each shuffle
stage at run time and turns a join into a broadcast join only when that side
is actually small (the calendar, the category translation and one-row-per-zip
geolocation usually are); everything else stays a sort-merge join, with
skewed partitions (a dominant seller, a very popular product) split by the
adaptive skew-join rule. Reductions to one row per key happen *before* joins,
so fan-out is never built only to be thrown away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import calendar_columns
from martlake.operators.joins import join_per_key


def first_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One whole row per key, the first by ``order`` (default: the other columns)."""
    order = order if order is not None else [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per customer with the city, state and coordinates of its zip prefix.

    Geolocation is first reduced to one point per zip prefix (the first point
    by latitude, longitude, city, state), so the join cannot fan out. The
    customer's own city and state are replaced by the point's, NULL when the
    zip has no point.
    """
    one_customer = first_per_key(customers, ["customer_id"])
    one_point = first_per_key(geolocation, ["geolocation_zip_code_prefix"])
    joined = one_customer.join(
        one_point, one_customer.customer_zip_code_prefix == one_point.geolocation_zip_code_prefix,
        "left")
    return joined.select(
        "customer_id", "customer_unique_id",
        F.col("geolocation_city").alias("customer_city"),
        F.col("geolocation_state").alias("customer_state"),
        F.col("geolocation_lat").alias("customer_lat"),
        F.col("geolocation_lng").alias("customer_lng"),
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix")


def dim_review(reviews: DataFrame) -> DataFrame:
    """Review id and score per cleaned review row, not deduplicated."""
    return reviews.select("review_id", "review_score")


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their English category name; untranslated products are dropped."""
    return products.join(categories, "product_category_name", "inner").select(
        "product_id", "product_category_name", "product_category_name_english",
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def dim_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order status with each payment's type: payment grain, not deduplicated."""
    return (orders.select("order_id", "order_status")
            .join(payments.select("order_id", "payment_type"), "order_id", "inner"))


def dim_date(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase date, both included.

    The bounds come from one global aggregate (a single small row); the day
    sequence is generated from it in the same plan, with no driver round trip.
    No purchase date gives no rows.
    """
    bounds = orders.agg(F.min("order_purchase_timestamp").alias("lo"),
                        F.max("order_purchase_timestamp").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(*calendar_columns("full_date"))


def _order_fanout(dim_orders: DataFrame) -> DataFrame:
    return dim_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_order_rows"))


def _product_fanout(dim_products: DataFrame) -> DataFrame:
    return dim_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_product_rows"))


FACT_COLUMNS = ["order_id", "order_item_id", "customer_id", "product_id", "review_id",
                "seller_id", "dateKey", "price", "freight_value", "payment_value",
                "payment_installments", "payment_sequential"]


def _fact(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
          dim_orders: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
          dim_sellers: DataFrame, dim_dates: DataFrame, single_payment: bool) -> DataFrame:
    # Order side: one row per clean order that has a customer, a calendar day and a
    # payment row; the number of dim_order rows is kept as a multiplicity.
    order_side = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
                  .join(dim_customers.select("customer_id"), "customer_id", "left_semi")
                  .join(dim_dates.select(F.col("full_date").alias("order_purchase_timestamp"),
                                         "dateKey"), "order_purchase_timestamp", "inner")
                  .join(_order_fanout(dim_orders), "order_id", "inner")
                  .drop("order_purchase_timestamp"))
    # Item side: lines whose seller and product exist, with the number of
    # dim_product rows of the product as a multiplicity.
    item_side = items.select("order_id", "order_item_id", "product_id", "seller_id",
                             "price", "freight_value")
    item_side = join_per_key(item_side, dim_sellers.select("seller_id"), "seller_id", "left_semi")
    item_side = join_per_key(item_side, _product_fanout(dim_products), "product_id")
    # All remaining joins are on order_id, so one hash partitioning serves them all.
    joined = (item_side.join(order_side, "order_id", "inner")
              .join(payments.select("order_id", "payment_value", "payment_installments",
                                    "payment_sequential"), "order_id", "inner")
              .join(reviews.select("order_id", "review_id"), "order_id", "inner"))
    if single_payment:
        copies = F.col("_product_rows")
    else:
        # The source joins payments twice (directly and through dim_order) and
        # products twice, so each combination repeats order_rows × product_rows².
        copies = F.col("_order_rows") * F.col("_product_rows") * F.col("_product_rows")
    exploded = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return exploded.select(*FACT_COLUMNS)


def fact_sales(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               dim_orders: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
               dim_sellers: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Sales fact with the source's payment fan-out.

    An order gives items × payments² × reviews rows (times the square of the
    product's dimension rows), because payments enter both directly and through
    the payment-grain order dimension. Sums of payment columns over this table
    are therefore inflated; see :func:`fact_sales_single_payment`.

    The repeated dimensions only multiply rows, so they are joined as per-key
    counts and the copies are produced by one ``explode`` at the end instead
    of by extra fan-out joins.
    """
    return _fact(orders, items, payments, reviews, dim_orders, dim_products, dim_customers,
                 dim_sellers, dim_dates, single_payment=False)


def fact_sales_single_payment(orders: DataFrame, items: DataFrame, payments: DataFrame,
                              reviews: DataFrame, dim_orders: DataFrame,
                              dim_products: DataFrame, dim_customers: DataFrame,
                              dim_sellers: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Sales fact with each payment once per item line and review (sums are not inflated)."""
    return _fact(orders, items, payments, reviews, dim_orders, dim_products, dim_customers,
                 dim_sellers, dim_dates, single_payment=True)


MART_COLUMNS = FACT_COLUMNS + [
    "order_status", "payment_type", "product_category_name", "product_category_name_english",
    "product_name_length", "product_description_length", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "customer_unique_id", "customer_city", "customer_state", "customer_lat", "customer_lng",
    "seller_zip_code_prefix", "full_date", "year", "quarter", "month", "week", "day",
    "day_of_year", "day_name_of_week", "month_name_of_week"]


def sales_mart(fact: DataFrame, dim_orders: DataFrame, dim_products: DataFrame,
               dim_customers: DataFrame, dim_sellers: DataFrame,
               dim_dates: DataFrame) -> DataFrame:
    """One wide row per (order, person): the fact joined to every dimension but reviews.

    Every fact row of an order shares its customer, so the mart keeps one fact
    row per order (the first by the fact's columns) and one dim_order row per
    order, then widens with one-row-per-key dimensions. Fact rows always have
    matching dimension rows, so reducing first gives the same rows as joining
    first and reducing after, without materialising the fan-out. ``price`` is
    therefore one item's price, and ``payment_type`` may belong to another
    payment than ``payment_value``.
    """
    one_fact = first_per_key(fact, ["order_id"])
    one_order = first_per_key(dim_orders, ["order_id"])
    one_product = first_per_key(dim_products, ["product_id"])
    widened = join_per_key(one_fact.join(one_order, "order_id", "inner"), one_product, "product_id")
    widened = join_per_key(widened.join(dim_customers, "customer_id", "inner"), dim_sellers, "seller_id")
    return (widened.join(dim_dates, "dateKey", "inner")
            .select(*MART_COLUMNS))


# Expected-result SQL (DuckDB) for the dimensions, over the silver tables registered
# under their rule names (clean_customers, clean_geolocation, ...).
DIM_SELLER_SQL = "SELECT seller_id, seller_zip_code_prefix FROM clean_sellers"
DIM_REVIEW_SQL = "SELECT review_id, review_score FROM clean_reviews"
DIM_PRODUCT_SQL = """
SELECT p.product_id, p.product_category_name, c.product_category_name_english,
       p.product_name_length, p.product_description_length, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM clean_products p JOIN clean_categories c USING (product_category_name)
"""
DIM_ORDER_SQL = """
SELECT o.order_id, o.order_status, p.payment_type
FROM clean_orders o JOIN clean_payments p USING (order_id)
"""
DIM_DATE_SQL = """
WITH b AS (SELECT min(order_purchase_timestamp) lo, max(order_purchase_timestamp) hi FROM purchases),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
      FROM b WHERE lo IS NOT NULL)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS dateKey,
       full_date, CAST(year(full_date) AS INTEGER) AS year,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(month(full_date) AS INTEGER) AS month,
       CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(day(full_date) AS INTEGER) AS day,
       CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       dayname(full_date) AS day_name_of_week, monthname(full_date) AS month_name_of_week
FROM d
"""
DIM_CUSTOMER_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
             customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) rn
           FROM clean_customers) WHERE rn = 1),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix
             ORDER BY geolocation_lat, geolocation_lng, geolocation_city, geolocation_state) rn
           FROM clean_geolocation) WHERE rn = 1)
SELECT c.customer_id, c.customer_unique_id, g.geolocation_city AS customer_city,
       g.geolocation_state AS customer_state, g.geolocation_lat AS customer_lat,
       g.geolocation_lng AS customer_lng
FROM c LEFT JOIN g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
"""
FACT_SALES_SQL = """
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, r.review_id, i.seller_id,
       d.dateKey, i.price, i.freight_value, p.payment_value, p.payment_installments,
       p.payment_sequential
FROM clean_orders o
JOIN clean_order_items i ON i.order_id = o.order_id
JOIN dim_order dord ON dord.order_id = o.order_id
JOIN dim_product dp1 ON dp1.product_id = i.product_id
JOIN dim_customer dc ON dc.customer_id = o.customer_id
JOIN dim_seller ds ON ds.seller_id = i.seller_id
JOIN clean_payments p ON p.order_id = o.order_id
JOIN clean_reviews r ON r.order_id = o.order_id
JOIN dim_product dp2 ON dp2.product_id = i.product_id
JOIN dim_date d ON d.full_date = o.order_purchase_timestamp
"""
FACT_SALES_SINGLE_PAYMENT_SQL = """
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, r.review_id, i.seller_id,
       d.dateKey, i.price, i.freight_value, p.payment_value, p.payment_installments,
       p.payment_sequential
FROM clean_orders o
JOIN clean_order_items i ON i.order_id = o.order_id
JOIN dim_product dp1 ON dp1.product_id = i.product_id
JOIN dim_customer dc ON dc.customer_id = o.customer_id
JOIN dim_seller ds ON ds.seller_id = i.seller_id
JOIN clean_payments p ON p.order_id = o.order_id
JOIN clean_reviews r ON r.order_id = o.order_id
JOIN dim_date d ON d.full_date = o.order_purchase_timestamp
WHERE EXISTS (SELECT 1 FROM dim_order dord WHERE dord.order_id = o.order_id)
"""


def _silver_sql() -> dict[str, str]:
    from martlake.operators import cleaning
    return {
        "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL,
        "clean_sellers": cleaning.CLEAN_SELLERS_SQL,
        "clean_products": cleaning.CLEAN_PRODUCTS_SQL,
        "clean_order_items": cleaning.CLEAN_ORDER_ITEMS_SQL,
        "clean_payments": cleaning.CLEAN_PAYMENTS_SQL,
        "clean_reviews": cleaning.CLEAN_REVIEWS_SQL,
        "clean_categories": cleaning.CLEAN_CATEGORIES_SQL,
        "clean_orders": cleaning.CLEAN_ORDERS_SQL,
        "clean_geolocation": cleaning.CLEAN_GEOLOCATION_SQL,
    }


def over_sources(sql: str) -> str:
    """``sql`` with every silver table and gold dimension it relies on defined as a CTE
    over the landed tables, so it runs against the sources alone."""
    ctes = dict(_silver_sql())
    ctes.update({"dim_customer": DIM_CUSTOMER_SQL, "dim_seller": DIM_SELLER_SQL,
                 "dim_review": DIM_REVIEW_SQL, "dim_product": DIM_PRODUCT_SQL,
                 "dim_order": DIM_ORDER_SQL, "dim_date": DIM_DATE_SQL})
    body = ",\n".join(f"{name} AS ({text})" for name, text in ctes.items())
    stripped = sql.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {body},\n{stripped[4:]}"
    return f"WITH {body}\n{sql}"


def category_monthly_revenue(orders: DataFrame, items: DataFrame,
                             dim_products: DataFrame) -> DataFrame:
    """Item revenue and freight per English category and purchase month.

    From cleaned orders and item lines (each line once, so sums are not
    inflated by payments or reviews) and the product dimension's category
    names. Rows: product_category_name_english, purchase_month ('YYYY-MM'),
    orders (distinct), item_lines, revenue (sum of price), freight (sum of
    freight_value). The distinct order count is planned as a partial
    aggregation by (category, month, order), so no group gathers its orders
    in one task.
    """
    cats = dim_products.select("product_id", "product_category_name_english").distinct()
    lines = (items.select("order_id", "product_id", "price", "freight_value")
             .join(orders.select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM")
                                 .alias("purchase_month")), "order_id")
             .join(cats, "product_id"))
    return lines.groupBy("product_category_name_english", "purchase_month").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("item_lines"),
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))


CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT c.product_category_name_english, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(DISTINCT i.order_id) AS orders, count(*) AS item_lines, sum(i.price) AS revenue,
       sum(i.freight_value) AS freight
FROM clean_order_items i
JOIN clean_orders o ON o.order_id = i.order_id
JOIN (SELECT DISTINCT product_id, product_category_name_english FROM dim_product) c
  ON c.product_id = i.product_id
GROUP BY 1, 2
"""


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: delivered item lines, how many arrived after the estimated date, the late
    share, the mean delay of late lines and the mean days from purchase to delivery.

    From cleaned orders (all delivered) and cleaned item lines. The dominant
    seller's lines are combined map-side by the partial aggregation, so no
    task receives them all before counting.
    """
    o = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                      "order_estimated_delivery_date")
    lines = items.select("order_id", "seller_id").join(o, "order_id")
    delay = F.datediff("order_delivered_customer_date", "order_estimated_delivery_date")
    late = delay > 0
    return (lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_lines"),
        F.count_if(late).alias("late_lines"),
        F.avg(F.when(late, delay)).alias("avg_delay_days"),
        F.avg(F.datediff("order_delivered_customer_date", "order_purchase_timestamp"))
        .alias("avg_delivery_days"))
        .select("seller_id", "delivered_lines", "late_lines",
                (F.col("late_lines") / F.col("delivered_lines")).alias("late_share"),
                "avg_delay_days", "avg_delivery_days"))


SELLER_DELIVERY_PERFORMANCE_SQL = """
SELECT i.seller_id, count(*) AS delivered_lines,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)
         AS late_lines,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)
         / count(*) AS late_share,
       avg(datediff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date))
         FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)
         AS avg_delay_days,
       avg(datediff('day', o.order_purchase_timestamp, o.order_delivered_customer_date))
         AS avg_delivery_days
FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
GROUP BY i.seller_id
"""


def customer_repeat_rate(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per first-purchase month: persons, persons with more than one order, and their share.

    A person is a customer_unique_id (through the customer dimension, one row
    per account); orders are cleaned orders, counted once each. Rows:
    cohort_month ('YYYY-MM' of the person's first purchase), customers,
    repeat_customers, repeat_rate. Two groupings: per person (orders and first
    date), then per cohort; both combine map-side.
    """
    people = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
              .join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id")
              .agg(F.count_distinct("order_id").alias("_orders"),
                   F.min("order_purchase_timestamp").alias("_first")))
    return (people.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("_orders") > 1).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
            .orderBy("cohort_month"))


CUSTOMER_REPEAT_RATE_SQL = """
WITH p AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n,
                  min(o.order_purchase_timestamp) AS first_date
           FROM clean_orders o JOIN dim_customer c ON c.customer_id = o.customer_id
           GROUP BY c.customer_unique_id)
SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE n > 1) AS repeat_customers,
       count(*) FILTER (WHERE n > 1) / count(*) AS repeat_rate
FROM p GROUP BY 1 ORDER BY 1
"""
