"""Sales analyses: prices against earlier ones, figures with all subtotals, and how soon customers buy again.

They read the landed orders and people rather than the cleaned ones, because an
order counts as a sale whatever its status. Where an id has several values, the smallest
counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.joins import join_per_key

#: log2 of the buckets of a distinct-count sketch: 16,384 buckets are off by 0.8% on average.
SKETCH = 14
CUBE = ["month", "category", "customer_state", "seller_state"]


def dated_lines(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Item lines of known orders, with the order's earliest purchase date as ``sold_on`` and its customer."""
    orders = purchases.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("sold_on"), F.min("customer_id").alias("customer_id"))
    return items.join(orders, "order_id")


def price_before_order(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every cleaned item line beside the last earlier price of its product.

    Earlier means an earlier day; of several prices on that day the smallest
    counts, whoever sold. Prices are first reduced to one per product and day,
    so the sort that finds the day before is bounded by the calendar even for
    a product on a large share of all lines. Without an earlier sale
    previous_sold_on, previous_price and price_change are NULL; price_change is also
    NULL after a price of 0.
    """
    sales = dated_lines(items, purchases)
    days = Window.partitionBy("product_id").orderBy("sold_on")
    prices = sales.where("sold_on IS NOT NULL").groupBy("product_id", "sold_on").agg(F.min("price").alias("low")).select(
        "product_id", "sold_on", F.lag("sold_on").over(days).alias("previous_sold_on"), F.lag("low").over(days).alias("previous_price"))
    lines = join_per_key(sales.withColumn("day", F.struct("product_id", "sold_on")),
                         prices.select(F.struct("product_id", "sold_on").alias("day"), "previous_sold_on", "previous_price"), "day", "left")
    return lines.select("order_id", "order_item_id", "product_id", "seller_id", "sold_on", "price", "previous_sold_on", "previous_price",
                        (F.col("price") / F.nullif("previous_price", F.lit(0.0)) - 1).alias("price_change"))


def sales_cube(items: DataFrame, purchases: DataFrame, buyers: DataFrame, sellers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Item lines, revenue, freight, orders and persons for every combination of ``CUBE`` columns, with all subtotals.

    ``by_<column>`` tells whether a row is split by that column; a NULL value
    then stands for lines without one. Lines are summed once, by all four
    columns, with a mergeable sketch of their orders and persons; subtotals
    are made from these few rows. ``orders`` and ``persons`` are estimates, exact for small
    numbers and off by 0.8% on average for large ones. Without lines, only
    the grand total is left, with zeros.
    """
    one = lambda rows, key, value: rows.groupBy(key).agg(F.min(value).alias(value))
    people = buyers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"), F.min("customer_unique_id").alias("person"))
    lines = dated_lines(items, purchases).withColumn("month", F.trunc("sold_on", "month"))
    lines = join_per_key(lines, people, "customer_id", "left")
    lines = join_per_key(lines, one(sellers, "seller_id", "seller_state"), "seller_id", "left")
    lines = join_per_key(lines, one(dim_products, "product_id", "product_category_name_english"), "product_id", "left")
    lines = lines.withColumnRenamed("product_category_name_english", "category")
    money = lambda c: F.sum(F.col(c).cast("decimal(18,2)")).alias(c)
    # a sketch skips NULL persons
    cells = lines.groupBy(*CUBE).agg(F.count("*").alias("n"), money("price"), money("freight_value"),
                                     F.hll_sketch_agg("order_id", SKETCH).alias("orders"), F.hll_sketch_agg("person", SKETCH).alias("persons"))
    distinct = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("long").alias(c)
    total = lambda c, name: F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(name)
    sets = [s for k in range(len(CUBE) + 1) for s in combinations(CUBE, k)]
    return cells.groupingSets(sets, *CUBE).agg(
        *((F.grouping(c) == 0).alias(f"by_{c}") for c in CUBE), F.coalesce(F.sum("n"), F.lit(0)).alias("item_lines"),
        total("price", "revenue"), total("freight_value", "freight"), distinct("orders"), distinct("persons")).select(
        *(f"by_{c}" for c in CUBE), *CUBE, "item_lines", "revenue", "freight", "orders", "persons")


def repeat_purchase_survival(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """The share of persons still without a second order after each number of days (Kaplan-Meier estimate).

    A person's span runs from the first order to the second, or to the last
    purchase date of all, as long as there is no second; such persons count as
    at risk until then. One row per number of days after which someone bought
    again: days, repeated, at_risk and share_waiting.
    """
    people = buyers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("person"))
    orders = purchases.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("day"), F.min("customer_id").alias("customer_id"))
    per_day = orders.join(people, "customer_id").where("person IS NOT NULL AND day IS NOT NULL").groupBy("person", "day").count()
    # at most one entry per calendar day, however many orders a person has
    days = per_day.groupBy("person").agg(F.array_sort(F.collect_list(F.struct("day", "count"))).alias("days"))
    first, after = F.col("days")[0], F.when(F.size("days") > 1, F.get("days", F.lit(1)).day)
    second = F.when(first["count"] > 1, first.day).otherwise(after)
    latest = purchases.select(F.max("order_purchase_timestamp")).scalar()
    spans = days.select(F.date_diff(F.coalesce(second, latest), first.day).alias("days"), second.isNotNull().cast("int").alias("again"))
    counts = spans.groupBy("days").agg(F.count("*").alias("n"), F.sum("again").alias("repeated"))
    # one row per number of days: small enough for a single sorted run
    later, so_far = Window.orderBy(F.desc("days")), Window.orderBy("days")
    risk = counts.withColumn("at_risk", F.sum("n").over(later)).where("repeated > 0")
    return risk.select("days", "repeated", "at_risk", F.product(1 - F.col("repeated") / F.col("at_risk")).over(so_far).alias("share_waiting"))


# Expected-result SQL (DuckDB) over silver tables and gold dimensions under their names, and the landed tables.
_SALES_SQL = """sales AS (
  SELECT i.*, o.sold_on, o.customer_id FROM clean_order_items i
  JOIN (SELECT order_id, min(order_purchase_timestamp) AS sold_on, min(customer_id) AS customer_id FROM purchases GROUP BY 1) o USING (order_id))"""
PRICE_BEFORE_ORDER_SQL = f"""
WITH {_SALES_SQL},
days AS (SELECT product_id, sold_on, min(price) AS low FROM sales GROUP BY 1, 2),
paired AS (SELECT s.*, d.sold_on AS previous_sold_on, d.low AS previous_price
           FROM sales s ASOF LEFT JOIN days d ON s.product_id = d.product_id AND s.sold_on > d.sold_on)
SELECT order_id, order_item_id, product_id, seller_id, sold_on, price, previous_sold_on, previous_price,
       price / nullif(previous_price, 0) - 1 AS price_change FROM paired
"""
SALES_CUBE_SQL = f"""
WITH {_SALES_SQL},
lines AS (SELECT CAST(date_trunc('month', sold_on) AS DATE) AS month, category, customer_state, seller_state, order_id, person, price, freight_value
  FROM sales
  LEFT JOIN (SELECT customer_id, min(customer_state) AS customer_state, min(customer_unique_id) AS person FROM buyers GROUP BY 1) USING (customer_id)
  LEFT JOIN (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY 1) USING (seller_id)
  LEFT JOIN (SELECT product_id, min(product_category_name_english) AS category FROM dim_product GROUP BY 1) USING (product_id))
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(customer_state) = 0 AS by_customer_state,
       grouping(seller_state) = 0 AS by_seller_state, month, category, customer_state, seller_state, count(*) AS item_lines,
       round(sum(price), 2) AS revenue, round(sum(freight_value), 2) AS freight, count(DISTINCT order_id) AS orders, count(DISTINCT person) AS persons
FROM lines GROUP BY CUBE (month, category, customer_state, seller_state)
"""
REPEAT_PURCHASE_SURVIVAL_SQL = """
WITH orders AS (SELECT order_id, min(order_purchase_timestamp) AS day, min(customer_id) AS customer_id FROM purchases GROUP BY 1),
people AS (SELECT customer_id, min(customer_unique_id) AS person FROM buyers GROUP BY 1),
turns AS (SELECT person, day, row_number() OVER (PARTITION BY person ORDER BY day, order_id) AS turn FROM orders JOIN people USING (customer_id)
          WHERE person IS NOT NULL AND day IS NOT NULL),
spans AS (SELECT person, coalesce(min(day) FILTER (turn = 2), (SELECT max(order_purchase_timestamp) FROM purchases)) - min(day) AS days,
                 count(*) > 1 AS again FROM turns GROUP BY 1),
steps AS (SELECT CAST(days AS INTEGER) AS days, count(*) FILTER (again) AS repeated,
                 (SELECT count(*) FROM spans t WHERE t.days >= s.days) AS at_risk FROM spans s GROUP BY s.days HAVING count(*) FILTER (again) > 0)
SELECT days, repeated, at_risk, product(1 - repeated / at_risk) OVER (ORDER BY days) AS share_waiting FROM steps
"""
