"""Silver cleaning: one rule-driven cleaner applied with ten rule sets.

Each rule set is an ordered tuple of steps; order matters (for example prices
are rounded before exact repeats are removed, while product sizes are truncated
after). Every step is a plain DataFrame transformation, so Catalyst keeps the
whole cleaner in one plan: NULL filters reach the Parquet scan and repeats are
removed with a partial (map-side) aggregation before the shuffle, which also
collapses hot repeated rows before they cross the network.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Step = Callable[[DataFrame], DataFrame]

# Geographic box of the marketplace's country (latitude and longitude bounds, inclusive).
COUNTRY_BOX = {"lat": (-33.75116944, 5.27438888), "lng": (-73.98283055, -34.79314722)}


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows holding NULL (or NaN in a floating column) in any column.

    Empty strings are values and stay. The test is written as one
    ``IS NOT NULL`` per column (rather than ``na.drop``) so that Parquet
    scans receive the NOT NULL filters and skip row groups by their statistics.
    """
    keep = None
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
        keep = cond if keep is None else keep & cond
    return df if keep is None else df.filter(keep)


def drop_repeats(df: DataFrame) -> DataFrame:
    """Remove exact repeats of whole rows."""
    return df.distinct()


def one_per_key(*keys: str) -> Step:
    """Keep one whole row per key: the first by the other columns, ascending, nulls last.

    ``row_number() = 1`` is planned with a partial WindowGroupLimit before the
    shuffle, so a key repeated on many rows is cut down map-side.
    """
    def step(df: DataFrame) -> DataFrame:
        others = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
        w = Window.partitionBy(*keys).orderBy(*others)
        return (df.withColumn("_rank", F.row_number().over(w))
                .filter(F.col("_rank") == 1).drop("_rank"))
    return step


def round_cents(*cols: str) -> Step:
    """Round money to 2 decimals, halves away from zero on the shortest decimal form."""
    def step(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.round(F.col(c), 2) for c in cols})
    return step


def truncate_int(*cols: str) -> Step:
    """Truncate toward zero to int; NaN and out-of-range values become NULL."""
    def step(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.col(c).try_cast("int") for c in cols})
    return step


def drop_columns(*cols: str) -> Step:
    def step(df: DataFrame) -> DataFrame:
        return df.drop(*cols)
    return step


def inside_box(lat: str, lng: str, box: dict = COUNTRY_BOX) -> Step:
    """Keep points inside a latitude/longitude box, bounds included."""
    def step(df: DataFrame) -> DataFrame:
        return df.filter(F.col(lat).between(*box["lat"]) & F.col(lng).between(*box["lng"]))
    return step


def select_columns(*cols: str) -> Step:
    def step(df: DataFrame) -> DataFrame:
        return df.select(*cols)
    return step


@dataclass(frozen=True)
class RuleSet:
    """A named, ordered list of cleaning steps and the silver table it produces."""

    name: str
    source: str
    steps: tuple[Step, ...]


RULES: dict[str, RuleSet] = {r.name: r for r in (
    RuleSet("clean_customers", "buyers", (drop_incomplete, drop_repeats)),
    RuleSet("clean_sellers", "sellers", (drop_incomplete, one_per_key("seller_id"))),
    RuleSet("clean_products", "products", (
        drop_incomplete, drop_repeats,
        truncate_int("product_description_length", "product_length_cm",
                     "product_height_cm", "product_width_cm"))),
    RuleSet("clean_order_items", "order_items", (
        round_cents("price", "freight_value"), drop_incomplete, drop_repeats)),
    RuleSet("clean_payments", "payments", (
        round_cents("payment_value"), truncate_int("payment_installments"),
        drop_incomplete, drop_repeats)),
    RuleSet("clean_reviews", "order_reviews", (
        drop_columns("review_comment_title"), drop_incomplete, drop_repeats)),
    RuleSet("clean_categories", "category_names", (drop_repeats, drop_incomplete)),
    RuleSet("clean_orders", "purchases", (drop_incomplete, one_per_key("order_id"))),
    RuleSet("clean_geolocation", "geolocation", (
        drop_repeats, drop_incomplete, inside_box("geolocation_lat", "geolocation_lng"))),
    RuleSet("purchase_dates", "purchases", (
        select_columns("order_purchase_timestamp"), drop_incomplete, drop_repeats)),
)}

# Silver table names written by each rule set.
SILVER_TABLES: dict[str, str] = {
    "clean_customers": "customers", "clean_sellers": "sellers", "clean_products": "products",
    "clean_order_items": "order_items", "clean_payments": "payments",
    "clean_reviews": "order_reviews", "clean_categories": "product_categories",
    "clean_orders": "orders", "clean_geolocation": "geolocation", "purchase_dates": "dates",
}


def clean(df: DataFrame, rule: str | RuleSet) -> DataFrame:
    """Apply a rule set (by name or value) to a landed table."""
    rs = RULES[rule] if isinstance(rule, str) else rule
    for step in rs.steps:
        df = step(df)
    return df


def clean_customers(buyers: DataFrame) -> DataFrame:
    return clean(buyers, "clean_customers")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    return clean(sellers, "clean_sellers")


def clean_products(products: DataFrame) -> DataFrame:
    return clean(products, "clean_products")


def clean_order_items(items: DataFrame) -> DataFrame:
    return clean(items, "clean_order_items")


def clean_payments(payments: DataFrame) -> DataFrame:
    return clean(payments, "clean_payments")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    return clean(reviews, "clean_reviews")


def clean_categories(categories: DataFrame) -> DataFrame:
    return clean(categories, "clean_categories")


def clean_orders(orders: DataFrame) -> DataFrame:
    return clean(orders, "clean_orders")


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    return clean(geolocation, "clean_geolocation")


def purchase_dates(orders: DataFrame) -> DataFrame:
    return clean(orders, "purchase_dates")


# Expected-result SQL (DuckDB dialect) for the cleaners, over the landed tables.
# DuckDB rounds binary doubles, so cents are rounded on the shortest decimal text.
_ROUND2 = "CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"

CLEAN_CUSTOMERS_SQL = """
SELECT DISTINCT * FROM buyers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
  AND customer_zip_code_prefix IS NOT NULL AND customer_city IS NOT NULL
  AND customer_state IS NOT NULL
"""

CLEAN_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id
           ORDER BY seller_zip_code_prefix, seller_city, seller_state) AS rn
  FROM sellers
  WHERE seller_id IS NOT NULL AND seller_zip_code_prefix IS NOT NULL
    AND seller_city IS NOT NULL AND seller_state IS NOT NULL) WHERE rn = 1
"""

CLEAN_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_name_length,
       TRY_CAST(trunc(product_description_length) AS INTEGER) AS product_description_length,
       product_photos_qty, product_weight_g,
       TRY_CAST(trunc(product_length_cm) AS INTEGER) AS product_length_cm,
       TRY_CAST(trunc(product_height_cm) AS INTEGER) AS product_height_cm,
       TRY_CAST(trunc(product_width_cm) AS INTEGER) AS product_width_cm
FROM (SELECT DISTINCT * FROM products
      WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
        AND product_name_length IS NOT NULL AND product_description_length IS NOT NULL
        AND NOT (CAST(product_description_length AS VARCHAR) = 'nan') AND product_photos_qty IS NOT NULL
        AND product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
        AND NOT (CAST(product_length_cm AS VARCHAR) = 'nan') AND product_height_cm IS NOT NULL
        AND NOT (CAST(product_height_cm AS VARCHAR) = 'nan') AND product_width_cm IS NOT NULL
        AND NOT (CAST(product_width_cm AS VARCHAR) = 'nan'))
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         {_ROUND2.format(c='price')} AS price, {_ROUND2.format(c='freight_value')} AS freight_value
  FROM order_items WHERE NOT (CAST(price AS VARCHAR) = 'nan') AND NOT (CAST(freight_value AS VARCHAR) = 'nan'))
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
  AND seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL AND price IS NOT NULL
  AND freight_value IS NOT NULL
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT order_id, payment_sequential, payment_type,
         CAST(trunc(payment_installments) AS INTEGER) AS payment_installments,
         {_ROUND2.format(c='payment_value')} AS payment_value
  FROM payments WHERE NOT (CAST(payment_installments AS VARCHAR) = 'nan') AND NOT (CAST(payment_value AS VARCHAR) = 'nan'))
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
  AND payment_installments IS NOT NULL AND payment_value IS NOT NULL
"""

CLEAN_REVIEWS_SQL = """
SELECT DISTINCT review_id, order_id, review_score, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
  AND review_comment_message IS NOT NULL AND review_creation_date IS NOT NULL
  AND review_answer_timestamp IS NOT NULL
"""

CLEAN_CATEGORIES_SQL = """
SELECT DISTINCT * FROM category_names
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
"""

CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id, order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date) AS rn
  FROM purchases
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL) WHERE rn = 1
"""

PURCHASE_DATES_SQL = """
SELECT DISTINCT order_purchase_timestamp FROM purchases
WHERE order_purchase_timestamp IS NOT NULL
"""

CLEAN_GEOLOCATION_SQL = """
SELECT DISTINCT * FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
  AND geolocation_lng IS NOT NULL AND geolocation_city IS NOT NULL
  AND geolocation_state IS NOT NULL AND NOT (CAST(geolocation_lat AS VARCHAR) = 'nan') AND NOT (CAST(geolocation_lng AS VARCHAR) = 'nan')
  AND geolocation_lat BETWEEN -33.75116944 AND 5.27438888
  AND geolocation_lng BETWEEN -73.98283055 AND -34.79314722
"""
