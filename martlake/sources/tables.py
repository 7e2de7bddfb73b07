"""Declared schemas of the marketplace source tables and a loader for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, D, DT, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.LongType()

# The nine relational source tables plus the photo listing, by their landing names.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", DT), ("order_approved_at", DT),
        ("order_delivered_carrier_date", DT), ("order_delivered_customer_date", DT),
        ("order_estimated_delivery_date", DT),
    ),
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", D), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", DT), ("price", D), ("freight_value", D),
    ),
    "payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", D), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", DT),
        ("review_answer_timestamp", DT),
    ),
    "product_photos": _schema(
        ("path", S), ("modification_time", T.TimestampType()), ("length", L),
        ("content", T.BinaryType()),
    ),
}

# The nine tables the nightly load lands in bronze, in landing order.
RELATIONAL_TABLES: tuple[str, ...] = (
    "buyers", "sellers", "products", "purchases", "order_items",
    "payments", "order_reviews", "category_names", "geolocation",
)

# Declared primary keys of the keyed source tables.
PRIMARY_KEYS: dict[str, str] = {
    "category_names": "product_category_name",
    "sellers": "seller_id",
    "buyers": "customer_id",
    "products": "product_id",
    "purchases": "order_id",
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("purchases", "customer_id", "buyers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "order_id", "purchases", "order_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "purchases", "order_id"),
    ("order_reviews", "order_id", "purchases", "order_id"),
)


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<base_dir>/<name>.parquet``.

    Columns are selected by their declared names so a wider file still yields
    the declared shape; Parquet column pruning and filter pushdown stay intact.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in SOURCE_SCHEMAS[name].fields])


def read_sources(spark: SparkSession, base_dir: str,
                 names: tuple[str, ...] = RELATIONAL_TABLES) -> dict[str, DataFrame]:
    """Read several source tables into a name → DataFrame map."""
    return {n: read_source(spark, base_dir, n) for n in names}
