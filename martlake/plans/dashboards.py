"""Dashboard reports from a folder of landed source tables (``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import dashboards, places, sales, sequences
from martlake.plans.refresh import StarFrames
from martlake.sources.tables import read_sources


def _tables(spark: SparkSession, folder: str, *names: str) -> StarFrames:
    return StarFrames(read_sources(spark, folder, names))


def geolocation_point_choice(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.geolocation_point_choice(_tables(spark, folder, "geolocation")["clean_geolocation"])


def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "purchases", "order_items", "order_reviews")
    return dashboards.executive_overview(t.sources["purchases"], t["clean_order_items"], t.sources["order_reviews"])


def state_trade_lanes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "purchases", "order_items", "buyers", "sellers", "geolocation")
    return dashboards.state_trade_lanes(t["clean_orders"], t["clean_order_items"], t["clean_customers"],
                                        t["clean_sellers"], t["clean_geolocation"])


def category_review_words(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "order_reviews", "order_items", "products", "category_names")
    return dashboards.category_review_words(t["clean_reviews"], t["clean_order_items"], t["dim_product"],
                                            spark.read.parquet(f"{folder}/lemmas.parquet"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.products_bought_together(_tables(spark, folder, "order_items")["clean_order_items"])


def price_before_order(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "order_items", "purchases")
    return sales.price_before_order(t["clean_order_items"], t.sources["purchases"])


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "order_items", "purchases", "buyers", "sellers", "products", "category_names")
    return sales.sales_cube(t["clean_order_items"], t.sources["purchases"], t.sources["buyers"], t.sources["sellers"], t["dim_product"])


def repeat_purchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "purchases", "buyers")
    return sales.repeat_purchase_survival(t.sources["purchases"], t.sources["buyers"])


def nearest_sellers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "buyers", "sellers", "geolocation")
    return places.nearest_sellers(t["clean_customers"], t["clean_sellers"], t["clean_geolocation"])


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "order_items", "purchases", "buyers", "products", "category_names")
    return sequences.purchase_sequences(sequences.purchase_steps(t["clean_order_items"], t.sources["purchases"], t.sources["buyers"], t["dim_product"]))
