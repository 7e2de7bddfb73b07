"""Forecast, when an order is placed, whether it will arrive after its estimated date.

The features are what is known at purchase: both dates, the item lines, the
products and where buyer and seller are. A random forest learns from orders
that were delivered before the forecast period. Its splits are chosen by counts
of orders, which add up to the same numbers in any order, so a rerun gives the
same forest to the last bit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.joins import join_per_key
from martlake.session import cut_lineage

FEATURES = ["promised_days", "purchase_weekday", "purchase_month", "dispatch_days", "item_lines", "sellers", "weight_g", "volume_cm3",
            "price", "freight_value", "same_state", "same_region", "buyer_region"]
MONTHS, TREES, DEPTH, SEED = 3, 60, 7, 22


def _smallest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the smallest of the chosen columns where a key is repeated."""
    return rows.groupBy(*keys).agg(F.min(F.struct(*values)).alias("one")).select(*keys, "one.*")


def _total(column: str) -> Column:
    # summed as decimals: doubles would add up differently from run to run
    return F.sum(F.col(column).cast("decimal(18,3)")).cast("double")


def order_features(purchases: DataFrame, items: DataFrame, products: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order_id: ``FEATURES``, the purchase date, and the outcome columns ``delivered`` and ``late``.

    Of a repeated order the earliest purchase and estimate count; repeated item
    lines count once. The outcome is NULL until there is a delivery and an estimate; unknown
    features are -1. Orders without a purchase date are left out.
    """
    orders = purchases.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_purchase_timestamp").alias("purchased"),
        F.min("order_estimated_delivery_date").alias("estimated"), F.max("order_delivered_customer_date").alias("delivered")).where("purchased IS NOT NULL")
    place = lambda rows, key, who: _smallest(rows, [key], [f"{who}_state", f"{who}_zip_code_prefix"]).select(
        key, F.trim(f"{who}_state").alias(f"{who}_state"), F.floor(F.col(f"{who}_zip_code_prefix") / 10_000).alias(f"{who}_region"))
    size = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    goods = _smallest(products.select("product_id", "product_weight_g", F.when(size < 1e9, size).alias("volume")),
                      ["product_id"], ["product_weight_g", "volume"])
    lines = _smallest(items, ["order_id", "order_item_id"], ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"])
    lines = join_per_key(lines, goods, "product_id", "left")
    lines = join_per_key(lines, place(sellers, "seller_id", "seller"), "seller_id", "left")
    baskets = lines.groupBy("order_id").agg(
        F.max("shipping_limit_date").alias("dispatch_by"), F.count("*").alias("item_lines"), F.count_distinct("seller_id").alias("sellers"),
        _total("product_weight_g").alias("weight_g"), _total("volume").alias("volume_cm3"), _total("price").alias("price"),
        _total("freight_value").alias("freight_value"), F.min("seller_state").alias("seller_state"), F.min("seller_region").alias("seller_region"))
    known = orders.join(place(buyers, "customer_id", "customer"), "customer_id", "left").join(baskets, "order_id", "left")
    features = {
        "promised_days": F.date_diff("estimated", "purchased"), "purchase_weekday": F.dayofweek("purchased"), "purchase_month": F.month("purchased"),
        "dispatch_days": F.date_diff("dispatch_by", "purchased"), "same_state": F.col("customer_state") == F.col("seller_state"),
        "same_region": F.col("customer_region") == F.col("seller_region"), "buyer_region": F.col("customer_region")}
    return known.select("order_id", "purchased", "delivered", (F.col("delivered") > F.col("estimated")).cast("int").alias("late"),
                        *(F.coalesce(features.get(f, F.col(f)).cast("double"), F.lit(-1.0)).alias(f) for f in FEATURES))


def period_start(purchases: DataFrame, months: int = MONTHS):
    """First day of the forecast period: the latest purchase month and the ``months`` - 1 before it."""
    return purchases.select(F.add_months(F.trunc(F.max("order_purchase_timestamp"), "month"), 1 - months)).first()[0]


def train(features: DataFrame, start) -> PipelineModel | float:
    """A forest fitted on orders purchased and delivered before ``start``; the share of late ones if they don't differ.

    Training rows are dealt out and sorted by order_id, so every run samples the same ones.
    """
    past = features.where((F.col("purchased") < F.lit(start)) & (F.col("delivered") < F.lit(start)) & F.col("late").isNotNull())
    n, late = past.agg(F.count("*"), F.coalesce(F.sum("late"), F.lit(0))).first()
    if late in (0, n):
        return (late + 1) / (n + 2)
    rows = cut_lineage(past.repartition(max(8, n // 100_000), "order_id").sortWithinPartitions("order_id"))
    forest = RandomForestClassifier(labelCol="late", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=20, featureSubsetStrategy="0.6", seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def forecast(model: PipelineModel | float, features: DataFrame) -> DataFrame:
    """``features`` with ``late_probability``, from 0 to 1."""
    if isinstance(model, float):
        return features.withColumn("late_probability", F.lit(model))
    return model.transform(features).withColumn("late_probability", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float | None:
    """How well the forecast ranks late orders before others, over orders with a known outcome; None if they don't differ."""
    known = scored.where("late IS NOT NULL").select("late", "late_probability")
    if known.select("late").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="late_probability").evaluate(known)
