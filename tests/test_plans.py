"""Plan shape: no row-at-a-time Python, no cartesian products, filters reach the scans."""

import pytest
from pyspark.sql import functions as F

from martlake.operators import reports, segmentation as seg
from martlake.operators.joins import join_per_key
from martlake.plans.refresh import StarFrames
from martlake.plans.segmentation import rfm_from_silver
from martlake.sources.tables import RELATIONAL_TABLES, read_source, read_sources
from tests.conftest import plan_text, sf

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "PythonUDF")


@pytest.fixture(scope="module")
def frames(spark):
    return StarFrames(read_sources(spark, sf(), RELATIONAL_TABLES))


@pytest.mark.parametrize("name", ["fact_sales", "fact_sales_single_payment", "sales_mart",
                                  "dim_customer", "dim_date", "category_monthly_revenue",
                                  "clean_order_items"])
def test_star_plans_are_clean(frames, name):
    plan = plan_text(frames[name])
    assert not [f for f in FORBIDDEN if f in plan]


def test_rfm_plan_is_clean(frames):
    plan = plan_text(seg.rfm_metrics(rfm_from_silver(frames)))
    assert not [f for f in FORBIDDEN if f in plan]


def test_reports_aggregate_map_side_and_prune_columns(spark):
    df = reports.orders_by_status(read_source(spark, sf(), "purchases"))
    plan = plan_text(df)
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<order_status:string>" in plan


def test_fact_joins_on_order_share_one_partitioning(frames):
    plan = plan_text(frames["fact_sales"])
    assert "Generate" in plan and "explode(" in plan and "WindowGroupLimit" in plan


@pytest.fixture
def skew_settings(spark):
    """No broadcasts and low thresholds, so that small tables show how large ones are joined."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_dominant_key_is_split_against_a_deduplicated_side(spark, skew_settings, how):
    rows = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 3 = 0, id % 500, 7) AS k", "id AS v")
    keys = spark.range(500).selectExpr("id AS k").groupBy("k").agg(F.sum("k").alias("total"))
    joined = join_per_key(rows, keys, "k", how)
    assert len(joined.collect()) == 200_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
