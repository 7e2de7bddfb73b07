"""Late-delivery forecasts: features worked out by hand, quality on held-out months, and what must not matter."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake.operators import delivery_forecast as late
from martlake.plans.delivery_forecast import run_forecast
from martlake.sources.lake import Lake
from martlake.sources.tables import SOURCE_SCHEMAS, read_sources
from tests.conftest import data_dirs, sf

NAMES = ("purchases", "order_items", "products", "buyers", "sellers")


def frames(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SOURCE_SCHEMAS[n]) for n in NAMES}


def test_features_of_a_small_order(spark):
    day = lambda n: dt.date(2023, 5, n)
    order = ("o1", "c1", "delivered", day(1), day(2), day(3), day(12), day(11))
    items = [("o1", 1, "p1", "s1", day(4), 10.0, 1.5), ("o1", 1, "p1", "s1", day(4), 10.0, 1.5), ("o1", 2, "p9", None, day(6), 5.0, 0.5)]
    src = frames(spark, purchases=[order, order, ("o2", "c9", None, day(2), None, None, None, None)], order_items=items,
                 products=[("p1", "toys", 1, 1.0, 1, 300, 2.0, 3.0, 4.0)], buyers=[("c1", "u1", 21000, "x", "RJ")], sellers=[("s1", 23000, "y", "RJ")])
    got = {r.order_id: r for r in late.order_features(*src.values()).collect()}
    assert [got["o1"][f] for f in late.FEATURES] == [10, 2, 5, 5, 2, 1, 300, 24, 15, 2, 1, 1, 2] and got["o1"].late == 1
    assert [got["o2"][f] for f in late.FEATURES] == [-1, 3, 5] + [-1] * 10 and got["o2"].late is None
    assert late.train(late.order_features(*src.values()), day(30)) == pytest.approx(2 / 3)


def test_forecast_ranks_late_orders_first_and_ignores_their_outcome(spark, scratch_dir):
    sources = read_sources(spark, sf("sf0.1"), NAMES)
    lake = Lake(spark, f"{scratch_dir}/late", register=False)
    first = {r.order_id: r.late_probability for r in run_forecast(lake, sources).collect()}
    start = late.period_start(sources["purchases"])
    orders = sources["purchases"].groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("p")).where(F.col("p") >= F.lit(start))
    assert set(first) == {r.order_id for r in orders.select("order_id").collect()}
    assert all(0 <= p <= 1 for p in first.values())
    assert lake.read("ml", "late_delivery_runs").first().area_under_roc > 0.8
    hidden = {c: F.when(F.col("order_purchase_timestamp") < F.lit(start), F.col(c)) for c in
              ("order_status", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    again = run_forecast(lake, sources | {"purchases": sources["purchases"].withColumns(hidden)})
    assert {r.order_id: r.late_probability for r in again.collect()} == first


@pytest.mark.parametrize("folder", data_dirs())
def test_forecast_runs_on_small_and_odd_tables(spark, scratch_dir, folder):
    lake = Lake(spark, f"{scratch_dir}/late_{folder.rsplit('/', 1)[1]}", register=False)
    got = run_forecast(lake, read_sources(spark, folder, NAMES))
    assert got.where("late_probability IS NULL").isEmpty() and got.count() == got.select("order_id").distinct().count() > 0
