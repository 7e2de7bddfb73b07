"""Category demand: a forecast worked out by hand, quality on real weeks, and what must not matter."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake.operators import demand_forecast as demand
from martlake.plans.demand_forecast import run_forecast
from martlake.sources.lake import Lake
from martlake.sources.tables import read_sources
from tests.conftest import data_dirs, rows, sf

NAMES = ("order_items", "purchases", "products")
START = dt.date(2023, 5, 1)


def test_short_history_worked_out(spark):
    # two weeks of history; each week weighs half as much as the one eight weeks later
    weeks = spark.createDataFrame([("toys", -1, 4), ("toys", -2, 2), ("pets", -2, 3), ("toys", 0, 5), ("new", 1, 9)], "category string, week int, n long")
    got = demand.forecast(weeks, START)
    fade = 0.5 ** (1 / 8)
    toys, pets = (4 + 2 * fade) / (1 + fade), 3 * fade / (1 + fade)
    assert {(r.category, r.week_start): r.item_lines for r in got.collect()} == pytest.approx(
        {(c, START + dt.timedelta(7 * w)): mean for c, mean in (("toys", toys), ("pets", pets)) for w in range(8)})
    assert demand.squared_errors(got, weeks, START) == pytest.approx(
        ((toys - 5) ** 2 + 7 * toys**2 + 8 * pets**2, (6 / 8 - 5) ** 2 + 7 * (6 / 8) ** 2 + 8 * (3 / 8) ** 2))
    assert demand.forecast(weeks.limit(0), START).isEmpty()


@pytest.mark.parametrize("steady,change", [(True, 64), (False, 2)])
def test_half_life_follows_the_past(spark, steady, change):
    # noise around a constant calls for a long memory, steady growth for a short one
    n = lambda w: (90, 110)[w % 2] if steady else 2000 + 10 * w
    weeks = spark.createDataFrame([("toys", w, n(w)) for w in range(-120, 0)], "category string, week int, n long")
    fade = 0.5 ** (1 / change)
    expected = sum(n(w) * fade ** (-1 - w) for w in range(-120, 0)) / sum(fade**k for k in range(120))
    assert demand.forecast(weeks, START).first().item_lines == pytest.approx(expected)


@pytest.mark.parametrize("folder", [*data_dirs(), sf("sf0.1")])
def test_forecast_is_no_worse_than_the_mean_and_ignores_the_future(spark, scratch_dir, folder):
    lake, sources = Lake(spark, f"{scratch_dir}/demand_{folder.rsplit('/', 1)[1]}", register=False), read_sources(spark, folder, NAMES)
    got = rows(run_forecast(lake, sources).collect())
    run = lake.read("ml", "category_demand_runs").first()
    assert got and run.squared_error <= 1.1 * run.repeated_mean_error
    earlier = sources["purchases"].where(F.col("order_purchase_timestamp") < F.lit(run.start))
    assert rows(run_forecast(lake, sources | {"purchases": earlier}, run.start).collect()) == got
