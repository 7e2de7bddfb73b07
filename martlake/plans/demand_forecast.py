"""The category demand job: forecast eight weeks, and record how the forecast compares with repeating the last mean."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from martlake.operators import demand_forecast as demand
from martlake.plans.refresh import StarFrames
from martlake.session import cut_lineage
from martlake.sources.lake import Lake

RUNS_LAYER, RUNS_TABLE = "ml", "category_demand_runs"
RUN = "finished_at timestamp, start date, squared_error double, repeated_mean_error double"


def run_forecast(lake: Lake, sources: dict[str, DataFrame], start: _dt.date | None = None) -> DataFrame:
    """(category, week_start, item_lines) for the eight weeks from ``start``, by default the latest eight with purchases.

    A row of ``ml.category_demand_runs`` records the squared error over these
    weeks beside that of a forecast that repeats each category's mean. Weeks
    still to come count as weeks without sales there. Without any purchase date the forecast is empty.
    """
    t = StarFrames(sources)
    start = start or demand.default_start(sources["purchases"]) or _dt.date.today()
    weeks = cut_lineage(demand.weekly_lines(t["clean_order_items"], sources["purchases"], t["clean_products"], start))
    found = cut_lineage(demand.forecast(weeks, start))
    entry = (_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), start, *demand.squared_errors(found, weeks, start))
    lake.write(lake.spark.createDataFrame([entry], RUN), RUNS_LAYER, RUNS_TABLE, mode="incremental")
    return found
