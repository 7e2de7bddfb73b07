"""The late-delivery job: learn from delivered orders, forecast the latest months, save the model and record its quality."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators import delivery_forecast as late
from martlake.session import cut_lineage
from martlake.sources.lake import Lake

RUNS_LAYER, RUNS_TABLE = "ml", "late_delivery_runs"


def run_forecast(lake: Lake, sources: dict[str, DataFrame]) -> DataFrame:
    """(order_id, late_probability) of every order of the latest three purchase months, whatever its status.

    The fitted pipeline is saved in a fresh folder under the lake, and a row
    of ``ml.late_delivery_runs`` records where, with the area under the ROC
    curve over the forecast orders whose outcome is known by now.
    """
    start = late.period_start(sources["purchases"])
    names = ("purchases", "order_items", "products", "buyers", "sellers")
    features = cut_lineage(late.order_features(*(sources[n] for n in names)))
    model = late.train(features, start)
    run_id, path = uuid.uuid4().hex, None
    if not isinstance(model, float):
        path = f"{lake.root}/models/late_delivery/{run_id}"
        model.write().save(path)
        # Score with the saved model as reloaded, exactly as later scoring jobs will.
        model = PipelineModel.load(path)
    scored = late.forecast(model, features.where(F.col("purchased") >= F.lit(start)))
    entry = (run_id, path, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), start, late.area_under_roc(scored))
    lake.write(lake.spark.createDataFrame([entry], "run_id string, model_path string, finished_at timestamp, period_start date, area_under_roc double"),
               RUNS_LAYER, RUNS_TABLE, mode="incremental")
    return scored.select("order_id", "late_probability")
