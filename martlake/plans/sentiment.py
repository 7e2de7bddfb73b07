"""The sentiment job: label cleaned reviews, split, fit, evaluate, save and record.

The fitted pipeline is saved under ``<lake root>/models/sentiment/<run id>``
(a fresh folder per run, so a saved model is never overwritten) and every run
appends one entry to the ``ml.sentiment_runs`` table: run id, model path,
side sizes, accuracy and parameters. Scoring jobs load the latest entry's
model.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators import sentiment as s
from martlake.sources.lake import Lake

RUNS_LAYER, RUNS_TABLE = "ml", "sentiment_runs"


def train_and_record(lake: Lake, clean_reviews: DataFrame) -> tuple[PipelineModel, DataFrame,
                                                                       DataFrame]:
    """Fit on the training side of all cleaned reviews; save and record the run.

    Returns the model, the evaluation row and the training-row predictions.
    The split is a pure function of each row's values, so fitting, evaluating
    and counting see the same sides even when they recompute it.
    """
    split = s.with_split_side(clean_reviews)
    fitted = s.sentiment_pipeline().fit(split.filter(F.col("side") == "train"))
    stamp = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{lake.root}/models/sentiment/{stamp}"
    fitted.write().save(path)
    # Score with the saved model as reloaded, exactly as later scoring jobs will.
    model = PipelineModel.load(path)
    train_preds = s.training_predictions(model, split.filter(F.col("side") == "train"))
    evaluation = s.sentiment_evaluate(model, split)
    row = evaluation.first()
    entry = lake.spark.createDataFrame(
        [(stamp, path, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
          *[row[c] for c in evaluation.columns])],
        "run_id string, model_path string, finished_at timestamp, train_rows bigint, "
        "test_rows bigint, accuracy double, num_features int, max_iter int, reg_param double, "
        "split string, seed int")
    mode = "incremental" if lake.exists(RUNS_LAYER, RUNS_TABLE) else "full"
    lake.write(entry, RUNS_LAYER, RUNS_TABLE, mode=mode)
    evaluation_rows = lake.spark.createDataFrame([row], evaluation.schema)
    return model, evaluation_rows, train_preds


def latest_model_path(lake: Lake) -> str:
    runs = lake.read(RUNS_LAYER, RUNS_TABLE)
    return runs.orderBy(F.desc("finished_at"), F.desc("run_id")).select("model_path").first()[0]


def load_latest_model(lake: Lake) -> PipelineModel:
    """The most recently recorded sentiment model."""
    return PipelineModel.load(latest_model_path(lake))
