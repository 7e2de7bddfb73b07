"""Run a fitted numpy model over the whole text of every row."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_scores(docs: DataFrame, model: object, method: str, returns: str, into: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct of the model's answers in column ``into``, which replaces one of that name.

    ``model.<method>`` gets a list of texts (None for NULL) and returns an array for each field of ``returns``.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.pandas_udf(returns)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        apply = getattr(pickle.loads(shipped.value), method)
        for texts in batches:
            yield pd.DataFrame(apply(texts.tolist()))

    return docs.withColumn(into, run(F.col(text)))
