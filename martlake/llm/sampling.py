"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame | None, label: str, per_class: int) -> pd.DataFrame:
    """The rows of :func:`labelled_rows`, brought to the driver."""
    return labelled_rows(docs, labels, label, per_class).toPandas().sort_values("doc_id", ignore_index=True)


def labelled_rows(docs: DataFrame, labels: DataFrame | None, label: str, per_class: int, max_chars: int = 20_000, slices: int = 16) -> DataFrame:
    """About ``per_class`` whole texts (columns ``doc_id``, ``text``, ``label``) of each value of ``label``, or all if there are fewer.

    ``labels`` holds doc_id and the label; without it ``docs`` does. Only documents that can be used are
    drawn from: rows without doc_id, label or text, texts over ``max_chars``
    characters and labels whose document is gone are dropped first, and
    repeated rows count once; of several texts or labels of one doc_id the
    smallest is taken. Rows are taken by the hash of doc_id, so reruns agree,
    and within ``slices`` parts of each class, so no task sorts a whole class.
    The result holds at most classes x (per_class + slices) x max_chars characters.
    """
    usable = docs.where(F.col("doc_id").isNotNull() & (F.length("text") <= max_chars))
    rated = usable if labels is None else usable.select("doc_id").join(labels.select("doc_id", label), "doc_id")
    known = rated.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label")).distinct()
    turn = Window.partitionBy("_label", F.pmod(F.hash("doc_id"), F.lit(slices))).orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("_turn", F.row_number().over(turn)).where(F.col("_turn") <= -(-per_class // slices)).drop("_turn")
    texts = usable.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min(F.struct("_label", "text")).alias("one"))
    return texts.select("doc_id", "one.text", F.col("one._label").alias(label))
