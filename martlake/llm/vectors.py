"""Which embedding vectors can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, v) of the vectors in double precision, and their length.

    Left out are vectors that are NULL, zero, hold NULL or non-finite
    components, or differ in length from most. Rows that repeat a vec_id are
    reduced to one.
    """
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & fine).select("vec_id", v.alias("v"))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (size["n"] if size else 0)).dropDuplicates(["vec_id"]), size["n"] if size else 1


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def unit(m: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safely for very large and very small ones."""
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)
