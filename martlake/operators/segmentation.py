"""Recency / frequency / monetary (RFM) customer segmentation, all on Spark.

Pipeline: purchase rows → per-person RFM → outlier fences on recency then
monetary → Box-Cox (recency, frequency) and cube root (monetary) →
standardising → k-means → silhouette, cluster profile and names → scoring of
new rows against the stored centres.

Nothing is collected but fitted parameters: quantiles, λ values, means,
deviations and k centres (a few numbers each). Silhouette, whose definition
needs every pair of points, is computed without materialising pairs: points are
dealt into blocks, every two blocks meet in one task, and each task reduces them
to per-(query, cluster) distance sums.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.stats import boxcox, fit_boxcox_lambda, quantile_values, sample_skewness
from martlake.session import keep, run_concurrently

MEASURES = ("recency", "frequency", "monetary")
FEATURES_T = ("recency_t", "frequency_t", "monetary_t")
FEATURES_Z = ("recency_z", "frequency_z", "monetary_z")

BASE_COLUMNS = ["order_id", "order_purchase_timestamp", "order_item_id", "product_id", "price",
                "payment_type", "payment_value", "customer_unique_id",
                "customer_zip_code_prefix", "product_category_name_english"]


# ------------------------------------------------------------ purchase rows
def rfm_base(orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame,
             customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Purchase rows: order × item × product × customer × category, each payment or NULLs.

    Only the ten kept columns matter and the result is distinct, so each
    dimension is first cut to the columns it contributes and made distinct;
    that removes fan-out from rows that differ only in dropped columns. Items
    meet their products and orders their customers while rows are still narrow. All joins on
    ``order_id`` come last, so that one partitioning serves them and the final ``distinct``.
    """
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    i = items.select("order_id", "order_item_id", "product_id", "price")
    pay = payments.select("order_id", "payment_type", "payment_value").repartition("order_id").distinct()
    prod = (products.select("product_id", "product_category_name").distinct()
            .join(categories.select("product_category_name", "product_category_name_english")
                  .distinct(), "product_category_name", "inner"))
    cust = customers.select("customer_id", "customer_unique_id",
                            "customer_zip_code_prefix").distinct()
    return (i.join(prod, "product_id", "inner")
            .join(o.join(cust, "customer_id", "inner"), "order_id", "inner")
            .join(pay, "order_id", "left")
            .select(*BASE_COLUMNS).distinct())


def _anchor(per_person: DataFrame) -> Column:
    """Latest of the persons' last purchase dates plus one day, as a scalar subquery."""
    return per_person.select(F.date_add(F.max("_last"), 1)).scalar()


def rfm_metrics(base: DataFrame) -> DataFrame:
    """Per person: days since last purchase (to latest + 1), row count, summed payment value.

    The persons are written to the shared folder first, as the latest purchase
    is sought among them too; the purchase rows are thus built only once.
    """
    per = keep(base.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("monetary")), "persons")
    return per.select("customer_unique_id",
                      F.datediff(_anchor(per), F.col("_last")).alias("recency"),
                      "frequency", "monetary")


def rfm_metrics_order_grain(base: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: recency as above, distinct orders, and each payment of those orders once."""
    person_orders = base.select("customer_unique_id", "order_id").distinct()
    paid = (person_orders.join(payments.select("order_id", "payment_value"), "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("monetary")))
    per = base.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count_distinct("order_id").alias("frequency"))
    return (per.join(paid, "customer_unique_id", "inner")
            .select("customer_unique_id", F.datediff(_anchor(per), F.col("_last")).alias("recency"),
                    "frequency", "monetary"))


# ---------------------------------------------------------------- outliers
def _fences(df: DataFrame, col: str) -> tuple[Column, Column, Column, Column]:
    """p5, p95 and the wide fences p5 − 1.5·s, p95 + 1.5·s (s = p95 − p5), as literals.

    The two quantiles are exact and found without gathering the column
    (:func:`martlake.functions.stats.quantile_values`).
    """
    p5, p95 = quantile_values(df, col, [0.05, 0.95])
    if p5 is None:
        none = F.lit(None).cast("double")
        return none, none, none, none
    s = p95 - p5
    return (F.lit(float(p5)), F.lit(float(p95)), F.lit(float(p5 - 1.5 * s)),
            F.lit(float(p95 + 1.5 * s)))


def outlier_counts(metrics: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per measure: p5, p95, the fences and how many values lie strictly outside them."""
    fences = {m: _fences(metrics, m) for m in measures}
    counts = metrics.agg(*[F.count_if((F.col(m) < fences[m][2]) | (F.col(m) > fences[m][3]))
                           .alias(m) for m in measures])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), fences[m][0].alias("p5"), fences[m][1].alias("p95"),
                 fences[m][2].alias("fence_low"), fences[m][3].alias("fence_high"),
                 F.col(m).alias("outliers"))
        for m in measures])).alias("o")).select("o.*")


def outlier_filter(metrics: DataFrame) -> DataFrame:
    """Drop rows with outlying recency, then outlying monetary with fences recomputed on the rest."""
    _, _, lo, hi = _fences(metrics, "recency")
    kept = metrics.filter(F.col("recency").between(lo, hi))
    _, _, lo2, hi2 = _fences(kept, "monetary")
    return kept.filter(F.col("monetary").between(lo2, hi2))


# ----------------------------------------------------------- transforms
def boxcox_fit(filtered: DataFrame, measures: tuple[str, ...] = ("recency", "frequency"),
               tol: float = 1e-6) -> DataFrame:
    """Maximum-likelihood Box-Cox λ and its log-likelihood per measure (NULL if not fittable)."""
    rows = [(m, *fit_boxcox_lambda(filtered, m, tol=tol)) for m in measures]
    return filtered.sparkSession.createDataFrame(
        rows, "measure string, lambda double, log_likelihood double")


def lambdas_of(fit: DataFrame) -> dict[str, float]:
    """The fitted λ values as a dict (a handful of numbers)."""
    return {r.measure: r["lambda"] for r in fit.collect()}


def skewness_report(filtered: DataFrame, lambdas: dict[str, float],
                    measures: tuple[str, ...] = ("recency", "frequency")) -> DataFrame:
    """Adjusted sample skewness of each measure raw and under log, sqrt and Box-Cox."""
    aggs, keys = [], []
    for m in measures:
        x = F.col(m).cast("double")
        transforms = {"raw": x, "log": F.log(x), "sqrt": F.sqrt(x)}
        lam = lambdas.get(m)
        transforms["boxcox"] = boxcox(x, lam) if lam is not None else F.lit(None).cast("double")
        for t, expr in transforms.items():
            keys.append((m, t))
            aggs.append(sample_skewness(expr).alias(f"{m}__{t}"))
    wide = filtered.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(t).alias("transform"),
                 F.col(f"{m}__{t}").alias("skewness")) for m, t in keys])).alias("s")).select("s.*")


def rfm_transform(filtered: DataFrame, lambdas: dict[str, float]) -> DataFrame:
    """Box-Cox of recency and frequency with their λ; real cube root of monetary."""
    return filtered.select(
        "customer_unique_id",
        boxcox("recency", lambdas["recency"]).alias("recency_t"),
        boxcox("frequency", lambdas["frequency"]).alias("frequency_t"),
        F.cbrt(F.col("monetary").cast("double")).alias("monetary_t"))


@dataclass
class Scaling:
    """Feature means and population deviations (0 deviation means a constant feature)."""

    means: dict[str, float]
    stds: dict[str, float]


def fit_scaling(transformed: DataFrame, features: tuple[str, ...] = FEATURES_T) -> Scaling:
    row = transformed.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                          *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    return Scaling({f: row[f"m_{f}"] for f in features}, {f: row[f"s_{f}"] for f in features})


def standardize_columns(scaling: Scaling, features: tuple[str, ...] = FEATURES_T,
                        out: tuple[str, ...] = FEATURES_Z) -> list[Column]:
    cols = []
    for f, o in zip(features, out):
        sd = scaling.stds[f]
        expr = (F.lit(0.0) if not sd else (F.col(f) - F.lit(scaling.means[f])) / F.lit(sd))
        cols.append(expr.alias(o))
    return cols


def rfm_standardize(transformed: DataFrame, scaling: Scaling | None = None) -> DataFrame:
    """z = (f − mean)/σ with the population deviation; a constant feature gives 0."""
    scaling = scaling or fit_scaling(transformed)
    return transformed.select("customer_unique_id", *standardize_columns(scaling))


# ----------------------------------------------------------------- k-means
def _vectors(features: DataFrame, cols: tuple[str, ...] = FEATURES_Z) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(features)


def fit_kmeans(features: DataFrame, k: int, seed: int, max_iter: int = 10_000,
               tol: float = 1e-7) -> KMeansModel:
    """Lloyd's k-means run to convergence (Spark initialises with k-means||); an error if it stops before."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                  predictionCol="label").fit(_vectors(features))
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means with k = {k} did not converge in {max_iter} iterations")
    return model


def kmeans_elbow(features: DataFrame, ks: range = range(1, 11), seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares per k. k = 1 is n·Σ population variances, by aggregate.

    The fits for different k are independent and run as concurrent Spark jobs
    over the same (checkpointed) features.
    """
    def fit(k: int):
        if k == 1:
            r = features.agg(F.count(F.lit(1)).alias("n"),
                             *[F.var_pop(c).alias(c) for c in FEATURES_Z]).first()
            return 1, float(r.n * sum((r[c] or 0.0) for c in FEATURES_Z))
        return k, float(fit_kmeans(features, k, seed).summary.trainingCost)

    rows = run_concurrently([(lambda k=k: fit(k)) for k in ks])
    return features.sparkSession.createDataFrame(rows, "k int, sse double")


def _nearest(centres: list[list[float]], cols: tuple[str, ...]) -> Column:
    """(squared distance, label) struct of the nearest centre; ties go to the lower label."""
    pairs = []
    for label, c in enumerate(centres):
        d = sum((F.col(col) - F.lit(float(v))) ** 2 for col, v in zip(cols, c))
        pairs.append(F.struct(d.alias("d"), F.lit(label).alias("label")))
    return F.array_min(F.array(*pairs))


def assign_clusters(features: DataFrame, centres: list[list[float]],
                    cols: tuple[str, ...] = FEATURES_Z) -> DataFrame:
    """Label each row with its nearest centre and the squared distance to it."""
    near = _nearest(centres, cols)
    return features.select("customer_unique_id", near["label"].cast("int").alias("label"),
                           near["d"].alias("sq_distance"))


# -------------------------------------------------------------- silhouette
def _blocks(rows: int, cores: int, block_points: int) -> int:
    """Into how many blocks to deal one side: enough to keep all cores busy, more only where a block would pass ``block_points``."""
    return max(1, math.ceil(rows / block_points), min(math.ceil(math.sqrt(4 * cores)), math.ceil(rows / 8192)))


def _distance_sums(queries: DataFrame, points: DataFrame, k: int, block_points: int) -> DataFrame:
    """Per query: the sums of its Euclidean distances to the points of each cluster, as an array ``dist``.

    Both sides (_key, label, x0..x2) are dealt into blocks by hash and every two
    blocks meet in one task. Every row is sent once for each block of the other
    side, so the rows sent grow with the number of blocks (see :func:`_blocks`).
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    parts = {side: _blocks(df.count(), cores, block_points) for side, df in (("q", queries), ("p", points))}
    met = {side: df.withColumn(side, F.pmod("_key", F.lit(parts[side])).cast("int"))
                   .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))))
                   .repartition(4 * parts["q"] * parts["p"], "q", "p")
           for side, other, df in (("q", "p", queries), ("p", "q", points))}
    names = [f"d{c}" for c in range(k)]

    def sums(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        own, x = (df[["x0", "x1", "x2"]].to_numpy(dtype=float) for df in (q, p))
        # left @ right = |own|^2 + |x|^2 - 2 own x, the squared distances
        left = np.column_stack([own, (own ** 2).sum(1), np.ones(len(own))])
        right = np.vstack([-2 * x.T, np.ones(len(x)), (x ** 2).sum(1)])
        onehot = np.zeros((len(p), k))
        onehot[np.arange(len(p)), p["label"].to_numpy(dtype=int)] = 1.0
        out = np.zeros((len(q), k))
        for i in range(0, len(q), 128):
            for j in range(0, len(p), 1024):  # pieces that fit a core's cache
                d = left[i:i + 128] @ right[:, j:j + 1024]
                np.sqrt(np.maximum(d, 0.0, out=d), out=d)
                out[i:i + 128] += d @ onehot[j:j + 1024]
        return q[["_key", "label"]].assign(**dict(zip(names, out.T)))

    found = met["q"].groupBy("q", "p").cogroup(met["p"].groupBy("q", "p")).applyInPandas(
        sums, ", ".join(["_key long", "label int", *(f"{c} double" for c in names)]))
    return found.groupBy("_key", "label").agg(F.array(*[F.sum(c) for c in names]).alias("dist"))


def _silhouette_of(sums: DataFrame, sizes: list[int]) -> DataFrame:
    """Silhouette per query from its distance sums to the clusters, which have ``sizes`` points."""
    own = lambda c: F.col("label") == c
    a = F.coalesce(*[F.when(own(c), F.col("dist")[c] / (n - 1)) for c, n in enumerate(sizes) if n > 1], F.lit(None))
    b = F.array_min(F.array(*[F.when(~own(c), F.col("dist")[c] / n) for c, n in enumerate(sizes) if n]))
    top = F.greatest(a, b)
    s = F.when(a.isNull() | b.isNull() | (top == 0), F.lit(0.0)).otherwise((b - a) / F.when(top != 0, top))
    return sums.select(s.alias("s"))


def silhouette(labelled: DataFrame, sample_size: int | None = None, seed: int = 42,
               block_points: int = 1_000_000) -> DataFrame:
    """Mean Euclidean silhouette; exact by default, or over a bounded random sample.

    ``labelled`` has one row per customer_unique_id, its label and the three
    standardised features. Exact mode scores every point against all others,
    in blocks of at most about ``block_points``. Sample mode scores a uniform sample of
    min(n, sample_size) points, each against all n points. Returns one row:
    silhouette, points.
    """
    counted = {int(r.label): r["count"] for r in labelled.groupBy("label").count().collect()}
    sizes = [counted.get(c, 0) for c in range(max(counted) + 1)]
    points = labelled.select(F.xxhash64(F.lit(seed), "customer_unique_id").alias("_key"), F.col("label").cast("int").alias("label"),
                             *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(FEATURES_Z)])
    queries = points if sample_size is None else points.orderBy("_key").limit(sample_size)
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # columns of its own, as both sides stem from one table
    return _silhouette_of(_distance_sums(queries, points, len(sizes), block_points), sizes).agg(
        F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("points"))


# ------------------------------------------------------------- profiling
def segment_profile(filtered: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cluster: customers and mean, min and max of raw recency, frequency and monetary."""
    j = filtered.join(labels.select("customer_unique_id", "label"), "customer_unique_id", "inner")
    aggs = [F.count(F.lit(1)).alias("customers")]
    for m in MEASURES:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.min(m).alias(f"{m}_min"),
                 F.max(m).alias(f"{m}_max")]
    return j.groupBy("label").agg(*aggs).orderBy("customers", "label")


# Segment names, assigned by the rules in :func:`default_segment_names`.
SEGMENT_NAMES = ("Loyal Customers", "Potential Customers", "New Customers", "Lost Customers")


def default_segment_names(profile_rows: list) -> dict[int, str]:
    """Highest mean frequency is Loyal; of the rest highest mean monetary is Potential;
    of the rest lowest mean recency is New; any others are Lost. Ties go to the lower label."""
    rest = sorted(profile_rows, key=lambda r: r.label)
    names: dict[int, str] = {}
    picks = ((SEGMENT_NAMES[0], lambda r: (-r.frequency_mean, r.label)),
             (SEGMENT_NAMES[1], lambda r: (-r.monetary_mean, r.label)),
             (SEGMENT_NAMES[2], lambda r: (r.recency_mean, r.label)))
    for name, key in picks:
        if not rest:
            break
        best = min(rest, key=key)
        names[best.label] = name
        rest = [r for r in rest if r.label != best.label]
    for r in rest:
        names[r.label] = SEGMENT_NAMES[3]
    return names


def segment_names(profile: DataFrame, name_map: dict[int, str] | None = None) -> DataFrame:
    """segment, label and customers per named cluster."""
    rows = profile.collect()
    names = name_map or default_segment_names(rows)
    return profile.sparkSession.createDataFrame(
        [(names[r.label], int(r.label), int(r.customers)) for r in rows if r.label in names],
        "segment string, label int, customers bigint")


@dataclass
class SegmentModel:
    """Everything needed to score new RFM rows: λ values, scaling, centres and names."""

    lambdas: dict[str, float]
    scaling: Scaling
    centres: list[list[float]]
    names: dict[int, str] = field(default_factory=dict)

    def to_frame(self, spark) -> DataFrame:
        """One row per stored parameter: kind, key, index and value."""
        number = lambda v: None if v is None else float(v)  # a constant measure has no λ
        rows = [("lambda", m, 0, number(v)) for m, v in self.lambdas.items()]
        rows += [("mean", f, 0, number(v)) for f, v in self.scaling.means.items()]
        rows += [("std", f, 0, float(v or 0.0)) for f, v in self.scaling.stds.items()]
        rows += [("centre", str(lbl), i, float(v)) for lbl, c in enumerate(self.centres)
                 for i, v in enumerate(c)]
        rows += [("name", self.names[lbl], lbl, float(lbl)) for lbl in sorted(self.names)]
        return spark.createDataFrame(rows, "kind string, key string, idx int, value double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "SegmentModel":
        rows = df.collect()
        lambdas = {r.key: r.value for r in rows if r.kind == "lambda"}
        means = {r.key: r.value for r in rows if r.kind == "mean"}
        stds = {r.key: r.value for r in rows if r.kind == "std"}
        k = 1 + max(int(r.key) for r in rows if r.kind == "centre")
        centres = [[0.0] * 3 for _ in range(k)]
        for r in rows:
            if r.kind == "centre":
                centres[int(r.key)][r.idx] = r.value
        names = {r.idx: r.key for r in rows if r.kind == "name"}
        return cls(lambdas, Scaling(means, stds), centres, names)


def segment_predict(metrics: DataFrame, model: SegmentModel) -> DataFrame:
    """Transform new RFM rows in full with the stored parameters and name the nearest centre."""
    t = rfm_transform(metrics, model.lambdas)
    z = t.select("customer_unique_id", *standardize_columns(model.scaling))
    labelled = assign_clusters(z, model.centres)
    names = F.create_map(*[x for lbl, nm in sorted(model.names.items())
                           for x in (F.lit(lbl), F.lit(nm))]) if model.names else None
    seg = names[F.col("label")] if names is not None else F.lit(None).cast("string")
    return labelled.select("customer_unique_id", "label", seg.alias("segment"))


# Expected-result SQL (DuckDB) for the purchase rows and RFM measures, over the silver
# tables (wrap with ``martlake.operators.star.over_sources`` to run on landed tables).
RFM_BASE_SQL = """
SELECT DISTINCT o.order_id, o.order_purchase_timestamp, i.order_item_id, i.product_id, i.price,
       p.payment_type, p.payment_value, c.customer_unique_id, c.customer_zip_code_prefix,
       cat.product_category_name_english
FROM clean_orders o
JOIN clean_order_items i ON i.order_id = o.order_id
LEFT JOIN clean_payments p ON p.order_id = o.order_id
JOIN clean_products pr ON pr.product_id = i.product_id
JOIN clean_customers c ON c.customer_id = o.customer_id
JOIN clean_categories cat ON cat.product_category_name = pr.product_category_name
"""
RFM_METRICS_SQL = f"""
SELECT customer_unique_id,
       CAST(datediff('day', max(order_purchase_timestamp), any_value(anchor)) AS INTEGER) AS recency,
       count(*) AS frequency, coalesce(sum(payment_value), 0) AS monetary
FROM ({RFM_BASE_SQL}) b,
     (SELECT max(order_purchase_timestamp) + 1 AS anchor FROM ({RFM_BASE_SQL})) a
GROUP BY customer_unique_id
"""
RFM_METRICS_ORDER_GRAIN_SQL = f"""
WITH b AS ({RFM_BASE_SQL}),
a AS (SELECT max(order_purchase_timestamp) + 1 AS anchor FROM b),
po AS (SELECT DISTINCT customer_unique_id, order_id FROM b),
paid AS (SELECT po.customer_unique_id, coalesce(sum(p.payment_value), 0) AS monetary
         FROM po LEFT JOIN clean_payments p ON p.order_id = po.order_id
         GROUP BY po.customer_unique_id)
SELECT b.customer_unique_id,
       CAST(datediff('day', max(b.order_purchase_timestamp), any_value(a.anchor)) AS INTEGER)
         AS recency,
       count(DISTINCT b.order_id) AS frequency, any_value(paid.monetary) AS monetary
FROM b, a, paid WHERE paid.customer_unique_id = b.customer_unique_id
GROUP BY b.customer_unique_id
"""
OUTLIER_COUNTS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
q AS (SELECT measure, p5, p95, p5 - 1.5 * (p95 - p5) AS fence_low, p95 + 1.5 * (p95 - p5) AS fence_high
      FROM (SELECT 'recency' AS measure, quantile_cont(recency, 0.05) AS p5,
                   quantile_cont(recency, 0.95) AS p95 FROM m
            UNION ALL SELECT 'frequency', quantile_cont(frequency, 0.05),
                   quantile_cont(frequency, 0.95) FROM m
            UNION ALL SELECT 'monetary', quantile_cont(monetary, 0.05),
                   quantile_cont(monetary, 0.95) FROM m))
SELECT q.measure, q.p5, q.p95, q.fence_low, q.fence_high,
       (SELECT count(*) FROM m WHERE
          CASE q.measure WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency
                         ELSE monetary END NOT BETWEEN q.fence_low AND q.fence_high) AS outliers
FROM q
"""
OUTLIER_FILTER_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
r AS (SELECT quantile_cont(recency, 0.05) AS p5, quantile_cont(recency, 0.95) AS p95 FROM m),
k AS (SELECT m.* FROM m, r
      WHERE recency BETWEEN r.p5 - 1.5 * (r.p95 - r.p5) AND r.p95 + 1.5 * (r.p95 - r.p5)),
v AS (SELECT quantile_cont(monetary, 0.05) AS p5, quantile_cont(monetary, 0.95) AS p95 FROM k)
SELECT k.* FROM k, v
WHERE monetary BETWEEN v.p5 - 1.5 * (v.p95 - v.p5) AND v.p95 + 1.5 * (v.p95 - v.p5)
"""
