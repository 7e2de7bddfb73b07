"""The customer segmentation job: purchase rows to named segments, on the cluster.

Steps: purchase rows → RFM per person → outlier filter → Box-Cox λ fit →
transform → standardise → k-means (k = 4, seed 22) → silhouette → profile and
names. Intermediate results that several passes read (the filtered RFM rows
and the standardised features) are written to the shared checkpoint
folder, so iterative fits rescan a compact table instead of recomputing the
joins. Only fitted parameters come back to the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators import segmentation as seg
from martlake.session import cut_lineage, keep
from martlake.sources.lake import Lake


@dataclass
class SegmentationRun:
    base: DataFrame
    metrics: DataFrame
    filtered: DataFrame
    lambdas: dict
    transformed: DataFrame
    scaling: seg.Scaling
    features: DataFrame
    kmeans: KMeansModel
    labels: DataFrame
    inertia: float
    silhouette: float | None
    profile: DataFrame
    names: dict
    model: seg.SegmentModel

    def customers(self) -> DataFrame:
        """One row per clustered customer: raw RFM, label and segment name."""
        names = F.create_map(*[x for lbl, nm in sorted(self.names.items())
                               for x in (F.lit(lbl), F.lit(nm))])
        return (self.filtered.join(self.labels.select("customer_unique_id", "label"),
                                   "customer_unique_id", "inner")
                .select("customer_unique_id", "recency", "frequency", "monetary", "label",
                        names[F.col("label")].alias("segment")))


def rfm_from_silver(tables: dict[str, DataFrame]) -> DataFrame:
    """Purchase rows from cleaned tables keyed by their rule names (clean_orders, ...)."""
    return seg.rfm_base(tables["clean_orders"], tables["clean_order_items"],
                        tables["clean_products"], tables["clean_payments"],
                        tables["clean_customers"], tables["clean_categories"])


def prepare_features(base: DataFrame) -> tuple[DataFrame, DataFrame, dict, DataFrame,
                                               seg.Scaling, DataFrame]:
    """metrics, filtered rows, λ values, transformed rows, scaling and standardised features."""
    metrics = seg.rfm_metrics(base)
    filtered = keep(seg.outlier_filter(metrics), "filtered-persons")
    lambdas = seg.lambdas_of(seg.boxcox_fit(filtered))
    transformed = seg.rfm_transform(filtered, lambdas)
    scaling = seg.fit_scaling(transformed)
    features = cut_lineage(seg.rfm_standardize(transformed, scaling))
    return metrics, filtered, lambdas, transformed, scaling, features


def fit_segments(features: DataFrame, k: int = 4, seed: int = 22) -> tuple[KMeansModel, DataFrame]:
    """k-means model and per-customer label with squared distance to its centre."""
    km = seg.fit_kmeans(features, k, seed)
    centres = [list(map(float, c)) for c in km.clusterCenters()]
    return km, seg.assign_clusters(features, centres)


def run_segmentation(base: DataFrame, k: int = 4, seed: int = 22,
                     silhouette_sample: int | None = None,
                     name_map: dict[int, str] | None = None) -> SegmentationRun:
    metrics, filtered, lambdas, transformed, scaling, features = prepare_features(base)
    km, labels = fit_segments(features, k, seed)
    labels = cut_lineage(labels)
    inertia = float(labels.agg(F.sum("sq_distance")).first()[0] or 0.0)
    labelled = cut_lineage(features.join(labels.select("customer_unique_id", "label"),
                                         "customer_unique_id"))
    sil = seg.silhouette(labelled, sample_size=silhouette_sample).first().silhouette
    profile = seg.segment_profile(filtered, labels)
    names = name_map or seg.default_segment_names(profile.collect())
    centres = [list(map(float, c)) for c in km.clusterCenters()]
    model = seg.SegmentModel(lambdas, scaling, centres, names)
    return SegmentationRun(base, metrics, filtered, lambdas, transformed, scaling, features, km,
                           labels, inertia, sil, profile, names, model)


def save_run(lake: Lake, run: SegmentationRun, layer: str = "ml") -> None:
    """Keep the model (parameters table and Spark model), the run figures and the segments."""
    spark = run.base.sparkSession
    stamp = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    run.kmeans.write().save(f"{lake.root}/models/segmentation/{stamp}")
    lake.write(run.model.to_frame(spark), layer, "segment_model")
    figures = spark.createDataFrame(
        [(stamp, float(run.inertia), run.silhouette, len(run.model.centres))],
        "run_id string, inertia double, silhouette double, k int")
    lake.write(figures, layer, "segmentation_runs",
               mode="incremental" if lake.exists(layer, "segmentation_runs") else "full")
    lake.write(run.customers(), "platinum", "customer_segments")
