import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.functions.stats import fit_boxcox_lambda
from martlake.operators import segmentation as seg
from martlake.plans import segmentation as job
from martlake.plans.refresh import StarFrames
from martlake.sources.tables import RELATIONAL_TABLES, read_sources
from tests.conftest import plan_text, sf


@pytest.fixture(scope="module")
def prepared(spark):
    base = job.rfm_from_silver(StarFrames(read_sources(spark, sf(), RELATIONAL_TABLES)))
    return base, job.prepare_features(base)


def test_rfm_metrics_hand_case(spark):
    d = dt.date(2023, 5, 1)
    rows = [("o1", d, 1, "p1", 50.0, "credit_card", 100.0, "u1", 1, "x"),
            ("o1", d, 2, "p2", 60.0, "credit_card", 100.0, "u1", 1, "x"),
            ("o2", d - dt.timedelta(days=9), 1, "p1", 50.0, None, None, "u2", 1, "x")]
    base = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp date, "
                                       "order_item_id int, product_id string, price double, "
                                       "payment_type string, payment_value double, "
                                       "customer_unique_id string, customer_zip_code_prefix int, "
                                       "product_category_name_english string")
    got = {r.customer_unique_id: r for r in seg.rfm_metrics(base).collect()}
    assert (got["u1"].recency, got["u1"].frequency, got["u1"].monetary) == (1, 2, 200.0)
    assert (got["u2"].recency, got["u2"].frequency, got["u2"].monetary) == (10, 1, 0.0)


def test_purchase_rows_are_not_sent_again_to_drop_repeats_and_are_built_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        base = job.rfm_from_silver(StarFrames(read_sources(spark, sf(), RELATIONAL_TABLES)))
        sent = [line for line in plan_text(base).splitlines() if "hashpartitioning(" in line]
        assert sent and not any("customer_unique_id" in line and "product_category_name_english" in line for line in sent)
        assert "Join" not in plan_text(seg.rfm_metrics(base))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_outlier_fences_hand_case(spark):
    vals = list(range(1, 21)) + [1000]
    df = spark.createDataFrame([(str(i), v, 1, float(v)) for i, v in enumerate(vals)],
                               "customer_unique_id string, recency int, frequency bigint, "
                               "monetary double")
    got = {r.measure: r for r in seg.outlier_counts(df).collect()}
    r = got["recency"]
    assert (r.p5, r.p95, r.fence_low, r.fence_high, r.outliers) == (2.0, 20.0, -25.0, 47.0, 1)
    assert seg.outlier_filter(df).count() == 20


def test_boxcox_lambda_is_the_likelihood_maximum(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.lognormal(2.0, 0.7, 400)) + 1
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    lam, llf = fit_boxcox_lambda(df, "x")

    def ll(l):
        y = np.log(x) if l == 0 else (x ** l - 1) / l
        return (l - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())
    grid = np.linspace(-3, 3, 60001)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert abs(lam - best) < 1e-4
    assert llf == pytest.approx(ll(lam))
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert fit_boxcox_lambda(const, "x") == (None, None)


def test_boxcox_lambda_far_from_zero(spark):
    # The 60th power of these values is evenly spread, so the best λ lies far outside the first bracket.
    x = (1000 + np.arange(1, 400) * 10.0) ** (1 / 60)
    lam, llf = fit_boxcox_lambda(spark.createDataFrame([(float(v),) for v in x], "x double"), "x")

    def ll(l):
        return (l - 1) * np.log(x).sum() - len(x) / 2 * np.log(((x ** l - 1) / l).var())
    assert lam > 20 and llf == pytest.approx(ll(lam))
    assert ll(lam) >= max(ll(lam - 0.01), ll(lam + 0.01))
    odd = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert fit_boxcox_lambda(odd, "x") == (None, None)


def test_standardised_features_have_unit_variance(prepared):
    _, (_, filtered, lambdas, transformed, scaling, features) = prepared
    stats = features.agg(*[F.avg(c).alias(f"m{c}") for c in seg.FEATURES_Z],
                         *[F.var_pop(c).alias(f"v{c}") for c in seg.FEATURES_Z]).first()
    for c in seg.FEATURES_Z:
        assert abs(stats[f"m{c}"]) < 1e-9
        assert stats[f"v{c}"] == pytest.approx(1.0) or stats[f"v{c}"] == 0.0


def test_elbow_laws(prepared):
    features = prepared[1][5]
    n = features.count()
    sse = {r.k: r.sse for r in seg.kmeans_elbow(features, ks=range(1, 5)).collect()}
    assert sse[1] == pytest.approx(3 * n)
    assert all(0 <= sse[k] <= sse[1] + 1e-6 for k in sse)


def test_segments_labels_are_nearest_centres(prepared):
    features = prepared[1][5]
    km, labels = job.fit_segments(features, 4, 22)
    centres = np.array(km.clusterCenters())
    pts = features.join(labels, "customer_unique_id").collect()
    x = np.array([[r[c] for c in seg.FEATURES_Z] for r in pts])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert np.all(np.array([r.label for r in pts]) == d.argmin(1))
    assert np.allclose([r.sq_distance for r in pts], d.min(1))
    assert len({r.label for r in pts}) == 4


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_blocks_do_not_grow_with_the_points():
    # Each point is sent once per block, so more blocks for more points would make the data sent grow with their square.
    assert seg._blocks(40_000, 12, 1_000_000) == 5
    assert seg._blocks(400_000, 12, 1_000_000) == seg._blocks(4_000_000, 12, 1_000_000) == 7
    assert seg._blocks(40_000_000, 12, 1_000_000) == 40


def test_silhouette_exact_and_sampled_match_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(c, 0.5, (40, 3)) for c in (0, 3, 6)])
    x = np.vstack([x, [[20.0, 20.0, 20.0]]])
    lab = np.array([0] * 40 + [1] * 40 + [2] * 40 + [3])
    df = spark.createDataFrame([(f"u{i}", int(lab[i]), *map(float, x[i])) for i in range(len(x))],
                               "customer_unique_id string, label int, recency_z double, "
                               "frequency_z double, monetary_z double")
    exp = _brute_silhouette(x, lab)
    assert seg.silhouette(df).first().silhouette == pytest.approx(exp, rel=1e-9)
    assert seg.silhouette(df, block_points=37).first().silhouette == pytest.approx(exp, rel=1e-9)
    sampled = seg.silhouette(df, sample_size=10_000).first()
    assert sampled.points == len(x) and sampled.silhouette == pytest.approx(exp, rel=1e-9)
    part = seg.silhouette(df, sample_size=60).first()
    assert part.points == 60 and abs(part.silhouette - exp) < 0.1


def test_segment_names_follow_the_rules(spark):
    prof = spark.createDataFrame(
        [(0, 10, 50.0, 5.0, 10.0), (1, 10, 10.0, 9.0, 10.0), (2, 10, 5.0, 1.0, 99.0),
         (3, 10, 300.0, 1.0, 10.0)],
        "label int, customers bigint, recency_mean double, frequency_mean double, "
        "monetary_mean double")
    names = {r.label: r.segment for r in seg.segment_names(prof).collect()}
    assert names == {1: "Loyal Customers", 2: "Potential Customers", 0: "New Customers",
                     3: "Lost Customers"}


def test_predict_reproduces_cluster_labels(prepared):
    base, (metrics, filtered, lambdas, transformed, scaling, features) = prepared
    run = job.run_segmentation(base, silhouette_sample=500)
    pred = seg.segment_predict(run.filtered, run.model)
    given = run.labels.select("customer_unique_id", F.col("label").alias("given"))
    joined = pred.join(given, "customer_unique_id")
    assert joined.count() == run.labels.count()
    assert joined.filter(F.col("label") != F.col("given")).count() == 0
    assert set(r.segment for r in pred.select("segment").distinct().collect()) <= set(
        seg.SEGMENT_NAMES)


def test_model_with_a_constant_measure_survives_storage(spark):
    model = seg.SegmentModel({"recency": 0.5, "frequency": None}, seg.Scaling({"recency_t": 1.0, "frequency_t": None}, {"recency_t": 2.0, "frequency_t": 0.0}),
                             [[0.0, 0.0, 1.0], [1.0, 0.0, 0.0]], {0: "New Customers", 1: "Lost Customers"})
    assert seg.SegmentModel.from_frame(model.to_frame(spark)) == model
