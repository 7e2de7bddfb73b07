"""Small tables whose results are worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from martlake.operators import reports, segmentation as seg, sentiment
from martlake.plans import refresh
from martlake.sources import catalog, files
from martlake.sources.lake import Lake


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_parquet_round_trip_replaces(spark, tmp_path):
    rows = [(1, "é", None, [1.5, None]), (1, "é", None, [1.5, None]), (None, "", dt.date(1999, 1, 2), [])]
    df = spark.createDataFrame(rows, "k long, v string, day date, a array<double>")
    path = files.table_location(f"{tmp_path}/", "bronze", "sales", "t")
    assert path == f"{tmp_path}/bronze/sales/t"
    for _ in range(2):
        files.write_parquet(df, path)
    back = files.read_parquet(spark, path)
    assert back.dtypes == df.dtypes and found(back) == sorted(rows, key=repr)


def test_preview_and_distinct_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, None), (5, "a")], "k int, status string")
    assert set(found(reports.preview_rows(df, 2))) < set(found(df)) and reports.preview_rows(df, 2).count() == 2
    assert reports.preview_rows(df, 9).count() == 5
    assert found(reports.distinct_values(df, "status")) == [("A",), ("a",), (None,)]


def test_layer_tables_are_counted_through_sql(spark, tmp_path):
    assert set(catalog.LAYERS) <= set(catalog.create_layer_schemas(spark))
    for name, n in (("three_rows", 3), ("no_rows", 0)):
        spark.range(n).write.parquet(f"{tmp_path}/{name}")
        catalog.register_parquet(spark, "bronze", name, f"{tmp_path}/{name}")
    assert found(catalog.count_rows_sql(spark, "bronze", ["three_rows", "no_rows"])) == [("bronze", "no_rows", 0), ("bronze", "three_rows", 3)]


def test_sentiment_labels_and_their_index(spark):
    reviews = spark.createDataFrame([(1, "Ruim!"), (3, "Mais ou menos"), (4, "Bom"), (5, None), (None, "?")], "review_score int, review_comment_message string")
    labels = sentiment.sentiment_labels(reviews)
    assert [(r.score, r.comment, r.label_str) for r in labels.orderBy("score").collect()] == [
        (1, "Ruim!", "negative"), (3, "Mais ou menos", "negative"), (4, "Bom", "positive")]
    assert found(sentiment.label_index(labels)) == [("negative", 2, 0.0), ("positive", 1, 1.0)]
    even = labels.where("score <> 3")
    assert found(sentiment.label_index(even)) == [("negative", 1, 0.0), ("positive", 1, 1.0)]


@pytest.fixture(scope="module")
def shop(spark):
    """Two persons: u1 with two accounts and three orders, u2 with one order without payment."""
    day = lambda n: dt.date(2023, 5, n)
    make = spark.createDataFrame
    orders = make([("o1", "c1", day(1)), ("o2", "c1", day(4)), ("o3", "c2", day(9)), ("o4", "c3", day(7))], "order_id string, customer_id string, order_purchase_timestamp date")
    items = make([("o1", 1, "p1", 10.0), ("o1", 2, "p1", 10.0), ("o2", 1, "p1", 12.0), ("o3", 1, "p2", 5.0), ("o4", 1, "p1", 9.0), ("o4", 2, "lost", 1.0)],
                 "order_id string, order_item_id int, product_id string, price double")
    products = make([("p1", "brinquedos", 1), ("p1", "brinquedos", 2), ("p2", "livros", 1)], "product_id string, product_category_name string, product_photos_qty int")
    payments = make([("o1", "card", 15.0, 1), ("o1", "voucher", 5.0, 2), ("o2", "card", 12.0, 1), ("o3", "card", 5.0, 1)],
                    "order_id string, payment_type string, payment_value double, payment_sequential int")
    customers = make([("c1", "u1", 100), ("c2", "u1", 200), ("c3", "u2", 300)], "customer_id string, customer_unique_id string, customer_zip_code_prefix int")
    categories = make([("brinquedos", "toys"), ("livros", "books")], "product_category_name string, product_category_name_english string")
    return seg.rfm_base(orders, items, products, payments, customers, categories), payments


def test_purchase_rows(shop):
    day = lambda n: dt.date(2023, 5, n)
    assert found(shop[0]) == sorted([
        *(("o1", day(1), i, "p1", 10.0, kind, value, "u1", 100, "toys") for i in (1, 2) for kind, value in (("card", 15.0), ("voucher", 5.0))),
        ("o2", day(4), 1, "p1", 12.0, "card", 12.0, "u1", 100, "toys"), ("o3", day(9), 1, "p2", 5.0, "card", 5.0, "u1", 200, "books"),
        ("o4", day(7), 1, "p1", 9.0, None, None, "u2", 300, "toys")], key=repr)


def test_recency_frequency_monetary(shop):
    assert found(seg.rfm_metrics(shop[0])) == [("u1", 1, 6, 57.0), ("u2", 3, 1, 0.0)]
    assert found(seg.rfm_metrics_order_grain(*shop)) == [("u1", 1, 3, 37.0), ("u2", 3, 1, 0.0)]


def test_transforms_and_skewness(spark):
    rows = spark.createDataFrame([("a", 1, 1, 8.0), ("b", 1, 2, 0.0), ("c", 4, 4, -27.0)], "customer_unique_id string, recency int, frequency long, monetary double")
    assert [tuple(r) for r in seg.rfm_transform(rows, {"recency": 0.0, "frequency": 2.0}).orderBy("customer_unique_id").collect()] == [
        ("a", 0.0, 0.0, 2.0), ("b", 0.0, 1.5, 0.0), ("c", pytest.approx(math.log(4)), 7.5, -3.0)]
    report = {(r.measure, r.transform): r.skewness for r in seg.skewness_report(rows, {"recency": 0.0, "frequency": None}).collect()}
    # three values of which two are equal have skewness √3 whatever the third is; evenly spaced ones have 0
    assert all(report["recency", t] == pytest.approx(math.sqrt(3)) for t in ("raw", "log", "sqrt", "boxcox"))
    assert report["frequency", "log"] == pytest.approx(0, abs=1e-12) and report["frequency", "boxcox"] is None


def test_segment_profile(spark):
    rows = spark.createDataFrame([("a", 1, 2, 3.0), ("b", 3, 4, 9.0), ("c", 9, 9, 9.0), ("d", 1, 1, 1.0)], "customer_unique_id string, recency int, frequency long, monetary double")
    labels = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0)], "customer_unique_id string, label int")
    assert [tuple(r) for r in seg.segment_profile(rows, labels).collect()] == [
        (0, 1, 9.0, 9, 9, 9.0, 9, 9, 9.0, 9.0, 9.0), (1, 2, 2.0, 1, 3, 3.0, 2, 4, 6.0, 3.0, 9.0)]


def test_incremental_bronze_load_can_be_run_again(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake", register=False)
    load = lambda load_id: refresh.bronze_ingest(lake, {"t": spark.range(3)}, mode="incremental", load_id=load_id)
    load("night-1")
    load("night-1")
    assert lake.read("bronze", "t").count() == 3
    load("night-2")
    assert lake.read("bronze", "t").count() == 6
    with pytest.raises(ValueError):
        load(None)
