import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake.operators import cleaning, snapshots
from martlake.plans import versioned
from martlake.sources import catalog
from martlake.sources.lake import Lake, TableNotFound
from martlake.sources.tables import read_source
from tests.conftest import sf

# A made-up customer row to insert, and inserts that must be rejected.
ROW = ("f0f0f0f0f0f0f0f0f0f0f0f0f0f0f0f0", "0e0e0e0e0e0e0e0e0e0e0e0e0e0e0e0e", 77665, "vila nova",
       "XX", "0333333333")
BAD = (ROW[:5], ROW[:2] + ("77665",) + ROW[3:])


@pytest.fixture()
def lake(spark, scratch_dir, request):
    return Lake(spark, f"{scratch_dir}/lake_{request.node.name}")


def test_tables_are_stored_with_zstd(spark, lake):
    lake.write(spark.range(3), "bronze", "ids")
    files = lake.read("bronze", "ids").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_full_write_replaces_and_append_is_exactly_once(spark, lake):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    lake.write(df, "bronze", "t")
    lake.write(df, "bronze", "t")
    assert lake.read("bronze", "t").count() == 3
    lake.write(df, "bronze", "t", mode="incremental", load_id="batch-1")
    lake.write(df, "bronze", "t", mode="incremental", load_id="batch-1")
    back = lake.read("bronze", "t")
    assert back.count() == 6 and back.exceptAll(df.unionAll(df)).count() == 0
    assert spark.sql("SELECT count(*) FROM bronze.t").first()[0] == 6
    with pytest.raises(ValueError):
        lake.write(df.withColumn("k", F.col("k").cast("long")), "bronze", "t", mode="incremental")


def test_metrics_are_observed_while_writing(spark, lake):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "a int, b int")
    rep = lake.write(df, "silver", "m", metrics=[F.count_if(F.col("b") == 0).alias("zeros")])
    assert (rep.row_count, rep.column_count, rep.columns) == (10, 2, ("a", "b"))
    assert rep.metrics == {"zeros": 4}


def test_missing_table_is_an_error(lake):
    with pytest.raises(TableNotFound):
        lake.read("bronze", "nothing")


def test_walkthrough_versions(spark, lake):
    customers = cleaning.clean_customers(read_source(spark, sf(), "buyers"))
    w = versioned.run_walkthrough(lake, customers, ROW, bad_rows=BAD)
    assert len(w.rejected) == 2
    v0 = w.read(0)
    target = w.target
    assert target == v0.agg(F.min("customer_id")).first()[0]
    v1 = w.read(1)
    assert v1.count() == v0.count()
    assert v1.filter(F.col("customer_id") == target).filter("customer_state <> 'SP'").count() == 0
    assert v1.filter(F.col("customer_id") != target).exceptAll(
        v0.filter(F.col("customer_id") != target)).count() == 0
    v2 = w.read(2)
    assert v2.filter((F.col("customer_id") == target) | (F.col("customer_city") == "")).count() == 0
    v3 = w.read(3)
    assert v3.columns[-1] == "phone" and v3.filter("phone IS NOT NULL").count() == 0
    assert v3.drop("phone").exceptAll(v2).count() == 0
    v4 = w.read(4)
    assert v4.count() == v3.count() + 1 and v4.exceptAll(v3).first() == tuple(ROW)
    hist = [(r.version, r.operation) for r in snapshots.history(lake, w.layer, w.name).collect()]
    assert hist == list(enumerate(versioned.OPERATIONS))
    between = w.times[1] + dt.timedelta(minutes=30)
    assert snapshots.timestamp_as_of(lake, w.layer, w.name, between).exceptAll(v1).count() == 0
    assert snapshots.timestamp_as_of(lake, w.layer, w.name, w.times[2]).count() == v2.count()
    with pytest.raises(TableNotFound):
        snapshots.timestamp_as_of(lake, w.layer, w.name, w.times[0] - dt.timedelta(seconds=1))
    with pytest.raises(TableNotFound):
        snapshots.version_as_of(lake, w.layer, w.name, 9)
    assert w.read(0).count() == v0.count()
    changes = {r.version: r for r in snapshots.version_changes(lake, w.layer, w.name).collect()}
    assert changes[3].changed_rows == 0 and changes[4].changed_rows == 1
    assert [changes[v].column_count for v in range(5)] == [5, 5, 5, 6, 6]


def test_asset_keys_resolve_to_layer_tables():
    assert catalog.table_for_asset(("bronze", "order", "bronze_order")) == ("bronze", "order")
    assert catalog.table_for_asset(("gold", "x", "dim_date")) == ("gold", "dim_date")


def test_cached_query_equals_uncached(spark, lake):
    items = read_source(spark, sf(), "order_items")
    sql = "SELECT seller_id, COUNT(*) AS n, SUM(price) AS revenue FROM t_cached GROUP BY seller_id"
    got = catalog.cached_query(lake, items, "t_cached", sql, "gold", "rev")
    plain = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum("price").alias("revenue"))
    a = sorted((r.seller_id, r.n, round(r.revenue, 6)) for r in got.collect())
    b = sorted((r.seller_id, r.n, round(r.revenue, 6)) for r in plain.collect())
    assert a == b
    assert not spark.catalog.tableExists("t_cached")


def test_appends_add_one_folder_each_and_two_lakes_agree(spark, scratch_dir):
    lake, other = Lake(spark, f"{scratch_dir}/shared_lake"), Lake(spark, f"{scratch_dir}/shared_lake")
    for i in range(4):
        (lake if i % 2 else other).write(spark.range(3), "bronze_shared", "t", mode="incremental", load_id=f"load-{i}")
    assert [len(r.parts) for r in lake.versions("bronze_shared", "t").orderBy("version").collect()] == [1, 2, 3, 4]
    assert spark.table("bronze_shared.t").count() == lake.read("bronze_shared", "t").count() == 12
    assert "UNION ALL" not in spark.sql("SHOW CREATE TABLE bronze_shared.t").first()[0]


def test_replaced_keys_touch_only_their_files(spark, lake):
    frame = lambda rows: spark.createDataFrame(rows, "k int, v string")
    lake.write(frame([(i, "old") for i in range(100)]).repartition(5, "k"), "silver", "r")
    lake.replace_keys(frame([(7, "new"), (7, "newer"), (200, "new")]), "silver", "r", "k", frame([(7, ""), (200, "")]).select("k"), "night-1")
    lake.replace_keys(frame([(8, "lost")]), "silver", "r", "k", frame([(8, "")]).select("k"), "night-1")
    lake.replace_keys(frame([(300, "new")]), "silver", "r", "k", frame([(300, "")]).select("k"), "night-2")
    found = sorted(map(tuple, lake.read("silver", "r").collect()))
    assert found == sorted([(i, "old") for i in range(100) if i != 7] + [(7, "new"), (7, "newer"), (200, "new"), (300, "new")])
    last = lake.last("silver", "r")
    assert last.version == 2 and last.row_count == len(found) == spark.table("silver.r").count() and len(last.parts) == 6
    assert lake.read("silver", "r", version=0).count() == 100


def test_merge_by_key(spark, lake):
    shape = "k string, n int"
    lake.write(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], shape), "silver", "merged")
    delivery = spark.createDataFrame([("b", 20), ("c", None), ("b", 20)], shape)
    values = lambda version=None: sorted(map(tuple, lake.read("silver", "merged", version).collect()), key=repr)
    assert snapshots.merge(lake, "silver", "merged", delivery, "k") == 1
    assert values() == [("a", 1), ("b", 20), ("c", None), (None, 3)]
    assert snapshots.merge(lake, "silver", "merged", delivery, "k") == 2 and values() == values(1)
    assert values(0) == [("a", 1), ("b", 2), (None, 3)]
    for bad in ([("a", 5), ("a", 6)], [(None, 1)]):
        with pytest.raises(ValueError):
            snapshots.merge(lake, "silver", "merged", spark.createDataFrame(bad, shape), "k")
    with pytest.raises(ValueError):
        snapshots.merge(lake, "silver", "merged", delivery.withColumn("n", F.lit("x")), "k")
    assert snapshots.merge(lake, "silver", "merged", delivery.limit(0), "k") == 3 and values() == values(1)
    assert [r.row_count for r in lake.history("silver", "merged").collect()] == [3, 4, 4, 4]
