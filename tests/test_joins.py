"""Rows of given keys are found in a table without shuffling it whole."""

from pyspark.sql import functions as F

from martlake.operators import joins
from tests.conftest import plan_text, rows


def test_only_and_without_split_the_rows_exactly(spark, monkeypatch):
    table = spark.range(3000).select(F.when(F.col("id") % 100 != 0, F.col("id") % 700).alias("k"), F.lit("x").alias("v"), "id")
    keys = spark.createDataFrame([(k,) for k in [*range(0, 700, 7), 7, None, 9999]], "k int")
    for few, places in ((1000, 1), (0, 1 << 25), (0, 64)):  # with 64 places most keys share theirs with others
        monkeypatch.setattr(joins, "FEW", few)
        monkeypatch.setattr(joins, "PLACES", places)
        assert rows(joins.only(table, keys).collect()) == rows(r for r in table.collect() if r.k is not None and r.k % 7 == 0)
        assert rows(joins.without(table, keys).collect()) == rows(r for r in table.collect() if r.k is None or r.k % 7)


def test_rows_of_few_keys_are_found_without_a_shuffle_of_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "FEW", 100)
    spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k")).write.parquet(f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    keys = table.where("k < '01'")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as where the keys are too many to broadcast
    try:
        for part in (joins.only(table, keys), joins.without(table, keys)):
            assert "BroadcastHashJoin" in plan_text(part)
        assert joins.only(table, keys).count() == keys.count() > 0
        assert joins.without(table, keys).count() == 200_000 - keys.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
