import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.operators import profiling, reports
from martlake.sources.tables import ( RELATIONAL_TABLES,
                                     SOURCE_SCHEMAS, read_source, read_sources)
from tests.conftest import assert_same_rows, data_dirs, duck, plan_text, sql_rows

REPORT_SQL = {
    "order_summary": (reports.order_summary, reports.ORDER_SUMMARY_SQL),
    "orders_by_status": (reports.orders_by_status, reports.ORDERS_BY_STATUS_SQL),
    "order_calendar_features": (reports.order_calendar_features,
                                reports.ORDER_CALENDAR_FEATURES_SQL),
    "orders_by_year": (reports.orders_by_year, reports.ORDERS_BY_YEAR_SQL),
    "orders_by_month_latest_year": (reports.orders_by_month_latest_year,
                                    reports.ORDERS_BY_MONTH_LATEST_YEAR_SQL),
    "delivery_time_stats": (reports.delivery_time_stats, reports.DELIVERY_TIME_STATS_SQL),
    "delivery_time_buckets": (reports.delivery_time_buckets, reports.DELIVERY_TIME_BUCKETS_SQL),
}
PROFILE_SQL = {
    "profile_nulls": (profiling.profile_nulls, profiling.PROFILE_NULLS_SQL),
    "profile_duplicates": (profiling.profile_duplicates, profiling.PROFILE_DUPLICATES_SQL),
    "profile_cardinality": (profiling.profile_cardinality, profiling.PROFILE_CARDINALITY_SQL),
    "profile_describe": (lambda d: profiling.profile_describe(
        d, ["order_item_id", "price", "freight_value"]), profiling.PROFILE_DESCRIBE_SQL),
    "profile_box_stats": (lambda d: profiling.profile_box_stats(d, ["price", "freight_value"]),
                          profiling.PROFILE_BOX_STATS_SQL),
}


@pytest.mark.parametrize("folder", data_dirs())
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_order_reports_match_sql(spark, folder, name):
    fn, sql = REPORT_SQL[name]
    cols, expected = sql_rows(duck(folder), sql)
    assert_same_rows(fn(read_source(spark, folder, "purchases")), expected, cols)


@pytest.mark.parametrize("folder", data_dirs())
def test_top_orders_match_sql(spark, folder):
    got = reports.top_orders_by_value(read_source(spark, folder, "purchases"),
                                      read_source(spark, folder, "order_items")).collect()
    cols, exp = sql_rows(duck(folder), reports.TOP_ORDERS_BY_VALUE_SQL)
    assert [r.order_id for r in got] == [r[0] for r in exp]
    assert [round(r.total_price, 6) for r in got] == [round(r[1], 6) for r in exp]
    assert [r.num_items for r in got] == [r[2] for r in exp]


@pytest.mark.parametrize("folder", data_dirs())
@pytest.mark.parametrize("name", sorted(PROFILE_SQL))
def test_profiles_match_sql(spark, folder, name):
    fn, sql = PROFILE_SQL[name]
    cols, expected = sql_rows(duck(folder), sql)
    assert_same_rows(fn(read_source(spark, folder, "order_items")), expected, cols)


def test_delivery_buckets_edges(spark):
    d = dt.date(2022, 1, 10)
    rows = [("o", "c", "delivered", d, d, d, d + dt.timedelta(days=k), d)
            for k in (-1, 7, 8, 14, 15, 21, 22)]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["purchases"])
    got = {r.delivery_range: r["count"] for r in reports.delivery_time_buckets(df).collect()}
    assert got == {"0-7 days": 2, "8-14 days": 2, "15-21 days": 2, "21+ days": 1}


def test_sample_rows_exact_repeatable_and_partition_free(spark):
    rows = [(i % 7, "x") for i in range(300)] + [(99, "y")] * 50
    df = spark.createDataFrame(rows, "a int, b string")
    a = sorted(reports.sample_rows(df, 20, seed=7).collect())
    b = sorted(reports.sample_rows(df.repartition(5), 20, seed=7).collect())
    assert len(a) == 20 and a == b
    counts = {}
    for r in a:
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    population = {}
    for r in rows:
        population[r] = population.get(r, 0) + 1
    assert all(counts[k] <= population[k] for k in counts)
    assert len(reports.sample_rows(df, 1000).collect()) == len(rows)


def test_sample_rows_is_roughly_uniform(spark):
    df = spark.createDataFrame([(i,) for i in range(40)], "a int")
    hits = np.zeros(40)
    for seed in range(150):
        for r in reports.sample_rows(df, 10, seed=seed).collect():
            hits[r.a] += 1
    assert hits.min() > 15 and hits.max() < 60


def test_top_k_plan_is_take_ordered(spark):
    from tests.conftest import sf
    df = reports.top_orders_by_value(read_source(spark, sf(), "purchases"),
                                     read_source(spark, sf(), "order_items"))
    assert "TakeOrderedAndProject" in plan_text(df)


def _prices(spark, folder):
    vals = [r.price for r in read_source(spark, folder, "order_items").select("price").collect()]
    return np.array([v for v in vals if v is not None], dtype=float)


@pytest.mark.parametrize("folder", data_dirs())
def test_histogram_matches_numpy(spark, folder):
    x = _prices(spark, folder)
    n = len(x)
    q1, q3 = np.percentile(x, [25, 75])
    h = 2 * (q3 - q1) / n ** (1 / 3)
    bins = min(50, math.ceil((x.max() - x.min()) / h)) if h > 0 else min(50, int(math.sqrt(n)))
    counts, edges = np.histogram(x, bins=bins, range=(x.min(), x.max()))
    got = profiling.profile_histogram(read_source(spark, folder, "order_items"), "price").collect()
    assert len(got) == bins
    assert [r["count"] for r in got] == list(counts)
    assert sum(r.density * (r.high - r.low) for r in got) == pytest.approx(1.0)


@pytest.mark.parametrize("folder", data_dirs())
def test_density_matches_brute_force(spark, folder):
    x = _prices(spark, folder)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    got = profiling.profile_density(read_source(spark, folder, "order_items"), "price").collect()
    assert len(got) == 100
    for r in got[::17]:
        exp = np.mean(np.exp(-0.5 * ((r.x - x) / h) ** 2) / (h * math.sqrt(2 * math.pi)))
        assert r.density == pytest.approx(exp, rel=1e-9, abs=1e-15)
    assert got[0].x == pytest.approx(x.min() - 3 * h)
    assert got[-1].x == pytest.approx(x.max() + 3 * h)


@pytest.mark.parametrize("folder", data_dirs())
def test_approx_profiles_within_bounds(spark, folder):
    items = read_source(spark, folder, "order_items")
    exact = {r.column_name: r.distinct_count for r in profiling.profile_cardinality(items).collect()}
    approx = {r.column_name: r.distinct_count
              for r in profiling.profile_cardinality(items, approx=True).collect()}
    for c, e in exact.items():
        assert abs(approx[c] - e) <= (1 if e < 20 else 0.05 * e)
    x = np.sort(_prices(spark, folder))
    n = len(x)
    row = [r for r in profiling.profile_quantiles_approx(items, ["price"]).collect()][0]
    assert (row.min, row.max) == (x[0], x[-1])
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", data_dirs())
def test_source_quality_counts(spark, folder):
    tables = read_sources(spark, folder, RELATIONAL_TABLES)
    got = {r.table_name: r for r in profiling.source_quality_report(tables).collect()}
    con = duck(folder)
    for name in RELATIONAL_TABLES:
        n = con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        d = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
        assert (got[name].row_count, got[name].distinct_rows) == (n, d)
        assert got[name].duplicate_rows == n - d
        assert got[name].rows_with_null == tables[name].count() - \
            tables[name].dropna(how="any").count()


def test_exact_quantiles_match_numpy_through_refinement(spark):
    from martlake.functions.stats import quantile_values
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.lognormal(3, 1, 3000), np.full(2000, 7.0), rng.integers(0, 50, 500)])
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double")
    qs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    exp = np.percentile(x, [q * 100 for q in qs])
    for accuracy in (10_000, 100, 10):
        got = quantile_values(df, "v", qs, accuracy=accuracy)
        assert np.allclose(got, exp, rtol=0, atol=1e-12)
    assert quantile_values(df.limit(0), "v", [0.5]) == [None]


def test_category_monthly_revenue_matches_sql(spark):
    from martlake.operators import star
    from martlake.plans.refresh import StarFrames
    from tests.conftest import sf
    frames = StarFrames(read_sources(spark, sf(), RELATIONAL_TABLES))
    cols, exp = sql_rows(duck(sf()), star.over_sources(star.CATEGORY_MONTHLY_REVENUE_SQL))
    assert_same_rows(frames["category_monthly_revenue"], exp, cols)
