import datetime as dt

import pytest

from martlake.operators import cleaning, star
from martlake.plans.refresh import StarFrames
from martlake.sources.tables import RELATIONAL_TABLES, SOURCE_SCHEMAS, read_sources
from tests.conftest import assert_same_rows, data_dirs, duck, sql_rows

SILVER_SQL = {
    "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL, "clean_sellers": cleaning.CLEAN_SELLERS_SQL,
    "clean_products": cleaning.CLEAN_PRODUCTS_SQL,
    "clean_order_items": cleaning.CLEAN_ORDER_ITEMS_SQL,
    "clean_payments": cleaning.CLEAN_PAYMENTS_SQL, "clean_reviews": cleaning.CLEAN_REVIEWS_SQL,
    "clean_categories": cleaning.CLEAN_CATEGORIES_SQL, "clean_orders": cleaning.CLEAN_ORDERS_SQL,
    "clean_geolocation": cleaning.CLEAN_GEOLOCATION_SQL,
}
GOLD_SQL = {
    "dim_customer": star.DIM_CUSTOMER_SQL, "dim_seller": star.DIM_SELLER_SQL,
    "dim_review": star.DIM_REVIEW_SQL, "dim_product": star.DIM_PRODUCT_SQL,
    "dim_order": star.DIM_ORDER_SQL, "dim_date": star.DIM_DATE_SQL,
}


def star_duck(folder):
    con = duck(folder)
    for name, sql in {**SILVER_SQL, **GOLD_SQL}.items():
        con.execute(f"CREATE TABLE {name} AS {sql}")
    return con


@pytest.fixture(scope="module", params=data_dirs())
def built(request, spark):
    folder = request.param
    return StarFrames(read_sources(spark, folder, RELATIONAL_TABLES)), star_duck(folder)


@pytest.mark.parametrize("name", sorted(GOLD_SQL))
def test_dimension_matches_sql(built, name):
    frames, con = built
    cols, expected = sql_rows(con, f"SELECT * FROM {name}")
    assert_same_rows(frames[name], expected, cols)


@pytest.mark.parametrize("name,sql", [("fact_sales", star.FACT_SALES_SQL),
                                      ("fact_sales_single_payment",
                                       star.FACT_SALES_SINGLE_PAYMENT_SQL)])
def test_fact_matches_sql(built, name, sql):
    frames, con = built
    cols, expected = sql_rows(con, sql)
    assert_same_rows(frames[name], expected, cols)


def test_sales_mart_one_row_per_order_and_consistent(built):
    frames, con = built
    mart = frames["sales_mart"]
    assert mart.columns == star.MART_COLUMNS
    n = mart.count()
    assert n == mart.select("order_id", "customer_unique_id").distinct().count()
    assert n == frames["fact_sales"].select("order_id").distinct().count()
    bad = mart.filter("dateKey <> year * 10000 + month * 100 + day").count()
    assert bad == 0


def test_fact_fanout_items_payments_squared(spark):
    d = dt.date(2022, 3, 4)
    src = {n: spark.createDataFrame([], SOURCE_SCHEMAS[n]) for n in RELATIONAL_TABLES}
    src["purchases"] = spark.createDataFrame(
        [("o1", "c1", "delivered", d, d, d, d, d)], SOURCE_SCHEMAS["purchases"])
    src["buyers"] = spark.createDataFrame([("c1", "u1", 1, "x", "SP")], SOURCE_SCHEMAS["buyers"])
    src["geolocation"] = spark.createDataFrame(
        [(1, -23.5, -46.6, "sao paulo", "SP"), (1, -23.6, -46.7, "sp", "SP"),
         (1, -23.7, -46.8, "s paulo", "SP")], SOURCE_SCHEMAS["geolocation"])
    src["sellers"] = spark.createDataFrame([("s1", 2, "y", "RJ")], SOURCE_SCHEMAS["sellers"])
    src["products"] = spark.createDataFrame(
        [("p1", "cat", 5, 10.0, 1, 100, 1.0, 1.0, 1.0)], SOURCE_SCHEMAS["products"])
    src["category_names"] = spark.createDataFrame([("cat", "category")],
                                                  SOURCE_SCHEMAS["category_names"])
    src["order_items"] = spark.createDataFrame(
        [("o1", 1, "p1", "s1", d, 10.0, 1.0), ("o1", 2, "p1", "s1", d, 20.0, 2.0)],
        SOURCE_SCHEMAS["order_items"])
    src["payments"] = spark.createDataFrame(
        [("o1", 1, "credit_card", 1.0, 10.0), ("o1", 2, "voucher", 1.0, 5.0),
         ("o1", 3, "voucher", 1.0, 15.0)], SOURCE_SCHEMAS["payments"])
    src["order_reviews"] = spark.createDataFrame(
        [("r1", "o1", 5, None, "ok", d, d)], SOURCE_SCHEMAS["order_reviews"])
    frames = StarFrames(src)
    assert frames["fact_sales"].count() == 18
    assert frames["fact_sales_single_payment"].count() == 6
    assert frames["sales_mart"].count() == 1
    cust = frames["dim_customer"].collect()
    assert len(cust) == 1 and cust[0].customer_city == "s paulo"


def test_calendar_iso_week_and_names(spark):
    rows = [(d,) for d in (dt.date(2016, 12, 31), dt.date(2017, 1, 2))]
    dates = spark.createDataFrame(rows, "order_purchase_timestamp date")
    cal = {r.dateKey: r for r in star.dim_date(dates).collect()}
    assert sorted(cal) == [20161231, 20170101, 20170102]
    sunday = cal[20170101]
    assert (sunday.week, sunday.day_name_of_week, sunday.month_name_of_week) == (52, "Sunday",
                                                                                  "January")


def test_calendar_empty_without_dates(spark):
    empty = spark.createDataFrame([], "order_purchase_timestamp date")
    assert star.dim_date(empty).count() == 0


def test_seller_delivery_performance_matches_sql(built):
    frames, con = built
    cols, expected = sql_rows(con, star.SELLER_DELIVERY_PERFORMANCE_SQL)
    assert_same_rows(frames["seller_delivery_performance"], expected, cols)


def test_customer_repeat_rate_matches_sql(built):
    frames, con = built
    cols, expected = sql_rows(con, star.CUSTOMER_REPEAT_RATE_SQL)
    assert_same_rows(frames["customer_repeat_rate"], expected, cols)
