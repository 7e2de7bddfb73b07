import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake.operators import cleaning
from martlake.sources.tables import SOURCE_SCHEMAS, read_source
from tests.conftest import assert_same_rows, data_dirs, duck, plan_text, sql_rows

ORACLES = {
    "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL,
    "clean_sellers": cleaning.CLEAN_SELLERS_SQL,
    "clean_products": cleaning.CLEAN_PRODUCTS_SQL,
    "clean_order_items": cleaning.CLEAN_ORDER_ITEMS_SQL,
    "clean_payments": cleaning.CLEAN_PAYMENTS_SQL,
    "clean_reviews": cleaning.CLEAN_REVIEWS_SQL,
    "clean_categories": cleaning.CLEAN_CATEGORIES_SQL,
    "clean_orders": cleaning.CLEAN_ORDERS_SQL,
    "clean_geolocation": cleaning.CLEAN_GEOLOCATION_SQL,
    "purchase_dates": cleaning.PURCHASE_DATES_SQL,
}


@pytest.mark.parametrize("folder", data_dirs())
@pytest.mark.parametrize("rule", sorted(ORACLES))
def test_cleaner_matches_sql(spark, folder, rule):
    src = read_source(spark, folder, cleaning.RULES[rule].source)
    cols, expected = sql_rows(duck(folder), ORACLES[rule])
    assert_same_rows(cleaning.clean(src, rule), expected, cols)


def _frame(spark, table, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[table])


def test_customers_repeats_nulls_and_empty_city(spark):
    base = ("c1", "u1", 1037, "sao paulo", "SP")
    df = _frame(spark, "buyers", [base, base, ("c2", "u2", 1, None, "SP"),
                                  ("c3", "u3", 2, "", "RJ")])
    out = sorted(cleaning.clean_customers(df).collect())
    assert [r.customer_id for r in out] == ["c1", "c3"]


def test_one_row_per_seller_keeps_complete_row(spark):
    df = _frame(spark, "sellers", [("s1", 10, None, "SP"), ("s1", 11, "campinas", "SP")])
    assert [tuple(r) for r in cleaning.clean_sellers(df).collect()] == [("s1", 11, "campinas", "SP")]


def test_products_truncate_after_dedup_keeps_both(spark):
    row = ["p1", "cat", 10, 10.2, 1, 100, 10.0, 5.0, 3.0]
    other = list(row)
    other[3] = 10.9
    out = cleaning.clean_products(_frame(spark, "products", [tuple(row), tuple(other)])).collect()
    assert len(out) == 2 and all(r.product_description_length == 10 for r in out)


def test_items_round_before_dedup_merges(spark):
    d = dt.date(2022, 1, 1)
    df = _frame(spark, "order_items", [("o", 1, "p", "s", d, 10.001, 1.0),
                                       ("o", 1, "p", "s", d, 10.004, 1.0),
                                       ("o", 2, "p", "s", d, 1.005, 0.0)])
    out = sorted((r.order_item_id, r.price) for r in cleaning.clean_order_items(df).collect())
    assert out == [(1, 10.0), (2, 1.01)]


def test_reviews_drop_title_first(spark):
    d = dt.date(2022, 1, 1)
    df = _frame(spark, "order_reviews", [("r1", "o1", 5, None, "bom", d, d),
                                         ("r2", "o2", 4, "t", None, d, d)])
    out = cleaning.clean_reviews(df).collect()
    assert [r.review_id for r in out] == ["r1"] and "review_comment_title" not in out[0]


def test_geolocation_box_edges(spark):
    df = _frame(spark, "geolocation", [(1, 5.27438888, -50.0, "a", "SP"),
                                       (2, 5.27438889, -50.0, "b", "SP"),
                                       (3, float("nan"), -50.0, "c", "SP")])
    assert [r.geolocation_zip_code_prefix for r in cleaning.clean_geolocation(df).collect()] == [1]


def test_cleaner_plan_pushes_null_filter_to_scan(spark):
    from tests.conftest import sf
    plan = plan_text(cleaning.clean_customers(read_source(spark, sf(), "buyers")))
    assert "PushedFilters: [IsNotNull(customer_id)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_keyed_dedup_plans_group_limit(spark):
    from tests.conftest import sf
    df = cleaning.clean_orders(read_source(spark, sf(), "purchases"))
    assert "WindowGroupLimit" in plan_text(df)
