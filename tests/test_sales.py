"""Sales analyses against SQL over the landed tables, and a survival curve worked out by hand."""

import datetime as dt

import pytest

from martlake.operators import sales
from martlake.plans import dashboards as jobs
from tests.conftest import assert_same_rows, data_dirs, sql_rows
from tests.test_star import star_duck


@pytest.mark.parametrize("folder", data_dirs())
@pytest.mark.parametrize("job,sql", [(jobs.price_before_order, sales.PRICE_BEFORE_ORDER_SQL),
                                     (jobs.repeat_purchase_survival, sales.REPEAT_PURCHASE_SURVIVAL_SQL)])
def test_matches_sql(spark, folder, job, sql):
    columns, expected = sql_rows(star_duck(folder), sql)
    assert expected
    assert_same_rows(job(spark, folder), expected, columns)


@pytest.mark.parametrize("folder", data_dirs())
def test_cube_totals(spark, folder):
    columns, expected = sql_rows(star_duck(folder), sales.SALES_CUBE_SQL)
    cube = jobs.sales_cube(spark, folder)
    assert cube.columns == columns
    got = {tuple(r)[:8]: tuple(r)[8:] for r in cube.collect()}
    assert got.keys() == {r[:8] for r in expected} and len(got) == len(expected)
    for r in expected:
        lines, revenue, freight, orders, persons = got[r[:8]]
        assert (lines, revenue, freight) == (r[8], pytest.approx(r[9]), pytest.approx(r[10]))
        assert orders == pytest.approx(r[11], rel=0.05) and persons == pytest.approx(r[12], rel=0.05)


def test_survival_of_five_persons(spark):
    # a and b buy again after 2 and 5 days, c twice on one day; d and e are open after 3 and 9 days
    day = lambda n: dt.date(2023, 5, n)
    orders = [("a1", "a", 1), ("a2", "a", 3), ("a3", "a", 4), ("b1", "b", 1), ("b2", "b", 6), ("c1", "c", 2), ("c2", "c", 2), ("d1", "d", 7), ("e1", "e", 1), ("x", "none", 10)]
    purchases = spark.createDataFrame([(o, c, day(n)) for o, c, n in orders], "order_id string, customer_id string, order_purchase_timestamp date")
    buyers = spark.createDataFrame([(c, c.upper()) for c in "abcde"], "customer_id string, customer_unique_id string")
    got = sales.repeat_purchase_survival(purchases, buyers).orderBy("days").collect()
    assert [tuple(r)[:3] for r in got] == [(0, 1, 5), (2, 1, 4), (5, 1, 2)]
    assert [r.share_waiting for r in got] == pytest.approx([0.8, 0.6, 0.3])
    assert sales.repeat_purchase_survival(purchases.limit(0), buyers).isEmpty()
