"""Properties on generated rows: results equal a plain-Python computation and do not
depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martlake.operators import cleaning, reports
from martlake.sources.tables import SOURCE_SCHEMAS

# Generated buyer rows: a few ids and cities so repeats, NULLs and blanks are common.
buyer = st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["u1", "u2"]),
                  st.sampled_from([1, 2, None]), st.sampled_from(["x", "X ", "", None]),
                  st.sampled_from(["SP", "RJ"]))
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(buyer, max_size=30), st.integers(1, 5))
def test_clean_customers_is_distinct_complete_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["buyers"]).repartition(parts)
    got = sorted(tuple(r) for r in cleaning.clean_customers(df).collect())
    assert got == sorted({r for r in rows if None not in r})


@SETTINGS
@given(st.lists(buyer, max_size=30), st.integers(1, 5))
def test_keyed_dedup_keeps_first_complete_row_per_key(spark, rows, parts):
    orders = [(r[0], r[1], r[3], None, None, None, None, None) for r in rows]
    df = spark.createDataFrame(orders, SOURCE_SCHEMAS["purchases"]).repartition(parts)
    step = cleaning.one_per_key("order_id")
    got = sorted(tuple(r) for r in step(df.na.drop(subset=["order_id"])).collect())
    best = {}
    for r in orders:
        if r[0] is None:
            continue
        key = tuple((v is None, v) for v in r[1:])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    assert got == sorted(v[1] for v in best.values())


@SETTINGS
@given(st.lists(buyer, max_size=30))
def test_status_counts_match_python(spark, rows):
    orders = [(r[0] or "o", r[1], r[3], None, None, None, None, None) for r in rows]
    df = spark.createDataFrame(orders, SOURCE_SCHEMAS["purchases"])
    got = {r.order_status: r["count"] for r in reports.orders_by_status(df).collect()}
    exp = {}
    for r in orders:
        exp[r[2]] = exp.get(r[2], 0) + 1
    assert got == exp
