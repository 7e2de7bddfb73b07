"""The nightly refresh and the key-check jobs, as they write their tables."""

import pytest

from martlake.operators import star
from martlake.plans import refresh
from martlake.sources.lake import Lake
from martlake.sources.tables import  RELATIONAL_TABLES, read_sources
from tests.conftest import assert_same_rows, sf, sql_rows
from tests.test_star import GOLD_SQL, SILVER_SQL, star_duck


def test_nightly_refresh_writes_every_table_and_a_rerun_changes_nothing(spark, scratch_dir):
    folder, lake = sf("sf0.001"), Lake(spark, f"{scratch_dir}/nightly", register=False)
    sources = read_sources(spark, folder, RELATIONAL_TABLES)
    refresh.bronze_ingest(lake, sources)  # a run that stopped after its first layer
    first = refresh.daily_refresh(lake, sources)
    again = refresh.daily_refresh(lake, sources)
    assert len(first) == 27
    size = lambda reports: {(r.layer, r.table_name): (r.row_count, r.columns) for r in reports}
    assert size(first) == size(again)
    con = star_duck(folder)
    for name in SILVER_SQL:
        assert_same_rows(lake.read("silver", refresh.silver_table(name)), sql_rows(con, f"SELECT * FROM {name}")[1])
    for name in GOLD_SQL:
        assert_same_rows(lake.read("gold", name), sql_rows(con, f"SELECT * FROM {name}")[1])
    assert_same_rows(lake.read("gold", "fact_sales"), sql_rows(con, star.FACT_SALES_SQL)[1])
    mart, fact = lake.read("platinum", "sales_mart"), lake.read("gold", "fact_sales")
    assert mart.count() == fact.select("order_id").distinct().count()
    assert mart.select(star.FACT_COLUMNS).exceptAll(fact.select(star.FACT_COLUMNS)).isEmpty()
