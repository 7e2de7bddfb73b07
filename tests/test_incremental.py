"""The incremental refresh leaves the tables that a full refresh over all rows gives."""

import pytest
from pyspark.sql import functions as F

from martlake.plans import incremental, refresh
from martlake.sources.lake import Lake
from martlake.sources.tables import read_sources
from tests.conftest import data_dirs, sf

TABLES = [(refresh.SILVER, refresh.silver_table(r)) for r, _ in refresh.SILVER_JOBS] + [(refresh.GOLD, t) for t in refresh.GOLD_TABLES]


def split(sources, both):
    """Rows dealt into earlier ones and a delivery by order or customer; with ``both``, some orders and customers have rows in both."""
    earlier, delivery = dict(sources), {}
    for name, key in incremental.KEYED.items():
        late = F.pmod(F.xxhash64(key), F.lit(20))
        row = F.pmod(F.xxhash64(*sources[name].columns), F.lit(2)) == 0
        new = (late == 0) | ((late == 1) & row & F.lit(both))
        earlier[name], delivery[name] = sources[name].where(~new), sources[name].where(new)
    return earlier, delivery


def same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder, both", [(data_dirs()[-1], True), (sf("sf0.001"), False)])
def test_equals_a_full_refresh_also_after_a_stop(spark, scratch_dir, folder, both, monkeypatch):
    sources = read_sources(spark, folder)
    earlier, delivery = split(sources, both)
    whole, lake = (Lake(spark, f"{scratch_dir}/{name}_{both}", register=False) for name in ("whole", "nights"))
    refresh.daily_refresh(whole, sources)
    before = {(r.layer, r.table_name): r.row_count for r in refresh.daily_refresh(lake, earlier)}

    write, written = Lake._write_rows, []

    def stops(self, df, layer, name, *rest):
        if name == "fact_sales":
            raise RuntimeError("stopped")
        written.append(name)
        return write(self, df, layer, name, *rest)

    monkeypatch.setattr(Lake, "_write_rows", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.incremental_refresh(lake, delivery, "night-1")
    assert {"purchases", "orders", "dim_customer"} <= set(written) and not {"sellers", "products", "dim_seller", "dim_product"} & set(written)
    monkeypatch.setattr(Lake, "_write_rows", write)
    for _ in range(2):  # the second run finds nothing left to do
        report = {(r.layer, r.table_name): r for r in incremental.incremental_refresh(lake, delivery, "night-1").collect()}
        assert len(report) == 27
    for layer, name in TABLES:
        assert same(lake.read(layer, name), whole.read(layer, name)), name
        label = {refresh.silver_table(r): r for r, _ in refresh.SILVER_JOBS}.get(name, name) if layer == refresh.SILVER else name
        assert (report[layer, label].rows_before, report[layer, label].row_count) == (before[layer, name], lake.read(layer, name).count())
    for name in sources:
        assert same(lake.read("bronze", name), sources[name])
    mart, fact = lake.read("platinum", "sales_mart"), lake.read("gold", "fact_sales")
    assert mart.count() == whole.read("platinum", "sales_mart").count() and same(mart.select("order_id"), fact.select("order_id").distinct())
    assert mart.select(fact.columns).exceptAll(fact).isEmpty()
    assert lake.version("silver", "sellers") == lake.version("gold", "dim_product") == 0


def test_new_products_rebuild_the_layers_above(spark, scratch_dir):
    sources = read_sources(spark, sf("sf0.001"))
    late = F.pmod(F.xxhash64("product_id"), F.lit(9)) == 0
    lake = Lake(spark, f"{scratch_dir}/goods", register=False)
    refresh.daily_refresh(lake, sources | {"products": sources["products"].where(~late)})
    counts = {r.table_name: (r.rows_before, r.row_count) for r in incremental.incremental_refresh(lake, {"products": sources["products"].where(late)}, "goods").collect()}
    assert counts["products"][1] == sources["products"].count() and counts["dim_product"][0] < counts["dim_product"][1]
    assert counts["purchases"][0] == counts["purchases"][1] == sources["purchases"].count()
    assert same(lake.read("gold", "fact_sales"), refresh.StarFrames(sources)["fact_sales"])
