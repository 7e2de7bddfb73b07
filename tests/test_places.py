"""Nearest sellers against every pair, and across the borders of cubes, hemispheres and the date line."""

import random

import pytest

from martlake.operators import places
from martlake.plans import dashboards as jobs
from martlake.sources.tables import SOURCE_SCHEMAS
from tests.conftest import assert_same_rows, data_dirs, duck, rows, sql_rows
from tests.test_star import star_duck


@pytest.mark.parametrize("folder", data_dirs())
def test_nearest_sellers_match_all_pairs(spark, folder):
    columns, expected = sql_rows(star_duck(folder), places.NEAREST_SELLERS_SQL)
    assert expected
    assert_same_rows(jobs.nearest_sellers(spark, folder), expected, columns)


@pytest.mark.parametrize("shops", [3, 300])
def test_nearest_sellers_anywhere_on_earth(spark, shops):
    r = random.Random(shops)
    spots = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(120)] + [(0.0, 0.0), (90.0, 5.0), (-90.0, 5.0), (1.0, 180.0), (1.0, -180.0)]
    spots += [(10 + r.gauss(0, 0.01), 20 + r.gauss(0, 0.01)) for _ in range(120)]  # a dense town
    tables = {
        "geolocation": [(zip_code, lat, lng, "town", "XX") for zip_code, (lat, lng) in enumerate(spots)],
        "buyers": [(f"c{z}", f"u{z}", z, "town", "XX") for z in range(len(spots) + 3)],
        "sellers": [(f"s{n:03}", r.randrange(len(spots)) if n % 3 else 7, "town", "XX") for n in range(shops)]}
    frames = {n: spark.createDataFrame(t, SOURCE_SCHEMAS[n]) for n, t in tables.items()}
    con = duck("")
    for name, table in (("clean_geolocation", "geolocation"), ("clean_customers", "buyers"), ("clean_sellers", "sellers")):
        con.register(name, frames[table].toPandas())
    got = places.nearest_sellers(frames["buyers"], frames["sellers"], frames["geolocation"])
    expected = con.execute(places.NEAREST_SELLERS_SQL).fetchall()
    assert len(expected) == len(spots) * min(shops, 5)
    by_place = lambda found: [(r[0], r[1], r[2], round(r[3], 3)) for r in found]
    assert rows(by_place(got.collect())) == rows(by_place(expected))
    assert places.nearest_sellers(frames["buyers"], frames["sellers"].limit(0), frames["geolocation"]).isEmpty()
