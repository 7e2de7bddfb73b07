"""Which sellers are nearest to each customer area.

Points are compared as places on the unit ball, so neither the date line nor
the poles need care. Space is cut into cubes, each of which is cut into eight
smaller ones, and so on. The smallest cube around an area that holds enough
sellers bounds how far the nearest ones can be; only cubes within that reach are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.operators.dashboards import distance_km, geolocation_point_choice
from martlake.operators.joins import join_per_key
from martlake.operators.star import first_per_key

#: The smallest cubes have an edge of about 0.3 km.
LEVELS = 16


def _on_ball(lat: str, lng: str) -> list[Column]:
    """Three coordinates between 1/6 and 5/6, so that one cube of edge 1 holds every point and its surroundings."""
    north, east = F.radians(lat), F.radians(lng)
    return [(c / 3 + 0.5).alias(n) for n, c in (("x", F.cos(north) * F.cos(east)), ("y", F.cos(north) * F.sin(east)), ("z", F.sin(north)))]


def _cube(level: Column, *at: Column) -> Column:
    return F.struct(level.alias("level"), *(F.floor(c * F.pow(F.lit(2.0), level)).alias(n) for n, c in zip("xyz", at)))


def _in_every_cube(points: DataFrame) -> DataFrame:
    """Each point once per level, with the cube that holds it."""
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return levels.withColumn("cube", _cube(F.col("level"), F.col("x"), F.col("y"), F.col("z"))).drop("level")


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sellers nearest to each customer zip prefix: customer_zip_code_prefix, seller_rank, seller_id, distance_km.

    All inputs are cleaned tables. An area or seller lies at the point chosen
    for its zip prefix and is left out without one. Sellers at equal distance
    rank by seller_id. People are first reduced to zip prefixes, and sellers to
    the first ``k`` of each point, so the search grows with the number of
    places, not of people.
    """
    points = geolocation_point_choice(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    areas = customers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(points, "zip").select("*", *_on_ball("lat", "lng"))
    located = join_per_key(first_per_key(sellers, ["seller_id"]).withColumnRenamed("seller_zip_code_prefix", "zip"), points, "zip")
    at_point = Window.partitionBy("lat", "lng").orderBy("seller_id")
    first = located.select("seller_id", "lat", "lng").withColumn("turn", F.row_number().over(at_point)).where(F.col("turn") <= k)
    shops = _in_every_cube(first.groupBy("lat", "lng").agg(F.collect_list("seller_id").alias("ids")).select("*", *_on_ball("lat", "lng")))

    enough = shops.groupBy("cube").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") >= k).select("cube")
    finest = join_per_key(_in_every_cube(areas), enough, "cube").groupBy("zip").agg(F.max("cube.level").alias("level"))
    asked = areas.join(finest, "zip", "left").withColumn("level", F.coalesce("level", F.lit(0)))
    # No two points of a cube are further apart than its diagonal. Cubes one level up are large enough for two or three per axis to cover that.
    asked = asked.withColumn("reach", 1.0001 * 3**0.5 / F.pow(F.lit(2.0), "level")).withColumn("level", F.greatest(F.col("level") - 1, F.lit(0)))
    for axis in "xyz":
        edge = lambda at: F.floor(at * F.pow(F.lit(2.0), "level"))
        asked = asked.withColumn(axis, F.explode(F.sequence(edge(F.col(axis) - F.col("reach")), edge(F.col(axis) + F.col("reach")))))
    asked = asked.select("zip", F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"), F.struct("level", "x", "y", "z").alias("cube"))
    nearest = Window.partitionBy("zip").orderBy("distance_km", "seller_id")
    found = asked.join(shops.select("cube", "lat", "lng", "ids"), "cube").select(
        "zip", F.explode("ids").alias("seller_id"), distance_km(*map(F.col, ("from_lat", "from_lng", "lat", "lng"))).alias("distance_km"))
    return found.withColumn("seller_rank", F.row_number().over(nearest)).where(F.col("seller_rank") <= k).select(
        F.col("zip").alias("customer_zip_code_prefix"), "seller_rank", "seller_id", "distance_km")


# Expected-result SQL (DuckDB) over the silver tables under their names: every area against every seller.
NEAREST_SELLERS_SQL = """
WITH points AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM clean_geolocation
  QUALIFY row_number() OVER (PARTITION BY zip ORDER BY lat, lng) = 1),
shops AS (
  SELECT seller_id, lat, lng FROM (
    SELECT * FROM clean_sellers QUALIFY row_number() OVER (
      PARTITION BY seller_id ORDER BY seller_zip_code_prefix, seller_city, seller_state) = 1) s
  JOIN points p ON p.zip = s.seller_zip_code_prefix),
areas AS (SELECT * FROM points WHERE zip IN (SELECT customer_zip_code_prefix FROM clean_customers)),
pairs AS (
  SELECT zip, seller_id, 12742 * asin(sqrt(least(1, pow(sin(radians(s.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - a.lng) / 2), 2)))) AS distance_km
  FROM areas a CROSS JOIN shops s)
SELECT zip AS customer_zip_code_prefix, CAST(row_number() OVER (PARTITION BY zip ORDER BY distance_km, seller_id) AS INTEGER) AS seller_rank,
       seller_id, distance_km
FROM pairs QUALIFY seller_rank <= 5
"""
