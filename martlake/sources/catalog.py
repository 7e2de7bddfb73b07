"""Session catalog helpers: layer schemas, asset-key resolution and cached queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold", "platinum")


def create_layer_schemas(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> list[str]:
    """Create each layer's schema if missing (safe to repeat); return all schema names."""
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
    return [r[0] for r in spark.sql("SHOW SCHEMAS").collect()]


def table_for_asset(asset_key: tuple[str, ...]) -> tuple[str, str]:
    """(layer, table) of an asset key (layer, group, asset name).

    The table is the asset name without its leading '<layer>_' prefix; the
    middle part of the key is ignored.
    """
    layer, name = asset_key[0], asset_key[-1]
    prefix = f"{layer}_"
    return layer, name[len(prefix):] if name.startswith(prefix) else name


def register_parquet(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Expose Parquet files as the catalog view ``layer.name`` (no copy)."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def count_rows_sql(spark: SparkSession, layer: str, names: list[str]) -> DataFrame:
    """schema_name, table_name, n for each table, counted through Spark SQL."""
    parts = [f"SELECT '{layer}' AS schema_name, '{n}' AS table_name, count(*) AS n "
             f"FROM `{layer}`.`{n}`" for n in names]
    return spark.sql(" UNION ALL ".join(parts))


def cached_query(lake, df: DataFrame, view: str, sql: str, layer: str, name: str,
                 repeats: int = 2) -> DataFrame:
    """Cache ``df`` as table ``view``, answer ``sql`` from the cache, then release it.

    The query runs ``repeats`` times against the cached table; its result is
    written to the lake table ``layer.name`` while the cache is held, and the
    written result is returned, so the answer never depends on the cache
    still being there.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(view)
    spark.catalog.cacheTable(view)
    try:
        for _ in range(max(repeats - 1, 0)):
            spark.sql(sql).count()
        lake.write(spark.sql(sql), layer, name)
    finally:
        spark.catalog.uncacheTable(view)
        spark.catalog.dropTempView(view)
    return lake.read(layer, name)


# Expected-result SQL (DuckDB) over the landed tables.
CATALOG_SQL_SQL = " UNION ALL ".join(
    f"SELECT 'bronze' AS schema_name, '{t}' AS table_name, count(*) AS n FROM {t}"
    for t in ("buyers", "sellers", "products", "purchases", "order_items", "payments",
              "order_reviews", "category_names", "geolocation"))
TABLE_CACHE_SQL = """
SELECT seller_id, count(*) AS n, sum(price) AS revenue FROM order_items GROUP BY seller_id
"""
