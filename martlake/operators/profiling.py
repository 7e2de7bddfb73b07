"""Table profiling: missing values, repeats, cardinality, summary statistics,
histograms, kernel density and box-plot numbers, for any DataFrame.

Each profile is one or a few aggregation passes. Per-column results are built
as one wide aggregate row and turned into rows with ``explode`` of an array of
structs, so k columns cost one scan, not k. Values that later steps depend on
(bounds, quartiles, bin layouts) are read back as a handful of numbers.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.stats import approx_quantiles, quantile_values, quantiles_of_columns

_FLOATING = (T.DoubleType, T.FloatType)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs)).alias("r")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Per column, in schema order: type, missing count (NULL, or NaN for floats), present count."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_m{i}").alias("null_count"),
                        (F.col("_n") - F.col(f"_m{i}")).alias("non_null_count"),
                        F.col("_n").alias("row_count"))
               for i, c in enumerate(df.columns)]
    return wide.select(_rows(structs)).select("r.*")


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Each whole row occurring more than once, with its number of extra copies.

    NULL equals NULL and NaN equals NaN when grouping. The grouping is a hash
    aggregate with a map-side stage, so heavily repeated rows are combined
    before the shuffle.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(*df.columns, (F.col("_n") - 1).alias("extra_copies")))


def profile_cardinality(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct present values per column, most varied first.

    Exact counts are one aggregation of ``count_distinct`` per column. With
    ``approx=True`` the columns are unpivoted to (column, value) and one
    HyperLogLog++ sketch (relative standard deviation ``rsd``) is kept per
    column; sketches merge map-side in fixed memory, whatever the row count.
    """
    if approx:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in df.columns])).alias("p")).select("p.*")
        counts = pairs.groupBy("column_name").agg(
            F.approx_count_distinct("value", rsd).cast("long").alias("distinct_count"))
        return counts.orderBy(F.desc("distinct_count"), "column_name")
    aggs = [F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(df.columns)]
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"_d{i}").cast("long").alias("distinct_count"))
               for i, c in enumerate(df.columns)]
    return (df.agg(*aggs).select(_rows(structs)).select("r.*")
            .orderBy(F.desc("distinct_count"), "column_name"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def profile_describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    Moments come from one aggregation pass; quartiles from the distributed
    exact quantile search (:func:`martlake.functions.stats.quantiles_of_columns`).
    """
    cols = cols or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_a{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    quarts = quantiles_of_columns(df, cols, [0.25, 0.5, 0.75])
    structs = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"),
        F.col(f"_a{i}").alias("mean"),
        F.when(F.col(f"_n{i}") >= 2, F.col(f"_s{i}")).alias("std"),
        F.col(f"_lo{i}").alias("min"), F.lit(quarts[i][0]).cast("double").alias("p25"),
        F.lit(quarts[i][1]).cast("double").alias("p50"),
        F.lit(quarts[i][2]).cast("double").alias("p75"),
        F.col(f"_hi{i}").alias("max")) for i, c in enumerate(cols)]
    return df.agg(*aggs).select(_rows(structs)).select("r.*")


def profile_quantiles_approx(df: DataFrame, cols: list[str] | None = None,
                             rank_error: float = 0.01) -> DataFrame:
    """Exact min and max, and quartiles within ``rank_error``·n ranks, per numeric column.

    Uses bounded-size quantile sketches, suitable for columns of any size.
    """
    cols = cols or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c).cast("double")).alias(f"_lo{i}"),
                 F.max(F.col(c).cast("double")).alias(f"_hi{i}"),
                 approx_quantiles(c, [0.25, 0.5, 0.75], rank_error / 2).alias(f"_q{i}")]
    structs = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"_lo{i}").alias("min"),
        F.col(f"_q{i}")[0].alias("p25"), F.col(f"_q{i}")[1].alias("p50"),
        F.col(f"_q{i}")[2].alias("p75"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(cols)]
    return df.agg(*aggs).select(_rows(structs)).select("r.*")


def profile_histogram(df: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Equal-width histogram with a Freedman–Diaconis bin count capped at ``max_bins``.

    Width h = 2·IQR/n^(1/3); B = min(max_bins, ceil((max − min)/h)), or
    min(max_bins, floor(√n)) when h = 0, or 1 when n < 2. Bin b covers
    [low, high), the last also holding the maximum; empty bins are listed.
    The bin layout is computed from a few numbers; counting is one grouping.
    """
    x = F.col(col).cast("double")
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    st = values.agg(F.count("x").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    n, mn, mx = st.n, st.mn, st.mx
    spark = df.sparkSession
    schema = "bin int, low double, high double, count bigint, density double"
    if not n:
        return spark.createDataFrame([], schema)
    q1, q3 = quantile_values(values, "x", [0.25, 0.75])
    h = 2 * (q3 - q1) / n ** (1.0 / 3)
    if n < 2:
        bins = 1
    elif h == 0:
        bins = min(max_bins, int(math.floor(math.sqrt(n))))
    else:
        bins = min(max_bins, int(math.ceil((mx - mn) / h)))
    bins = max(bins, 1)
    lo, hi = (mn - 0.5, mn + 0.5) if mx == mn else (mn, mx)
    width = (hi - lo) / bins
    index = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                    F.lit(bins))
    counts = values.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    low = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    high = F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width))
    return (grid.join(counts, "bin", "left")
            .select("bin", low.alias("low"), high.alias("high"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .withColumn("density", F.col("count") / (F.lit(float(n)) * (F.col("high") - F.col("low"))))
            .orderBy("bin"))


def profile_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` points, Scott's bandwidth.

    h = s·n^(−1/5) (s the sample deviation); the grid runs from min − 3h to
    max + 3h. Equal values are counted first; then all grid points are summed in
    one aggregation (one sum per point), so no value × grid pairs are ever
    materialised. The
    bandwidth and bounds are computed first and read back as a few numbers.
    """
    x = F.col(col).cast("double")
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    st = values.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
                    F.min("x").alias("mn"), F.max("x").alias("mx")).first()
    if st.n is None or st.n < 2 or not st.s or st.s <= 0:
        raise ValueError("kernel density needs at least two values with a positive deviation")
    h = st.s * st.n ** (-0.2)
    lo, hi = st.mn - 3 * h, st.mx + 3 * h
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    norm = 1.0 / (st.n * h * math.sqrt(2 * math.pi))
    counted = values.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    sums = counted.agg(*[F.sum(F.col("w") * F.exp(-0.5 * F.pow((F.lit(g) - F.col("x")) / h, 2))).alias(f"k{i}")
                         for i, g in enumerate(grid)])
    structs = [F.struct(F.lit(i + 1).alias("point"), F.lit(g).alias("x"),
                        (F.col(f"k{i}") * norm).alias("density")) for i, g in enumerate(grid)]
    return sums.select(_rows(structs)).select("r.*")


def profile_box_stats(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and values beyond them.

    Quartiles come from the distributed exact quantile search; whiskers and
    outlier counts from two aggregation passes over all columns at once.
    """
    cols = cols or numeric_columns(df)
    qs = quantiles_of_columns(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        if qs[i][0] is None:
            aggs += [F.lit(None).cast("double").alias(f"_lw{i}"),
                     F.lit(None).cast("double").alias(f"_uw{i}")]
            continue
        iqr = qs[i][2] - qs[i][0]
        aggs += [F.min(F.when(x >= qs[i][0] - 1.5 * iqr, x)).alias(f"_lw{i}"),
                 F.max(F.when(x <= qs[i][2] + 1.5 * iqr, x)).alias(f"_uw{i}")]
    w = df.agg(*aggs).first()
    outs = df.agg(*[F.count_if((F.col(c) < w[f"_lw{i}"]) | (F.col(c) > w[f"_uw{i}"]))
                    .alias(f"_o{i}") for i, c in enumerate(cols)])

    def num(v):
        return F.lit(v).cast("double")
    structs = [F.struct(
        F.lit(c).alias("column_name"), num(qs[i][0]).alias("q1"), num(qs[i][1]).alias("median"),
        num(qs[i][2]).alias("q3"),
        num(None if qs[i][0] is None else qs[i][2] - qs[i][0]).alias("iqr"),
        num(w[f"_lw{i}"]).alias("lower_whisker"), num(w[f"_uw{i}"]).alias("upper_whisker"),
        F.col(f"_o{i}").alias("outliers")) for i, c in enumerate(cols)]
    return outs.select(_rows(structs)).select("r.*")


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """One quality line: rows, distinct rows, repeats, rows holding a NULL (or NaN), columns.

    One grouping by the whole row gives all figures: every distinct row with its
    multiplicity, then a single global sum. NULLs group with NULLs and NaN with NaN.
    """
    any_missing = reduce(lambda a, b: a | b, [_missing(df, c) for c in df.columns])
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(any_missing, F.col("_n")).otherwise(0)).alias("rows_with_null"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("long")
        .alias("duplicate_rows"),
        F.coalesce("rows_with_null", F.lit(0)).cast("long").alias("rows_with_null"),
        F.lit(len(df.columns)).alias("column_count"),
    )


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One quality line per table (see :func:`table_quality`)."""
    return reduce(DataFrame.unionByName, [table_quality(n, d) for n, d in tables.items()])


# Expected-result SQL (DuckDB) over the landed order_items table.
PROFILE_NULLS_SQL = """
WITH m AS (
 SELECT unnest(['order_id','order_item_id','product_id','seller_id','shipping_limit_date',
                'price','freight_value']) AS column_name,
        unnest([count(*) - count(order_id), count(*) - count(order_item_id),
                count(*) - count(product_id), count(*) - count(seller_id),
                count(*) - count(shipping_limit_date),
                count(*) FILTER (WHERE price IS NULL OR (CAST(price AS VARCHAR) = 'nan')),
                count(*) FILTER (WHERE freight_value IS NULL OR (CAST(freight_value AS VARCHAR) = 'nan'))]) AS null_count,
        count(*) AS row_count
 FROM order_items)
SELECT CAST(t.position AS INTEGER) AS position, column_name, t.data_type, null_count,
       row_count - null_count AS non_null_count, row_count
FROM (VALUES
 (1, 'order_id', 'string'), (2, 'order_item_id', 'int'), (3, 'product_id', 'string'),
 (4, 'seller_id', 'string'), (5, 'shipping_limit_date', 'date'), (6, 'price', 'double'),
 (7, 'freight_value', 'double')) t(position, column_name, data_type)
JOIN m USING (column_name)
"""
PROFILE_DUPLICATES_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       count(*) - 1 AS extra_copies
FROM order_items
GROUP BY ALL HAVING count(*) > 1
"""
PROFILE_CARDINALITY_SQL = """
SELECT * FROM (
 SELECT unnest(['order_id','order_item_id','product_id','seller_id','shipping_limit_date',
                'price','freight_value']) AS column_name,
        unnest([count(DISTINCT order_id), count(DISTINCT order_item_id), count(DISTINCT product_id),
                count(DISTINCT seller_id), count(DISTINCT shipping_limit_date),
                count(DISTINCT price), count(DISTINCT freight_value)]) AS distinct_count
 FROM order_items) ORDER BY distinct_count DESC
"""
PROFILE_DESCRIBE_SQL = """
SELECT column_name, count, mean, std, min, p25, p50, p75, max FROM (
 SELECT 'order_item_id' AS column_name, count(order_item_id) AS count,
        avg(order_item_id) AS mean, stddev_samp(order_item_id) AS std,
        CAST(min(order_item_id) AS DOUBLE) AS min,
        quantile_cont(order_item_id, 0.25) AS p25, quantile_cont(order_item_id, 0.5) AS p50,
        quantile_cont(order_item_id, 0.75) AS p75, CAST(max(order_item_id) AS DOUBLE) AS max
 FROM order_items
 UNION ALL
 SELECT 'price', count(price), avg(price), stddev_samp(price), min(price),
        quantile_cont(price, 0.25), quantile_cont(price, 0.5), quantile_cont(price, 0.75), max(price)
 FROM order_items
 UNION ALL
 SELECT 'freight_value', count(freight_value), avg(freight_value), stddev_samp(freight_value),
        min(freight_value), quantile_cont(freight_value, 0.25), quantile_cont(freight_value, 0.5),
        quantile_cont(freight_value, 0.75), max(freight_value)
 FROM order_items)
"""
PROFILE_BOX_STATS_SQL = """
WITH v AS (SELECT 'price' AS column_name, price AS x FROM order_items WHERE price IS NOT NULL
           UNION ALL
           SELECT 'freight_value', freight_value FROM order_items WHERE freight_value IS NOT NULL),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(x) FROM v WHERE v.column_name = q.column_name
                AND x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             (SELECT max(x) FROM v WHERE v.column_name = q.column_name
                AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT column_name, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.column_name = w.column_name
          AND (x < w.lower_whisker OR x > w.upper_whisker)) AS outliers
FROM w
"""
