"""Forecast the item lines of each product category for the next eight weeks.

The forecast is a category's weekly mean, in which a week counts half as much
as one a certain number of weeks later (exponential smoothing). That number is
chosen by how well each candidate would have forecast earlier stretches of
eight weeks, over all categories together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.joins import join_per_key
from martlake.operators.sales import dated_lines

WEEKS, TRIALS = 8, 6
HALF_LIVES = (2, 4, 8, 16, 32, 64)


def default_start(purchases: DataFrame) -> _dt.date | None:
    """The first day of the latest eight weeks with purchases."""
    return purchases.select(F.date_sub(F.max("order_purchase_timestamp"), 7 * WEEKS - 1)).first()[0]


def weekly_lines(items: DataFrame, purchases: DataFrame, products: DataFrame, start: _dt.date) -> DataFrame:
    """(category, week, n): item lines per category and week; week 0 begins on ``start``, -1 is the one before.

    ``items`` and ``products`` are cleaned rows. Of several categories of a
    product the smallest counts. Lines without a purchase date or category are left out.
    """
    category = products.groupBy("product_id").agg(F.min("product_category_name").alias("category"))
    lines = join_per_key(dated_lines(items, purchases).where("sold_on IS NOT NULL"), category.where("category IS NOT NULL"), "product_id")
    return lines.groupBy("category", F.floor(F.date_diff("sold_on", F.lit(start)) / 7).cast("int").alias("week")).agg(F.count("*").alias("n"))


def _exact(value: Column) -> Column:
    # summed as decimals: doubles would add up differently from run to run
    return F.coalesce(F.sum(value.cast("decimal(38,9)")).cast("double"), F.lit(0.0))


def _means(weeks: DataFrame, tries: list[tuple[int, int]], oldest: int) -> DataFrame:
    """Smoothed weekly mean before each (origin week, half-life) of ``tries``, with the sums of the eight weeks that follow."""
    each = weeks.withColumn("try", F.explode(F.array(*(F.struct(F.lit(o).alias("origin"), F.lit(h).alias("half_life")) for o, h in tries))))
    origin, fade = F.col("try.origin"), F.pow(F.lit(0.5), 1 / F.col("try.half_life"))
    before, after = F.col("week") < origin, F.col("week").between(origin, origin + WEEKS - 1)
    sums = each.groupBy("category", "try").agg(
        _exact(F.when(before, F.col("n") * F.pow(fade, origin - 1 - F.col("week")))).alias("weighted"), F.bool_or(before).alias("known"),
        _exact(F.when(after, F.col("n"))).alias("sold"), _exact(F.when(after, F.col("n") * F.col("n"))).alias("squares"))
    weights = (1 - F.pow(fade, origin - oldest)) / (1 - fade)
    return sums.where("known").select("category", "try", (F.col("weighted") / weights).alias("mean"), "sold", "squares")


def _squared_error(mean: Column) -> Column:
    return F.col("squares") - 2 * mean * F.col("sold") + WEEKS * mean * mean


def forecast(weeks: DataFrame, start: _dt.date) -> DataFrame:
    """(category, week_start, item_lines) for eight weeks from ``start``, for every category with a line before.

    Only weeks before ``start`` are looked at. With less than sixteen weeks of
    history the half-life is eight weeks.
    """
    past = weeks.where("week < 0")
    oldest = past.agg(F.coalesce(F.min("week"), F.lit(-1))).first()[0]
    tries = [(-WEEKS * k, h) for k in range(1, TRIALS + 1) if -WEEKS * k - oldest >= WEEKS for h in HALF_LIVES]
    half_life = WEEKS
    if tries:
        errors = _means(past, tries, oldest).groupBy("try.half_life").agg(_exact(_squared_error(F.col("mean"))).alias("error"))
        half_life = errors.orderBy("error", "half_life").first().half_life
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1)))
    return _means(past, [(0, half_life)], oldest).select("category", "mean", ahead.alias("week")).select(
        "category", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"), F.col("mean").alias("item_lines"))


def squared_errors(forecasts: DataFrame, weeks: DataFrame, start: _dt.date) -> tuple[float, float]:
    """Summed squared errors of ``forecasts`` and of repeating each category's mean of the eight weeks before ``start``."""
    sold = weeks.where(F.col("week").between(0, WEEKS - 1)).select("category", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"), "n")
    repeated = weeks.where(F.col("week").between(-WEEKS, -1)).groupBy("category").agg((F.sum("n") / WEEKS).alias("repeated"))
    both = forecasts.join(sold, ["category", "week_start"], "left").join(repeated, "category", "left").fillna(0, ["n", "repeated"])
    off = lambda c: _exact(F.pow(F.col(c) - F.col("n"), F.lit(2)))
    return tuple(both.agg(off("item_lines"), off("repeated")).first())
