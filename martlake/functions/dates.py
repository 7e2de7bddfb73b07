"""Calendar columns derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: str | Column) -> Column:
    """Integer day key: year·10000 + month·100 + day of month."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_columns(col: str) -> list[Column]:
    """The calendar dimension's columns for a date column, in table order.

    ``week`` is the ISO-8601 week number; day and month names are English.
    """
    c = F.col(col)
    return [
        date_key(c).alias("dateKey"),
        c.alias("full_date"),
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter"),
        F.month(c).alias("month"),
        F.weekofyear(c).alias("week"),
        F.dayofmonth(c).alias("day"),
        F.dayofyear(c).alias("day_of_year"),
        F.date_format(c, "EEEE").alias("day_name_of_week"),
        F.date_format(c, "MMMM").alias("month_name_of_week"),
    ]
