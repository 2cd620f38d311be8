"""Calendar expressions and the date spine behind the calendar dimension."""

from __future__ import annotations

import calendar as _pycal
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First day of the calendar dimension.
CALENDAR_START = dt.date(2020, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(d: Column | str) -> Column:
    """Sunday is 1 and Saturday is 7."""
    return F.dayofweek(_col(d))


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday, false otherwise (also for a NULL day)."""
    return F.coalesce(day_of_week(d).isin(1, 7), F.lit(False))


def calendar_parts(d: Column | str) -> list[Column]:
    d = _col(d)
    return [
        F.year(d).cast("int").alias("year_number"),
        F.month(d).cast("int").alias("month_number"),
        day_of_week(d).cast("int").alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    ]


def add_years(day: dt.date, years: int) -> dt.date:
    """Same month and day ``years`` later; 29 February becomes 28 February."""
    year = day.year + years
    last = _pycal.monthrange(year, day.month)[1]
    return dt.date(year, day.month, min(day.day, last))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: dt.date | str, end_exclusive: dt.date | str) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end_exclusive``.

    The number of rows is fixed by the two bounds, so the result has a known
    size; reversed bounds give no rows.
    """
    start, end_exclusive = as_date(start), as_date(end_exclusive)
    n_days = max((end_exclusive - start).days, 0)
    return spark.range(0, n_days, 1, max(1, min(8, n_days // 4096 + 1))).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
