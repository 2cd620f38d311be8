"""Percentiles over any range of days, from small sketches stored once for each day.

A KLL sketch keeps a bounded sample of a day's values.  Sketches of several days can
be merged, so a percentile of a month or a year reads no readings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketch size.  A rank is off by about 1.3 % at most, in 99 of 100 cases; with fewer values than this, not at all.
SIZE = 200


def daily_sketches(readings: DataFrame, time_column: str, measures: Sequence[str]) -> DataFrame:
    """For each location and local day, the number of values of each measure and their sketch.

    A day without a value has a NULL sketch.
    """
    aggregates = []
    for m in measures:
        aggregates.append(F.count(m).alias(f"{m}_values"))
        sketch = F.expr(f"kll_sketch_agg_double(CAST({m} AS DOUBLE), {SIZE})")
        aggregates.append(F.when(F.count(m) > 0, sketch).alias(f"{m}_sketch"))
    return readings.groupBy("location_id", F.to_date(time_column).alias("date_day")).agg(*aggregates)


def rolling_percentiles(
    sketches: DataFrame, measures: Sequence[str], days: int, ranks: Mapping[str, float]
) -> DataFrame:
    """Percentiles of each location's last ``days`` days up to each day that has a row.

    ``ranks`` maps names to ranks from 0 to 1.  Returns ``<measure>_values``, how many
    values count, and ``<measure>_<name>``, NULL without values.
    """
    number = F.date_diff("date_day", F.lit("1970-01-01").cast("date"))
    # A location has one row for each day, however many readings.
    window = Window.partitionBy("location_id").orderBy(number).rangeBetween(1 - days, 0)
    merged = sketches.select(
        "location_id",
        "date_day",
        *[F.sum(f"{m}_values").over(window).alias(f"{m}_values") for m in measures],
        *[F.expr(f"kll_merge_agg_double({m}_sketch)").over(window).alias(f"{m}_sketch") for m in measures],
    )
    columns = []
    for m in measures:
        columns.append(f"{m}_values")
        for name, rank in ranks.items():
            quantile = F.expr(f"kll_sketch_get_quantile_double({m}_sketch, {float(rank)}D)")
            columns.append(F.when(F.col(f"{m}_values") > 0, quantile).alias(f"{m}_{name}"))
    return merged.select("location_id", "date_day", *columns)
