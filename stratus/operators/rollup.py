"""Daily rollups of hourly readings per location and local day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_rollup(
    df: DataFrame,
    time_column: str,
    means: Mapping[str, str] = {},
    sums: Mapping[str, str] = {},
    key: str = "location_id",
) -> DataFrame:
    """Group readings by ``key`` and the local day of ``time_column``.

    ``means`` and ``sums`` map output names to input columns.  NULLs are
    skipped; a day whose values are all NULL yields NULL, and a day with one
    reading counts like a day with 24.  The local day is the date part of a
    zone-less timestamp, so it never shifts with the session time zone.
    """
    aggs = [F.avg(src).alias(out) for out, src in means.items()]
    aggs += [F.sum(src).alias(out) for out, src in sums.items()]
    return df.groupBy(key, F.to_date(time_column).alias("date_day")).agg(*aggs)


def daily_weather(stg_forecast: DataFrame) -> DataFrame:
    """Mean temperature, humidity and wind and total precipitation per day."""
    return daily_rollup(
        stg_forecast,
        "forecast_time",
        means={
            "average_temperature": "temperature_2m",
            "average_humidity": "relative_humidity",
            "average_windspeed": "windspeed_10m",
        },
        sums={"sum_precipitation": "precipitation"},
    ).select(
        "location_id",
        "date_day",
        "average_temperature",
        "average_humidity",
        "average_windspeed",
        "sum_precipitation",
    )


def daily_air_quality(stg_air_quality: DataFrame) -> DataFrame:
    """Mean of each pollutant per day."""
    return daily_rollup(
        stg_air_quality,
        "measured_at",
        means={
            "average_pm10": "pm10",
            "average_pm2_5": "pm2_5",
            "average_ozone": "ozone",
            "average_nitrogen_dioxide": "nitrogen_dioxide",
        },
    )
