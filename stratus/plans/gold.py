"""Gold model: the daily weather fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratus.functions.keys import surrogate_key
from stratus.operators.joins import left_lookup, shuffled
from stratus.operators.rollup import daily_air_quality, daily_weather

DAY_KEY = ["location_id", "date_day"]
WEATHER_COLUMNS = ["average_temperature", "average_humidity", "average_windspeed", "sum_precipitation"]
AIR_QUALITY_COLUMNS = ["average_pm10", "average_pm2_5", "average_ozone", "average_nitrogen_dioxide"]
ARCHIVE_COLUMNS = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max"]
FACT_COLUMNS = [*DAY_KEY, *WEATHER_COLUMNS, *AIR_QUALITY_COLUMNS, *ARCHIVE_COLUMNS, "daily_weather_sk"]


def with_air_quality(weather_days: DataFrame, air_quality_days: DataFrame) -> DataFrame:
    """Daily forecast rows with the same day's pollutant means; forecast drives.

    Both sides come out of an aggregation hashed on (location_id, date_day),
    so the join reuses that partitioning and adds no shuffle of its own.
    """
    return weather_days.join(shuffled(air_quality_days), DAY_KEY, "left").select(
        *DAY_KEY, *WEATHER_COLUMNS, *AIR_QUALITY_COLUMNS
    )


def with_archive(days: DataFrame, stg_historical: DataFrame) -> DataFrame:
    """Attach the kept archive reading of the same location and day."""
    archive = stg_historical.select(*DAY_KEY, *ARCHIVE_COLUMNS)
    return days.join(shuffled(archive), DAY_KEY, "left").select(*days.columns, *ARCHIVE_COLUMNS)


def daily_fact(
    stg_forecast: DataFrame,
    stg_air_quality: DataFrame,
    stg_historical: DataFrame,
    dim_location: DataFrame,
    dim_date: DataFrame,
    location_columns: Sequence[str] = (),
    date_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per location and local day that has a current forecast.

    The location dimension is joined on the exact id: a repeated registry
    line repeats the day, which the fact's uniqueness check then reports.
    ``location_columns`` and ``date_columns`` name dimension columns to
    carry; by default the fact keeps its 15 columns.
    """
    days = with_archive(with_air_quality(daily_weather(stg_forecast), daily_air_quality(stg_air_quality)), stg_historical)
    locs = dim_location.select("location_id", *location_columns)
    days = left_lookup(days, locs, "location_id")
    cal = dim_date.select("date_day", *date_columns)
    days = left_lookup(days, cal, "date_day", bounded=True)
    return days.select(
        *DAY_KEY,
        *WEATHER_COLUMNS,
        *AIR_QUALITY_COLUMNS,
        *ARCHIVE_COLUMNS,
        surrogate_key("location_id", "date_day").alias("daily_weather_sk"),
        *location_columns,
        *date_columns,
    )


def join_dimension(days: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str], bounded: bool = False) -> DataFrame:
    """Left join daily rows to a dimension, carrying the named columns."""
    return left_lookup(days, dimension.select(key, *columns), key, bounded=bounded).select(*days.columns, *columns)

