"""The warehouse's data-quality suites: fifteen silver and seven gold checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.checks import (
    BETWEEN,
    EXTREME_COLD,
    NON_NEGATIVE,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    between_violations,
    extreme_cold,
    failure_counts,
    negative_violations,
    not_null_violations,
    relationship_violations,
    unique_violations,
)

# Parent of every location id: the seed table.
_LOC = dict(parent="locations", parent_column="location_id")

SILVER_CHECKS = (
    Check("stg_air_quality", "air_quality_sk", UNIQUE),
    Check("stg_air_quality", "air_quality_sk", NOT_NULL),
    Check("stg_air_quality", "pm10", BETWEEN, low=0, high=500),
    Check("stg_air_quality", "pm2_5", BETWEEN, low=0, high=500),
    Check("stg_air_quality", "pm2_5", NON_NEGATIVE),
    Check("stg_air_quality", "location_id", RELATIONSHIPS, **_LOC),
    Check("stg_forecast", "forecast_sk", UNIQUE),
    Check("stg_forecast", "forecast_sk", NOT_NULL),
    Check("stg_forecast", "temperature_2m", BETWEEN, low=-70, high=60),
    Check("stg_forecast", "location_id", RELATIONSHIPS, **_LOC),
    Check("stg_historical", "historical_sk", UNIQUE),
    Check("stg_historical", "historical_sk", NOT_NULL),
    Check("stg_historical", "location_id", NOT_NULL),
    Check("stg_historical", "location_id", RELATIONSHIPS, **_LOC),
    Check("stg_historical", "temperature_2m_min", EXTREME_COLD),
)

GOLD_CHECKS = (
    Check("fct_daily_weather", "daily_weather_sk", UNIQUE),
    Check("fct_daily_weather", "daily_weather_sk", NOT_NULL),
    Check("fct_daily_weather", "location_id", NOT_NULL),
    Check("fct_daily_weather", "location_id", RELATIONSHIPS, **_LOC),
    Check("fct_daily_weather", "date_day", NOT_NULL),
    Check("fct_daily_weather", "date_day", RELATIONSHIPS, parent="dim_date", parent_column="date_day", parent_bounded=True),
    Check("fct_daily_weather", "average_temperature", BETWEEN, low=-50, high=50),
)

SK_OF = {"stg_forecast": "forecast_sk", "stg_air_quality": "air_quality_sk", "stg_historical": "historical_sk"}


def checked_columns(checks: Sequence[Check], table: str) -> list[str]:
    """The columns of ``table`` that the checks look at."""
    return list(dict.fromkeys(check.column for check in checks if check.table == table))


def silver_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count and status of each silver check."""
    return failure_counts(SILVER_CHECKS, tables)


def gold_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count and status of each gold check."""
    return failure_counts(GOLD_CHECKS, tables)


# -- violation listings ------------------------------------------------------
def duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    return unique_violations(fact, "daily_weather_sk")


def archive_rows_without_location(stg_historical: DataFrame) -> DataFrame:
    return not_null_violations(stg_historical, "location_id")


def orphan_locations(silver: Mapping[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Silver rows of all three feeds whose location is not registered."""
    out = None
    for table in ("stg_forecast", "stg_air_quality", "stg_historical"):
        rows = relationship_violations(silver[table], "location_id", locations, "location_id").select(
            F.lit(table).alias("table_name"), F.col(SK_OF[table]).alias("sk"), "location_id"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def out_of_range(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Pollutant values outside 0..500 and hourly temperatures outside -70..60."""
    out = None
    for c in SILVER_CHECKS:
        if c.name != BETWEEN:
            continue
        rows = between_violations(silver[c.table], c.column, c.low, c.high).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col(SK_OF[c.table]).alias("sk"),
            F.col(c.column).cast("double").alias("value"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def negative_pm2_5(stg_air_quality: DataFrame) -> DataFrame:
    return negative_violations(stg_air_quality, "pm2_5").select(
        "air_quality_sk", F.col("pm2_5").alias("negative_field")
    )


def extremely_cold_days(stg_historical: DataFrame) -> DataFrame:
    return stg_historical.where(extreme_cold("temperature_2m_min"))
