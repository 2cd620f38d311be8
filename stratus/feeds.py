"""Descriptions of the three weather feeds.

The forecast, air-quality and archive feeds differ only in data: which
service endpoint they come from, which JSON block and variables a document
holds, the name of the reading-time column, how measures are typed and which
version of a reading survives deduplication.  Every operator in the package
takes one of these descriptions instead of hard-coding a feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, TimestampNTZType

NEWEST = "newest"
EARLIEST = "earliest"


@dataclass(frozen=True)
class Measure:
    """One measured variable: its bronze/payload name, silver name and type."""

    raw: str
    typed: str
    dtype: DataType


@dataclass(frozen=True)
class Feed:
    name: str
    endpoint: str
    block: str
    bronze: str
    silver: str
    time_column: str
    typed_time_column: str
    time_type: DataType
    measures: tuple[Measure, ...]
    sk_column: str
    keep: str
    # Column order of the typed (silver) rows, without the surrogate key.
    typed_columns: tuple[str, ...] = ()
    # Requested horizon in days; None leaves the service default.
    forecast_days: int | None = None

    @property
    def variables(self) -> tuple[str, ...]:
        return tuple(m.raw for m in self.measures)

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        """Bronze column order: reading time, the variables, then lineage."""
        return (self.time_column, *self.variables, "location_id", "ingested_at")

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return (*self.typed_columns, self.sk_column)

    @property
    def natural_key(self) -> tuple[str, str]:
        """A reading is identified by its site and its local time text."""
        return ("location_id", self.time_column)


def _m(raw: str, typed: str | None = None, dtype: DataType = DoubleType()) -> Measure:
    return Measure(raw, typed or raw, dtype)


FORECAST = Feed(
    name="forecast",
    endpoint="forecast",
    block="hourly",
    bronze="raw_forecast",
    silver="stg_forecast",
    time_column="forecast_time",
    typed_time_column="forecast_time",
    time_type=TimestampNTZType(),
    measures=(
        _m("temperature_2m"),
        _m("precipitation"),
        _m("windspeed_10m"),
        _m("relativehumidity_2m", "relative_humidity", IntegerType()),
    ),
    sk_column="forecast_sk",
    keep=NEWEST,
    typed_columns=(
        "location_id",
        "forecast_time",
        "temperature_2m",
        "precipitation",
        "windspeed_10m",
        "relative_humidity",
        "ingested_at",
    ),
    forecast_days=7,
)

AIR_QUALITY = Feed(
    name="air_quality",
    endpoint="air-quality",
    block="hourly",
    bronze="raw_air_quality",
    silver="stg_air_quality",
    time_column="measured_at",
    typed_time_column="measured_at",
    time_type=TimestampNTZType(),
    measures=(_m("pm10"), _m("pm2_5"), _m("ozone"), _m("nitrogen_dioxide")),
    sk_column="air_quality_sk",
    keep=NEWEST,
    typed_columns=("location_id", "pm10", "pm2_5", "ozone", "nitrogen_dioxide", "measured_at", "ingested_at"),
)

ARCHIVE = Feed(
    name="archive",
    endpoint="archive",
    block="daily",
    bronze="raw_historical",
    silver="stg_historical",
    time_column="date",
    typed_time_column="date_day",
    time_type=DateType(),
    measures=(
        _m("temperature_2m_max"),
        _m("temperature_2m_min"),
        _m("precipitation_sum"),
        _m("windspeed_10m_max"),
    ),
    sk_column="historical_sk",
    keep=EARLIEST,
    typed_columns=(
        "location_id",
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
        "windspeed_10m_max",
        "ingested_at",
        "date_day",
    ),
)

FEEDS = (FORECAST, AIR_QUALITY, ARCHIVE)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
LOCATION_COLUMNS = ("location_id", "name", "lat", "lon", "country", "timezone")
