"""Runnable jobs and reports over a folder of input tables.

Every function here takes a ``SparkSession`` and the folder holding the
input tables (``locations``, ``raw_forecast``, ``raw_air_quality``,
``raw_historical`` and ``landed_payloads`` as Parquet) and returns a
``DataFrame``.  Jobs that store tables write them to a fresh folder under
the cluster's shared folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.feeds import AIR_QUALITY, ARCHIVE, FEEDS, FORECAST
from stratus.functions import calendar
from stratus.functions.casts import to_instant, to_local_time
from stratus.functions.keys import surrogate_key
from stratus.operators import history, rollup, sketches
from stratus.plans import compaction, completion, gold, quality, refresh, silver
from stratus.plans.refresh import partition_day
from stratus.sinks.scratch import Scratch
from stratus.sinks.store import TableStore, new_run_root
from stratus.plans import insights, monitoring
from stratus.streaming import ingest as ingest_stream
from stratus.streaming import silver as silver_stream
from stratus.sources.tables import read_bronze, read_input, read_landed, read_locations

# The calendar dimension's reference day for the reports below.
CALENDAR_AS_OF = dt.date(2026, 7, 1)


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_run_root(spark))


def _silver(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    return silver.current_readings(read_bronze(spark, tables_dir, feed), feed)


def _day_of(feed):
    return partition_day(feed)


def _bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {f.bronze: read_bronze(spark, tables_dir, f) for f in FEEDS}


def _silver_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    tables = {f.silver: _silver(spark, tables_dir, f) for f in FEEDS}
    tables["locations"] = read_locations(spark, tables_dir)
    return tables


# -- bronze deduplication ----------------------------------------------------
def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest bronze version of every forecast hour, as text, with its version count."""
    return silver.latest_bronze_text(read_bronze(spark, tables_dir, FORECAST), FORECAST)


def dedup_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest loaded bronze version of every archive day, as text, with its version count."""
    return silver.latest_bronze_text(read_bronze(spark, tables_dir, ARCHIVE), ARCHIVE)


# -- typed bronze ------------------------------------------------------------
def typed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze forecast row cast to silver types."""
    return silver.typed_rows(read_bronze(spark, tables_dir, FORECAST), FORECAST)


def typed_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze air-quality row cast to silver types."""
    return silver.typed_rows(read_bronze(spark, tables_dir, AIR_QUALITY), AIR_QUALITY)


def typed_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze archive row cast to silver types, date renamed date_day."""
    return silver.typed_rows(read_bronze(spark, tables_dir, ARCHIVE), ARCHIVE)


# -- silver models -----------------------------------------------------------
def _upsert_silver(spark: SparkSession, tables_dir: str, feed, store: TableStore | None = None) -> DataFrame:
    store = store or _store(spark)
    stored = store.upsert(_silver(spark, tables_dir, feed), feed.silver, [feed.sk_column], _day_of(feed))
    return stored.select(*feed.silver_columns)


def stg_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current forecast per location and hour, upserted into the stored silver table."""
    return _upsert_silver(spark, tables_dir, FORECAST)


def stg_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pollutant values per location and hour, upserted into stored silver."""
    return _upsert_silver(spark, tables_dir, AIR_QUALITY)


def stg_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest loaded archive reading per location and day; replaces the stored table."""
    store = _store(spark)
    stored = store.replace(_silver(spark, tables_dir, ARCHIVE), ARCHIVE.silver, _day_of(ARCHIVE))
    return stored.select(*ARCHIVE.silver_columns)


def table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the archive silver table twice in full; the second write replaces the first."""
    store = _store(spark)
    rows = _silver(spark, tables_dir, ARCHIVE)
    store.replace(rows, ARCHIVE.silver, _day_of(ARCHIVE))
    return store.replace(rows, ARCHIVE.silver, _day_of(ARCHIVE)).select(*ARCHIVE.silver_columns)


# -- rollups and joins -------------------------------------------------------
def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means and precipitation total of the current forecast."""
    return rollup.daily_weather(_silver(spark, tables_dir, FORECAST))


def daily_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pollutant means of current air quality."""
    return rollup.daily_air_quality(_silver(spark, tables_dir, AIR_QUALITY))


def join_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily forecast rows with the same day's air-quality means."""
    return gold.with_air_quality(daily_weather(spark, tables_dir), daily_air_quality(spark, tables_dir))


def join_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily forecast and air-quality rows with the kept archive reading."""
    return gold.with_archive(join_air_quality(spark, tables_dir), _silver(spark, tables_dir, ARCHIVE))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive silver rows whose location_id is NULL."""
    return quality.archive_rows_without_location(_silver(spark, tables_dir, ARCHIVE))


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver pollutant and temperature values outside their plausible ranges."""
    return quality.out_of_range(_silver_tables(spark, tables_dir))


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current air-quality rows with a negative PM2.5 value."""
    return quality.negative_pm2_5(_silver(spark, tables_dir, AIR_QUALITY))


def check_extreme_cold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept archive rows whose daily minimum is below -100 degrees."""
    return quality.extremely_cold_days(_silver(spark, tables_dir, ARCHIVE))


def gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed, silver, silver checks, then gold and gold checks only if silver passes."""
    return refresh.gated_refresh(
        spark, _bronze(spark, tables_dir), read_locations(spark, tables_dir), _store(spark), CALENDAR_AS_OF
    )


# -- incremental maintenance -------------------------------------------------
# Instants that split bronze into an earlier load and the rows ingested since.
UPSERT_CUTOFF = "2026-04-01T00:00:00Z"
REFRESH_CUTOFF = "2026-06-01T00:00:00Z"


def _split(df: DataFrame, cutoff: str, before: bool) -> DataFrame:
    since = to_instant("ingested_at") >= F.lit(cutoff).cast("timestamp")
    return df.where(~since if before else since)


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store forecast silver from rows before the cutoff, then upsert the rows since."""
    store = _store(spark)
    raw = read_bronze(spark, tables_dir, FORECAST)
    # Counting a whole table reads none of its columns.
    target = silver.current_readings(_split(raw, UPSERT_CUTOFF, before=True), FORECAST, counted=raw)
    source = silver.current_readings(_split(raw, UPSERT_CUTOFF, before=False), FORECAST, counted=raw)
    store.replace(target, FORECAST.silver, _day_of(FORECAST))
    stored = store.upsert(source, FORECAST.silver, [FORECAST.sk_column], _day_of(FORECAST))
    return stored.select(*FORECAST.silver_columns)


def _warehouse(
    spark: SparkSession, bronze: dict[str, DataFrame], locations: DataFrame, counted: dict[str, DataFrame] = {}
) -> TableStore:
    """A store with silver and the fact of the given bronze rows; ``counted`` is as for ``write_silver``."""
    store = _store(spark)
    refresh.write_fact(store, refresh.write_silver(store, bronze, locations, spark, CALENDAR_AS_OF, counted))
    return store


def refresh_touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring silver and the fact up to date with bronze rows ingested since the cutoff.

    The stored tables start as those of the rows loaded before the cutoff; the fact
    rows of the days that newer rows touch are recomputed and returned.
    """
    bronze, locations = _bronze(spark, tables_dir), read_locations(spark, tables_dir)
    older = {name: _split(df, REFRESH_CUTOFF, before=True) for name, df in bronze.items()}
    # Counting a whole table reads none of its columns.
    store = _warehouse(spark, older, locations, counted=bronze)
    newer = {name: _split(df, REFRESH_CUTOFF, before=False) for name, df in bronze.items()}
    return refresh.refresh_touched(newer, locations, store, CALENDAR_AS_OF).select(*gold.FACT_COLUMNS)


def quarantined_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact built without silver rows that fail a check; those are kept aside."""
    stored = refresh.quarantined_refresh(
        spark, _bronze(spark, tables_dir), read_locations(spark, tables_dir), _store(spark), CALENDAR_AS_OF
    )
    return stored.select(*gold.FACT_COLUMNS)


# -- care of bronze ------------------------------------------------------------
# Superseded versions ingested since this instant are kept.
KEEP_FROM = "2026-06-01T00:00:00Z"
# A period whose fetches were faulty.
WITHDRAWN = ("2026-01-10T00:00:00Z", "2026-01-17T00:00:00Z")


def forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast with the time during which it was the current one."""
    return history.version_history(read_bronze(spark, tables_dir, FORECAST), FORECAST)


# -- keys and calendar -------------------------------------------------------
def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, weekday and weekend flag of every local day with forecast readings."""
    raw = read_bronze(spark, tables_dir, FORECAST)
    days = raw.select(F.to_date(to_local_time(FORECAST.time_column)).alias("date_day")).distinct()
    return days.select("date_day", *calendar.calendar_parts("date_day"))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of every distinct natural key of the three feeds and the seed."""
    out = None
    for feed in FEEDS:
        rows = (
            read_bronze(spark, tables_dir, feed)
            .select(F.lit(feed.name).alias("feed"), "location_id", F.col(feed.time_column).alias("time_text"))
            .distinct()
        )
        out = rows if out is None else out.unionByName(rows)
    seed = (
        read_locations(spark, tables_dir)
        .select(F.lit("location").alias("feed"), "location_id", F.lit(None).cast("string").alias("time_text"))
        .distinct()
    )
    out = out.unionByName(seed)
    key = F.when(F.col("time_text").isNull() & (F.col("feed") == "location"), surrogate_key("location_id")).otherwise(
        surrogate_key("location_id", "time_text")
    )
    return out.select("feed", "location_id", "time_text", key.alias("sk"))


# -- operational reports -----------------------------------------------------
def forecast_bronze_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: bronze forecast rows, hours, fetches, deepest version stack and repeats."""
    return monitoring.forecast_bronze_depth(read_bronze(spark, tables_dir, FORECAST))


def archive_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive days whose later backfill differs from the kept earliest one."""
    return monitoring.archive_corrections(read_bronze(spark, tables_dir, ARCHIVE))


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and local day of the current forecast: hours present and per measure."""
    return monitoring.daily_completeness(_silver(spark, tables_dir, FORECAST))


def forecast_revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and local day: spread of forecast temperature across fetches of an hour."""
    return monitoring.forecast_revision_spread(typed_forecast(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fetch instant of each feed per registered site."""
    return monitoring.feed_freshness(read_locations(spark, tables_dir), _bronze(spark, tables_dir))


def approx_monthly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate PM2.5 and PM10 median and 95th percentile per site and month."""
    return monitoring.approx_monthly_quantiles(_silver(spark, tables_dir, AIR_QUALITY))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct readings, fetches and sites per bronze table."""
    return monitoring.approx_distinct_keys(_bronze(spark, tables_dir))


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and unreadable text of every bronze column."""
    return monitoring.bronze_profile(_bronze(spark, tables_dir))


# -- weather reports ---------------------------------------------------------
# PM2.5 in µg/m³ above which an hour counts towards a health warning.
PM2_5_LIMIT = 15


def bad_air_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of consecutive hours in which a site's PM2.5 stays above the limit."""
    return insights.bad_air_spells(_silver(spark, tables_dir, AIR_QUALITY), PM2_5_LIMIT)


def climate_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast day's maximum temperature against the site's normal for the time of year."""
    return insights.climate_departures(_silver(spark, tables_dir, FORECAST), _silver(spark, tables_dir, ARCHIVE))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts were from the archive reading, per site and days ahead."""
    return insights.forecast_accuracy(typed_forecast(spark, tables_dir), _silver(spark, tables_dir, ARCHIVE))


def corrected_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily temperatures corrected by what earlier forecasts got wrong."""
    return insights.corrected_forecasts(typed_forecast(spark, tables_dir), _silver(spark, tables_dir, ARCHIVE))


def rolling_air_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate PM2.5 and PM10 median and 95th percentile of the last 30 days, from stored daily sketches."""
    store = _store(spark)
    daily = sketches.daily_sketches(_silver(spark, tables_dir, AIR_QUALITY), "measured_at", ("pm2_5", "pm10"))
    stored = store.replace(daily, "air_quality_sketches", refresh.fact_partition())
    return sketches.rolling_percentiles(stored, ("pm2_5", "pm10"), days=30, ranks={"median": 0.5, "p95": 0.95})


def clean_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete hourly pollutant series: spikes taken out, short gaps interpolated, long ones marked."""
    return completion.clean_air_quality(_silver(spark, tables_dir, AIR_QUALITY))


# -- streaming ---------------------------------------------------------------
def _stream_silver(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    store = _store(spark)
    silver_stream.run_silver_stream(
        spark, (tables_dir, f"{feed.bronze}.parquet"), feed, store, f"{store.root}/_streams/{feed.name}"
    )
    return store.read(feed.silver).select(*feed.silver_columns)


def stream_silver_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast silver maintained from bronze read as a stream; newest version wins."""
    return _stream_silver(spark, tables_dir, FORECAST)


def stream_silver_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality silver maintained from bronze read as a stream; newest version wins."""
    return _stream_silver(spark, tables_dir, AIR_QUALITY)


def stream_silver_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive silver maintained from bronze read as a stream; earliest version wins."""
    return _stream_silver(spark, tables_dir, ARCHIVE)


def stream_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and the daily fact kept current from the three bronze streams."""
    store = _store(spark)
    sources = {f.bronze: (tables_dir, f"{f.bronze}.parquet") for f in FEEDS}
    return silver_stream.run_stream_refresh(
        spark, sources, read_locations(spark, tables_dir), store, f"{store.root}/_streams", CALENDAR_AS_OF
    )


def stream_ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents streamed into the three bronze tables, with per-feed counts."""
    store = _store(spark)
    return ingest_stream.run_payload_stream(
        spark, (tables_dir, "landed_payloads.parquet"), store, f"{store.root}/_streams/landed"
    )
