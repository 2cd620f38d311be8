"""Operational reports over bronze and silver: depth, completeness, freshness,
forecast revisions, archive corrections, text profiles and cheap estimates.

All reports are aggregations.  Where a report needs two levels (per hour,
then per day or per site) the first level is computed with map-side partial
aggregation, so the shuffle carries one row per group and partition rather
than one per bronze row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.feeds import AIR_QUALITY, ARCHIVE, FEEDS, FORECAST, Feed
from stratus.functions.casts import to_double, to_instant, to_local_date

# Relative standard deviation asked of the distinct-count sketches; the
# estimates land well inside a 5% band.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def forecast_bronze_depth(raw_forecast: DataFrame) -> DataFrame:
    """Per site: rows, distinct hours, fetches, deepest version stack, exact repeats.

    Rows are shuffled once, by site and hour, which serves the merging of
    repeats and the counts for each hour.  Fetches are merged before their
    shuffle and read two columns only.
    """
    cols = list(FORECAST.bronze_columns)
    by_hour = raw_forecast.repartition("location_id", "forecast_time")
    whole = by_hour.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_hour = whole.groupBy("location_id", "forecast_time").agg(
        F.sum("copies").alias("versions"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_site = per_hour.groupBy("location_id").agg(
        F.sum("versions").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_hours"),
        F.max("versions").alias("max_versions"),
        (F.sum("versions") - F.sum("distinct_rows")).alias("repeated_rows"),
    )
    fetches = (
        raw_forecast.groupBy("location_id", "ingested_at")
        .agg(F.lit(1).alias("one"))
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min(to_instant("ingested_at")).alias("first_fetch"),
            F.max(to_instant("ingested_at")).alias("last_fetch"),
        )
    )
    return per_site.join(fetches, "location_id").select(
        "location_id",
        F.col("raw_rows").cast("bigint"),
        F.col("distinct_hours").cast("bigint"),
        F.col("fetches").cast("bigint"),
        F.col("max_versions").cast("bigint"),
        F.col("repeated_rows").cast("bigint"),
        "first_fetch",
        "last_fetch",
    )


def archive_corrections(raw_historical: DataFrame) -> DataFrame:
    """Archive days whose latest backfill differs from the kept (earliest) one.

    Both versions break ties on their instant the same way (greatest
    measures first), so a day loaded at a single instant never reports a
    correction.
    """
    measures = list(ARCHIVE.variables)
    at = to_instant("ingested_at")
    values = [to_double(m, m).alias(m) for m in measures]
    pairs = raw_historical.groupBy("location_id", "date").agg(
        F.max(F.struct((-F.unix_micros(at)).alias("order"), at.alias("at"), *values)).alias("kept"),
        F.max(F.struct(F.unix_micros(at).alias("order"), at.alias("at"), *values)).alias("latest"),
    )
    differs = reduce(
        lambda a, b: a | b, [~F.col(f"kept.{m}").eqNullSafe(F.col(f"latest.{m}")) for m in measures]
    )
    return pairs.where(differs).select(
        "location_id",
        to_local_date("date").alias("date_day"),
        F.col("kept.at").alias("first_ingested_at"),
        F.col("latest.at").alias("last_ingested_at"),
        *[x for m in measures for x in (F.col(f"kept.{m}").alias(f"{m}_kept"), F.col(f"latest.{m}").alias(f"{m}_latest"))],
    )


def daily_completeness(stg_forecast: DataFrame) -> DataFrame:
    """Per site and local day: hours present and hours carrying each measure."""
    measures = {
        "hours_with_temperature": "temperature_2m",
        "hours_with_precipitation": "precipitation",
        "hours_with_windspeed": "windspeed_10m",
        "hours_with_humidity": "relative_humidity",
    }
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in measures.values()])
    out = stg_forecast.groupBy("location_id", F.to_date("forecast_time").alias("date_day")).agg(
        F.count(F.lit(1)).alias("hours_present"),
        *[F.count(c).alias(name) for name, c in measures.items()],
        F.count_if(complete).alias("hours_complete"),
    )
    return out.withColumn("is_complete", F.col("hours_complete") == 24)


def forecast_revision_spread(typed_forecast: DataFrame) -> DataFrame:
    """Per site and local day: how far the forecast temperature moved between fetches."""
    per_hour = typed_forecast.groupBy("location_id", "forecast_time").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.max("temperature_2m") - F.min("temperature_2m")).alias("spread"),
    )
    return per_hour.groupBy("location_id", F.to_date("forecast_time").alias("date_day")).agg(
        F.sum("versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).alias("hours"),
        F.max("spread").alias("max_hour_spread"),
        F.avg("spread").alias("mean_hour_spread"),
    )


def feed_freshness(locations: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """Latest fetch instant of each feed per registered site (NULL if never fetched)."""
    out = locations.select("location_id").distinct()
    names = {FORECAST.bronze: "last_forecast", AIR_QUALITY.bronze: "last_air_quality", ARCHIVE.bronze: "last_archive"}
    for feed in FEEDS:
        last = bronze[feed.bronze].groupBy("location_id").agg(F.max(to_instant("ingested_at")).alias(names[feed.bronze]))
        out = out.join(last, "location_id", "left")
    return out.select("location_id", "last_forecast", "last_air_quality", "last_archive")


def approx_monthly_quantiles(stg_air_quality: DataFrame) -> DataFrame:
    """Sketch-based median and 95th percentile of PM2.5 and PM10 per site and month."""
    def q(column: str, p: float) -> Column:
        return F.percentile_approx(column, p, QUANTILE_ACCURACY)

    out = stg_air_quality.groupBy(
        "location_id", F.trunc(F.to_date("measured_at"), "month").alias("month_start")
    ).agg(
        F.count("pm2_5").alias("n_pm2_5"),
        F.count("pm10").alias("n_pm10"),
        q("pm2_5", 0.5).alias("pm2_5_p50"),
        q("pm2_5", 0.95).alias("pm2_5_p95"),
        q("pm10", 0.5).alias("pm10_p50"),
        q("pm10", 0.95).alias("pm10_p95"),
    )
    return out.where((F.col("n_pm2_5") + F.col("n_pm10")) > 0)


def approx_distinct_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Exact row count and sketched distinct readings, fetches and sites per bronze table."""
    parts = []
    for feed in FEEDS:
        df = bronze[feed.bronze]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct(F.struct("location_id", feed.time_column), DISTINCT_RSD).alias("distinct_keys"),
                F.approx_count_distinct(F.struct("location_id", "ingested_at"), DISTINCT_RSD).alias("distinct_fetches"),
                F.approx_count_distinct("location_id", DISTINCT_RSD).alias("distinct_locations"),
            ).select(F.lit(feed.bronze).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


# -- text profile ------------------------------------------------------------
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
WHOLE_DECIMAL = r"\A-?[0-9]+(\.0+)?\z"
LOCAL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
LOCAL_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)\z"


def readable(column: str, feed: Feed) -> Column:
    """True when non-NULL text has the form its silver cast expects."""
    c = F.col(column)
    if column == "location_id":
        return F.lit(True)
    if column == "ingested_at":
        return c.rlike(INSTANT) & c.try_cast("timestamp").isNotNull()
    if column == feed.time_column and feed is ARCHIVE:
        return c.rlike(LOCAL_DATE) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).isNotNull()
    if column == feed.time_column:
        return c.rlike(LOCAL_TIME) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm")).isNotNull()
    if column == "relativehumidity_2m":
        return c.rlike(WHOLE_DECIMAL)
    return c.rlike(DECIMAL)


def bronze_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per bronze table and column: rows, NULLs and text the silver cast cannot read."""
    parts = []
    for feed in FEEDS:
        df = bronze[feed.bronze]
        cols = list(feed.bronze_columns)
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
            *[F.count_if(F.col(c).isNotNull() & ~readable(c, feed)).alias(f"u{i}") for i, c in enumerate(cols)],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(feed.bronze).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col("row_count").alias("row_count"),
                        F.col(f"n{i}").cast("bigint").alias("null_count"),
                        F.col(f"u{i}").cast("bigint").alias("unparsable_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)
