"""Refresh jobs: rebuilding silver and the fact, keeping them current, and taking fetches back.

The gated refresh loads the seed, writes the silver tables, checks them, and only
when every silver check passes rebuilds and checks the gold fact.  Checks run
after the write: a failing silver check leaves the stored fact exactly as it
was, and a failing gold check is reported but undoes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratus.feeds import AIR_QUALITY, ARCHIVE, FEEDS, FORECAST, Feed
from stratus.functions.casts import to_instant
from stratus.functions.keys import surrogate_key
from stratus.operators.checks import with_failed_checks
from stratus.operators.dedup import keep_one_version, version_order
from stratus.operators.joins import shuffled
from stratus.plans import dimensions, gold, quality, silver
from stratus.plans.steps import side_by_side
from stratus.sinks.scratch import Scratch
from stratus.sinks.store import PARTITION_COLUMN, TableStore
from stratus.sources.tables import BRONZE_SCHEMAS

REFRESH_REPORT_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("status", StringType()),
    ]
)


def partition_of(day: Column, feed: Feed) -> Column:
    """First day of the partition that a silver reading of ``day`` belongs to.

    Hourly readings are kept by week, as a fetch covers about one, and the archive by month.
    """
    return F.trunc(day, "month" if feed is ARCHIVE else "week")


def partition_day(feed: Feed) -> Column:
    return partition_of(F.to_date(F.col(feed.typed_time_column)), feed)


def fact_partition():
    """The stored fact is partitioned by month: a day of it is too small for a file."""
    return F.trunc("date_day", "month")


def write_silver(
    store: TableStore,
    bronze: Mapping[str, DataFrame],
    locations: DataFrame,
    spark: SparkSession,
    as_of,
    counted: Mapping[str, DataFrame] = {},
) -> dict[str, DataFrame]:
    """Write seed, silver feeds and both dimensions; return them read back.

    ``counted`` holds tables to count in place of ``bronze``, as for ``current_readings``.
    """
    def current(feed: Feed) -> DataFrame:
        return silver.current_readings(bronze[feed.bronze], feed, counted.get(feed.bronze))

    def upserted(feed: Feed) -> DataFrame:
        return store.upsert(current(feed), feed.silver, [feed.sk_column], partition_day(feed))

    archive = current(ARCHIVE)
    seed = store.replace(dimensions.typed_seed(locations), "locations")
    return {"locations": seed} | side_by_side(
        {
            FORECAST.silver: lambda: upserted(FORECAST),
            AIR_QUALITY.silver: lambda: upserted(AIR_QUALITY),
            ARCHIVE.silver: lambda: store.replace(archive, ARCHIVE.silver, partition_day(ARCHIVE)),
            "dim_location": lambda: store.replace(dimensions.dim_location(seed), "dim_location"),
            "dim_date": lambda: store.replace(dimensions.dim_date(spark, as_of), "dim_date"),
        }
    )


def write_fact(store: TableStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    fact = gold.daily_fact(
        tables["stg_forecast"],
        tables["stg_air_quality"],
        tables["stg_historical"],
        tables["dim_location"],
        tables["dim_date"],
    )
    return store.replace(fact, "fct_daily_weather", fact_partition())


def gated_refresh(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    locations: DataFrame,
    store: TableStore,
    as_of: dt.date | str,
) -> DataFrame:
    """Run the refresh and return every check of both layers.

    Gold rows carry ``failures`` NULL and status ``not_run`` when the gate
    kept gold from being rebuilt.  Only the 22 check counts reach the
    Spark driver.
    """
    tables = write_silver(store, bronze, locations, spark, as_of)
    silver_rows = quality.silver_report(tables).collect()
    report = [("silver", *r) for r in silver_rows]
    if all(r.status == "pass" for r in silver_rows):
        tables["fct_daily_weather"] = write_fact(store, tables)
        report += [("gold", *r) for r in quality.gold_report(tables).collect()]
    else:
        report += [("gold", c.table, c.column, c.name, None, "not_run") for c in quality.GOLD_CHECKS]
    return spark.createDataFrame(report, REFRESH_REPORT_SCHEMA)


def quarantine_of(feed: Feed) -> str:
    return f"quarantine_{feed.silver}"


def quarantined_refresh(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    locations: DataFrame,
    store: TableStore,
    as_of: dt.date | str,
) -> DataFrame:
    """Rebuild silver and the fact, leaving out silver rows that fail a check.

    Such rows go to a quarantine table for each feed, with the names of the checks
    they fail.  No older version takes their place.  Returns the stored fact.
    """
    tables = write_silver(store, bronze, locations, spark, as_of)
    for feed in FEEDS:
        checks = [check for check in quality.SILVER_CHECKS if check.table == feed.silver]
        judged = with_failed_checks(tables[feed.silver], checks, tables)
        store.replace(judged.where("size(failed_checks) > 0"), quarantine_of(feed))
        tables[feed.silver] = judged.where("size(failed_checks) = 0").drop("failed_checks")
    return write_fact(store, tables)


# -- keeping stored tables current ---------------------------------------------
def newest_per_key(feed: Feed) -> Callable[[DataFrame], DataFrame]:
    """Choose one silver row per key among stored and new rows, by version."""
    measures = [m.typed for m in feed.measures]

    def resolve(rows: DataFrame) -> DataFrame:
        return keep_one_version(
            rows,
            keys=[feed.sk_column],
            order=version_order(F.col("ingested_at"), feed.keep),
            tie_break=measures,
            counted=rows,
        )

    return resolve


def upsert_silver_batch(store: TableStore, feed: Feed, bronze_rows: DataFrame) -> DataFrame:
    """Rank a batch of bronze rows with the stored silver rows and upsert the winners."""
    rows = silver.current_readings(bronze_rows, feed)
    return store.upsert(rows, feed.silver, [feed.sk_column], partition_day(feed), resolve=newest_per_key(feed))


def touched_pairs(bronze_rows: DataFrame, feed: Feed) -> DataFrame:
    """Distinct (location_id, date_day) pairs of a batch of bronze rows."""
    return bronze_rows.select("location_id", F.to_date(silver.typed_time(feed, feed.time_column)).alias("date_day")).distinct()


def _stored_for_days(store: TableStore, feed: Feed, touched: DataFrame) -> DataFrame:
    """Stored silver rows of the partitions that the touched pairs fall into."""
    if not store.exists(feed.silver):
        empty = store.spark.createDataFrame([], BRONZE_SCHEMAS[feed.bronze])
        return silver.current_readings(empty, feed)
    return store.read(feed.silver, touched.select(partition_of(F.col("date_day"), feed).alias(PARTITION_COLUMN)))


def refresh_fact_days(store: TableStore, touched: DataFrame, locations: DataFrame, as_of) -> None:
    """Recompute the fact rows of the touched pairs from stored silver.

    They replace the stored rows of these pairs; a day that has lost its forecast
    rows disappears.  Only the months of touched days are read and written.
    """
    scratch = Scratch(store.spark, "touched-days")
    touched = scratch.keep(touched, "days")
    tables = {feed.silver: _stored_for_days(store, feed, touched) for feed in FEEDS}
    rows = gold.daily_fact(
        tables[FORECAST.silver],
        tables[AIR_QUALITY.silver],
        tables[ARCHIVE.silver],
        dimensions.dim_location(locations),
        dimensions.dim_date(store.spark, as_of),
    )
    # Days are far fewer than the readings they come from, so the touched ones are picked last.
    rows = rows.join(shuffled(touched), gold.DAY_KEY, "left_semi")
    months = touched.select(fact_partition().alias(PARTITION_COLUMN))
    if store.exists("fct_daily_weather"):
        rows = store.read("fct_daily_weather", months).join(shuffled(touched), gold.DAY_KEY, "left_anti").unionByName(rows)
    store.replace_days(rows, "fct_daily_weather", fact_partition(), months)
    scratch.drop("days")


def refresh_touched(
    new_rows: Mapping[str, DataFrame], locations: DataFrame, store: TableStore, as_of: dt.date | str
) -> DataFrame:
    """Bring stored silver and the fact up to date with newly ingested bronze rows.

    Bronze is read for the new rows only: they are ranked with the stored silver rows
    of the days they touch, and those days of the fact are recomputed from silver.
    Returns the recomputed fact rows as stored.
    """
    scratch = Scratch(store.spark, "new-rows")
    # Read twice each, and often picked from a much larger table.
    new_rows = side_by_side({name: partial(scratch.keep, rows, name) for name, rows in new_rows.items()})
    touched = reduce(DataFrame.unionByName, [touched_pairs(new_rows[f.bronze], f) for f in FEEDS]).distinct()
    # Read again for the result.
    touched = scratch.keep(touched, "touched")
    side_by_side({f.silver: partial(upsert_silver_batch, store, f, new_rows[f.bronze]) for f in FEEDS})
    refresh_fact_days(store, touched, locations, as_of)
    stored = store.read("fct_daily_weather", touched.select(fact_partition().alias(PARTITION_COLUMN)))
    return stored.join(shuffled(touched), gold.DAY_KEY, "left_semi")


def withdraw_fetches(
    store: TableStore, since: str, until: str, locations: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Take back all bronze rows ingested from ``since`` to ``until`` (excluded), as if never fetched.

    In silver the next version in line takes the place of a withdrawn one, and only
    touched days of the fact are recomputed.  Bronze is rewritten last, so that a run
    that was cut off can be repeated; a second run changes nothing.  Returns the fact.
    """
    scratch = Scratch(store.spark, "withdrawn")
    instant = to_instant("ingested_at", "ingested_at")
    withdrawn = (instant >= F.lit(since).cast("timestamp")) & (instant < F.lit(until).cast("timestamp"))

    def repaired(feed: Feed) -> DataFrame | None:
        """Repair a feed's silver; the touched location-days, or None if nothing is withdrawn."""
        bronze, key = store.read(feed.bronze), list(feed.natural_key)
        readings = scratch.keep(bronze.where(withdrawn).select(*key).distinct(), feed.name)
        if readings.isEmpty():
            return None
        pairs = touched_pairs(readings, feed)
        days = pairs.select(partition_of(F.col("date_day"), feed).alias(PARTITION_COLUMN)).distinct()
        # A calendar fixes how many partitions there can be; the readings in them are many.
        day = F.to_date(silver.typed_time(feed, feed.time_column))
        remaining = bronze.where(~withdrawn).withColumn(PARTITION_COLUMN, partition_of(day, feed))
        remaining = remaining.join(F.broadcast(days), PARTITION_COLUMN, "left_semi").drop(PARTITION_COLUMN)
        remaining = silver.current_readings(remaining.join(shuffled(readings), key, "left_semi"), feed, counted=bronze)
        gone = readings.select(surrogate_key(*key).alias(feed.sk_column))
        others = store.read(feed.silver, days).join(shuffled(gone), feed.sk_column, "left_anti")
        store.replace_days(others.unionByName(remaining), feed.silver, partition_day(feed), days)
        return pairs

    found = side_by_side({feed: partial(repaired, feed) for feed in FEEDS})
    touched = {feed: pairs for feed, pairs in found.items() if pairs is not None}
    if touched:
        refresh_fact_days(store, reduce(DataFrame.unionByName, touched.values()).distinct(), locations, as_of)
    side_by_side({f: partial(store.rewrite, store.read(f.bronze).where(~withdrawn), f.bronze) for f in touched})
    return store.read("fct_daily_weather")
