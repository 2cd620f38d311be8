"""Silver models: typed bronze rows and the current version of every reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.feeds import ARCHIVE, Feed
from stratus.functions.casts import measure_cast, to_instant, to_local_date, to_local_time
from stratus.functions.keys import surrogate_key
from stratus.operators.dedup import keep_one_version, version_order


def near_readings(feed: Feed) -> list:
    """What readings have in common that one fetch writes together: location and day, or month in the archive."""
    return ["location_id", F.left(feed.time_column, F.lit(7 if feed is ARCHIVE else 10))]


def typed_time(feed: Feed, text_col: str):
    if feed.typed_time_column == "date_day":
        return to_local_date(text_col, feed.time_column)
    return to_local_time(text_col, feed.time_column)


def typed_measures(feed: Feed):
    return [measure_cast(m.raw, m.dtype, m.raw).alias(m.typed) for m in feed.measures]


def typed_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Every bronze row with its text cast to the silver types, nothing removed."""
    exprs = {
        "location_id": F.col("location_id"),
        feed.typed_time_column: typed_time(feed, feed.time_column).alias(feed.typed_time_column),
        "ingested_at": to_instant("ingested_at", "ingested_at").alias("ingested_at"),
    }
    for e, m in zip(typed_measures(feed), feed.measures):
        exprs[m.typed] = e
    return bronze.select(*[exprs[c] for c in feed.typed_columns])


def latest_bronze_text(bronze: DataFrame, feed: Feed, versions: str = "versions") -> DataFrame:
    """The kept version of every reading as bronze text, with its version count.

    The kept row has the newest (or, for the archive, the earliest)
    ``ingested_at`` instant; ties go to the greatest measure texts compared
    in column order, then the greatest ``ingested_at`` text.
    """
    order = version_order(to_instant("ingested_at", "ingested_at"), feed.keep)
    kept = keep_one_version(
        bronze,
        keys=feed.natural_key,
        order=order,
        tie_break=[*feed.variables, "ingested_at"],
        carry=[c for c in feed.bronze_columns if c not in feed.natural_key],
        versions=versions,
        near=near_readings(feed),
        counted=bronze,
    )
    return kept.select(*feed.bronze_columns, versions)


def current_readings(bronze: DataFrame, feed: Feed, counted: DataFrame | None = None) -> DataFrame:
    """Silver table of a feed: one typed row per reading, with its surrogate key.

    Every bronze row is cast, so unreadable text anywhere fails the job; the
    version choice then runs on typed values.  The surrogate key hashes the
    location id and the reading time exactly as stored in bronze, before
    any cast, so two spellings of one hour stay two keys.

    ``bronze`` is counted to see how many tasks it needs.  If that takes long, ``counted``
    is a table to count instead, with at least as many rows.
    """
    key = list(feed.natural_key)
    instant = to_instant("ingested_at", "ingested_at")
    typed = bronze.select(
        *key,
        *typed_measures(feed),
        instant.alias("ingested_at"),
    )
    measures = [m.typed for m in feed.measures]
    kept = keep_one_version(
        typed,
        keys=key,
        order=version_order(F.col("ingested_at"), feed.keep),
        tie_break=measures,
        carry=[*measures, "ingested_at"],
        near=near_readings(feed),
        counted=bronze if counted is None else counted,
    )
    exprs = {
        "location_id": F.col("location_id"),
        feed.typed_time_column: typed_time(feed, feed.time_column).alias(feed.typed_time_column),
        "ingested_at": F.col("ingested_at"),
        **{m: F.col(m) for m in measures},
    }
    return kept.select(
        *[exprs[c] for c in feed.typed_columns],
        surrogate_key("location_id", feed.time_column).alias(feed.sk_column),
    )

