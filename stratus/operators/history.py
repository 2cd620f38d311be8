"""Versions of readings as intervals: which one was current when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.feeds import Feed
from stratus.functions.casts import to_instant
from stratus.plans.silver import typed_measures, typed_time


def version_history(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Each series of successive versions with equal measures, with the time during which it was current.

    ``valid_from`` is when the series was first fetched, ``valid_to`` (excluded) when the
    next one was, NULL for the last.  Of different rows fetched at one instant the
    greatest counts, compared measure by measure with NULL lowest.  Arrival order and
    repeated rows change nothing.  All steps share one shuffle by reading.
    """
    key, measures = list(feed.natural_key), [m.typed for m in feed.measures]
    typed = bronze.select(*key, *typed_measures(feed), to_instant("ingested_at", "ingested_at").alias("at"))
    in_order = Window.partitionBy(*key).orderBy("at")
    versions = typed.repartition(*key).groupBy(*key, "at").agg(F.max(F.struct(*measures)).alias("measures"))
    changed = F.coalesce(~F.lag("measures").over(in_order).eqNullSafe(F.col("measures")), F.lit(True))
    series = versions.withColumn("series", F.sum(changed.cast("int")).over(in_order))
    spans = series.groupBy(*key, "series").agg(
        F.min("at").alias("valid_from"), F.count("*").alias("versions"), F.first("measures").alias("measures")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("series"))
    return spans.select(
        "location_id",
        typed_time(feed, feed.time_column).alias(feed.typed_time_column),
        "valid_from",
        following.alias("valid_to"),
        "versions",
        "measures.*",
    )


def known_at(history: DataFrame, instant: Column | str) -> DataFrame:
    """The rows of ``version_history`` that were current at ``instant``."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
