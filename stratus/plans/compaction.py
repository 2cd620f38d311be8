"""Compaction of bronze, which otherwise only grows.

A refresh uses one version of each reading.  Older ones are kept for a while, for
reports on how forecasts changed, and then only take up space and time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.feeds import FEEDS, Feed
from stratus.functions.casts import to_instant
from stratus.operators.dedup import NEAR, bring_together, version_order
from stratus.operators.joins import TASK_ROWS
from stratus.plans.silver import near_readings
from stratus.plans.steps import side_by_side
from stratus.sinks.scratch import Scratch
from stratus.sinks.store import TableStore

REPORT = "table_name string, rows_before long, repeats_dropped long, superseded_dropped long, rows_after long"


def with_use(bronze: DataFrame, feed: Feed, keep_from: str) -> DataFrame:
    """The distinct rows with ``copies``, how often each occurs, and ``stays``.

    A row stays if it was ingested at or after ``keep_from``, or if it has the instant
    of the version that silver keeps; all rows tied there stay.  One shuffle
    serves both the removal of repeats and the comparison of versions.
    """
    instant = to_instant("ingested_at", "ingested_at")
    rank = version_order(instant, feed.keep)
    of_reading = Window.partitionBy(NEAR, *feed.natural_key)
    recent = instant >= F.lit(keep_from).cast("timestamp")
    together = bring_together(bronze, near_readings(feed), counted=bronze)
    distinct = together.groupBy(NEAR, *bronze.columns).agg(F.count("*").alias("copies"))
    return distinct.withColumn("stays", recent | (rank == F.max(rank).over(of_reading))).drop(NEAR)


def compact_bronze(store: TableStore, keep_from: str, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Rewrite the stored bronze tables without repeated rows and without superseded versions.

    Silver comes out the same from the compacted tables, and a second run drops
    nothing.  Each table switches to its compacted rows in one step.  Returns a row
    of counts for each table.
    """

    def compact(feed: Feed) -> tuple:
        scratch = Scratch(store.spark, "compaction")
        rows = scratch.keep(with_use(store.read(feed.bronze), feed, keep_from), "rows")
        before, distinct, after = rows.agg(F.sum("copies"), F.count("*"), F.count_if("stays")).first()
        before = before or 0
        if after < before:
            # These rows lie in even parts, and next to those of the same day, which takes less space.
            files = -(-distinct // TASK_ROWS)
            store.rewrite(rows.where("stays").drop("copies", "stays"), feed.bronze, files)
        scratch.drop("rows")
        return feed.bronze, before, before - distinct, distinct - after, after

    report = side_by_side({feed: partial(compact, feed) for feed in feeds})
    return store.spark.createDataFrame(list(report.values()), REPORT)
