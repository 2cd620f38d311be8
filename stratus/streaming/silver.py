"""Silver and gold kept current from bronze read as streams.

Bronze is append-only, and versions of a reading arrive in any order, late
and repeated.  A streaming ``dropDuplicates`` would keep the first arrival
and a watermark would drop late rows, so neither gives "newest wins".
Instead the state lives in the stored silver table: every micro-batch is
ranked together with the stored rows of the days it touches and the winners
replace those day partitions.  A replayed micro-batch therefore changes
nothing, and the streaming checkpoint makes a stopped query resume where it
left off.  After the silver upsert, the fact rows of the touched
(location, day) pairs are recomputed from stored silver.

Each stored table has one writer: the feeds' streams are run one after the
other (each with an ``availableNow`` trigger), never two at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratus.feeds import FEEDS, Feed
from stratus.plans import gold
from stratus.plans.refresh import refresh_fact_days, touched_pairs, upsert_silver_batch
from stratus.sinks.store import TableStore
from stratus.sources.tables import BRONZE_SCHEMAS


def file_stream(
    spark: SparkSession, schema, folder: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder``.

    With ``glob``, only files whose names match it, and the files in folders whose names do.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, a plain name stands for a file as well as for a folder of files.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)


def bronze_stream(
    spark: SparkSession, folder: str, feed: Feed, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A feed's bronze files read as a stream."""
    return file_stream(spark, BRONZE_SCHEMAS[feed.bronze], folder, glob, files_per_batch)


def run_silver_stream(
    spark: SparkSession,
    source: tuple[str, str | None],
    feed: Feed,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Consume all available bronze files of a feed into its silver table and stop.

    ``source`` is a folder and an optional file-name pattern within it.

    ``on_batch(rows, batch_id)`` runs after each silver upsert (used by the
    refresh to recompute the touched fact days).
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Ranking, and the refresh after it, read the batch once each.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upsert_silver_batch(store, feed, batch)
            if on_batch is not None:
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        bronze_stream(spark, source[0], feed, source[1], files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_stream_refresh(
    spark: SparkSession,
    sources: dict[str, tuple[str, str | None]],
    locations: DataFrame,
    store: TableStore,
    checkpoint_root: str,
    as_of: dt.date | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream every feed's bronze into silver and keep the touched fact days current.

    ``sources`` maps bronze table names to (folder, file-name pattern) pairs
    read as streams.  Returns the stored fact.
    """
    for feed in FEEDS:
        if feed.bronze not in sources:
            continue

        def refresh(batch: DataFrame, batch_id: int, feed: Feed = feed) -> None:
            refresh_fact_days(store, touched_pairs(batch, feed), locations, as_of)

        run_silver_stream(
            spark, sources[feed.bronze], feed, store, f"{checkpoint_root}/{feed.name}", files_per_batch, refresh
        )
    return store.read("fct_daily_weather").select(*gold.FACT_COLUMNS)
