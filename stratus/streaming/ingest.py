"""Landed documents streamed into the three bronze tables.

Every micro-batch is one run of the ingest job for each feed: accepted rows go to
the feed's bronze table and rejected documents, with their defect, to its
quarantine.  The run is named after the stream and the batch, so a micro-batch
that is replayed after a failure replaces its earlier output: a restart neither
loses nor repeats a document.  A document landed twice under two payload ids is
two documents and is appended twice.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.feeds import FEEDS, Feed
from stratus.plans.ingest import COUNTS, ingest_counts, ingest_feed
from stratus.sinks.store import TableStore
from stratus.sources.tables import LANDED_SCHEMA
from stratus.streaming.silver import file_stream

LOG_TABLE = "ingest_log"


def ingest_batch(store: TableStore, batch: DataFrame, run: str, feeds: tuple[Feed, ...] = FEEDS) -> None:
    """Write one micro-batch's bronze rows, quarantine and counts."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = {feed: ingest_feed(batch, feed, store, run=run) for feed in feeds}
        store.append(ingest_counts(batch, store, runs), LOG_TABLE, run)
    finally:
        batch.unpersist()


def run_payload_stream(
    spark: SparkSession,
    source: tuple[str, str | None],
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume all available landed files and return per-feed totals.

    ``source`` is a folder and an optional file-name pattern within it.
    """
    stream = "stream-" + hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    query = (
        file_stream(spark, LANDED_SCHEMA, source[0], source[1], files_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(store, df, f"{stream}-{batch_id}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingest_totals(store)


def ingest_totals(store: TableStore, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Documents read, quarantined and rows appended per feed over all micro-batches."""
    names = store.spark.createDataFrame([(f.name,) for f in feeds], "feed string")
    if not store.exists(LOG_TABLE):
        return names.select("feed", *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    totals = store.read(LOG_TABLE).groupBy("feed").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return names.join(totals, "feed", "left").na.fill(0, list(COUNTS))
