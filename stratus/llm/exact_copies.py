"""Equal texts, with very common ones handled apart from the rest.

One text may make up a large part of a corpus, and all its rows would meet in one
task of a grouping.  A Misra-Gries count over the texts' digests therefore finds
every digest above a set share of the rows.  There are few of these, so their
exact counts and first rows go to all tasks, which label or remove such copies
where they are.  All other texts have small groups and are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sinks.scratch import Scratch

#: A text with more than this share of all rows is common.  Their number is at most one divided by it.
COMMON_SHARE = 0.001
DIGEST = "text_sha256"


def text_digest(text: Column) -> Column:
    """Hexadecimal SHA-256 of a text whose runs of white space count as one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[ \t-\r]+", " "), 256)


def _groups(rows: DataFrame, order: Column) -> DataFrame:
    """Each digest's number of rows and its first row's ``order``."""
    return rows.groupBy(DIGEST).agg(F.min(order).alias("first"), F.count("*").alias("group_size"))


def common_texts(rows: DataFrame, order: Column, share: float = COMMON_SHARE) -> DataFrame:
    """Count and first row of each common digest, at most ``1 / share`` rows.

    The Misra-Gries pass misses no digest above ``share`` but may name rarer ones,
    so the named digests are counted exactly; those without a copy are left out.
    """
    named = rows.freqItems([DIGEST], share).select(F.explode(f"{DIGEST}_freqItems").alias(DIGEST))
    return _groups(rows.join(F.broadcast(named), DIGEST, "left_semi"), order).where("group_size > 1")


def copy_groups(
    docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", share: float = COMMON_SHARE
) -> DataFrame:
    """For each row of ``docs``, which row of its equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  NULL ids come after all others.
    Of repeated rows with the smallest id, one is kept.  An empty table gives an
    empty result, and other columns are ignored.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias(DIGEST))
    rows = scratch.keep(found.withColumn("at", F.monotonically_increasing_id()), "digests")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at")
    common = F.broadcast(scratch.keep(common_texts(rows, order, share), "common"))
    # One shuffle serves the grouping and the join that follows it.
    rest = rows.join(common, DIGEST, "left_anti").repartition(DIGEST)
    labelled = rows.join(common, DIGEST).unionByName(rest.join(_groups(rest, order), DIGEST))
    return labelled.select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("at") == F.col("first.at")).alias("kept"),
        DIGEST,
    )


def drop_copies(
    docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", share: float = COMMON_SHARE
) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest id; columns are unchanged.

    Copies of common texts are removed by the tasks that read them, before
    anything is shuffled.  NULL ids come last.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), text_digest(F.col(text)).alias(DIGEST))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id")
    common = scratch.keep(common_texts(rows.select("id", DIGEST), order, share), "common")
    first = rows.join(F.broadcast(common), DIGEST, "left").where(F.col("first").isNull() | (order == F.col("first")))
    return first.groupBy(DIGEST).agg(F.min_by("row", order).alias("row")).select("row.*")
