"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from stratus.llm.components import connected_components
from stratus.llm.hamming import near_links
from stratus.sinks.scratch import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingles hashed at a time, which bounds a very long text's memory.
BLOCK = 1 << 16
#: BYTE_BITS[v, b] is bit b of the byte value v.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    Words are runs of other characters than space and the ASCII control
    spaces; A-Z count as a-z.  A text with fewer than ``width`` words is one
    shingle, a text without words (or NULL) has fingerprint zero.  A bit is set
    when it is set in over half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    total, counts = 0, np.zeros(8 * 256, np.int64)
    while (block := np.fromiter(islice(hashes, BLOCK), np.uint64)).size:
        total += block.size
        cells = block.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(cells.ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str, carry: list[str], width: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``carry`` of ``docs`` and each text's ``fingerprint`` (long)."""
    schema = StructType([*(docs.schema[c] for c in carry), StructField("fingerprint", LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary())
            prints = pa.array((fingerprint(t, width) for t in texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], prints], schema.names)

    return docs.select(F.col(text).cast("string").alias("0"), *carry).mapInArrow(compute, schema)


def near_duplicate_groups(
    prints: DataFrame, scratch: Scratch, doc_id: str = "doc_id", max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per ``fingerprint`` with the smallest document id of its group.

    Fingerprints at most ``max_bits`` apart are linked, and a group is all that
    links reach.  Equal fingerprints are merged before anything is compared, so
    a group of copies of any size counts as one.  Returns ``fingerprint``,
    ``component`` (the group's smallest fingerprint) and ``component_id``.
    """
    distinct = scratch.keep(
        prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "fingerprints"
    )
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits, scratch), scratch)
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return labelled.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest document id that
    links reach.  Texts without words, NULL among them, have fingerprint zero
    and are linked like any other.  Repeated rows give repeated results, other
    columns are ignored, and an empty table gives an empty result.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = scratch.keep(with_fingerprint(source, "text", ["doc_id"]), "prints")
    groups = near_duplicate_groups(prints, scratch)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns unchanged.

    The row with the group's smallest document id stays; among rows that share
    that id, one.  If no document of a group has an id, one row of it stays.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = with_fingerprint(whole, "text", ["row", "doc_id"]).withColumn("at", F.monotonically_increasing_id())
    prints = scratch.keep(prints, "prints")
    groups = near_duplicate_groups(prints.select("fingerprint", "doc_id"), scratch)
    small = prints.select("fingerprint", "doc_id", "at")
    # Copies share a fingerprint: their first row is found before the groups are looked at.
    first = small.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at")).alias("first")
    )
    kept = (
        first.join(groups, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.at").alias("at"))
    )
    return prints.join(kept, "at", "left_semi").select("row.*")
