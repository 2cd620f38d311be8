"""Token counts of whole texts, encoding each distinct text once per tokenizer version.

A cache table holds one row for each distinct text and tokenizer version that
was ever counted, both as digests.  A run joins its documents to the cache,
encodes only distinct texts that the cache lacks, and appends their counts.
"""

from __future__ import annotations

import hashlib
import inspect
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import encoding
from stratus.llm.encoding import encoder

SCHEMA = "content binary, n_tokens long, tokenizer string"


class CountCache:
    """Stored counts under one folder, a partition for each tokenizer version.

    Each append has a folder of its own, so that several runs can share a cache.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, version: str) -> DataFrame:
        """One count for each known text; two runs may have stored the same text."""
        try:
            stored = self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], SCHEMA)
        return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame, version: str) -> None:
        folder = f"{self.path}/run={uuid.uuid4().hex}"
        counts.withColumn("tokenizer", F.lit(version)).write.partitionBy("tokenizer").parquet(folder)


def tokenizer_version(path: str) -> tuple[str, bool]:
    """A digest of all that decides the counts, and whether any white space is read as one space.

    Besides the tokenizer file these are the libraries' versions and the code
    that calls them, so that counts of a mended encoder never mix with older ones.
    """
    with open(path, "rb") as file:
        content = file.read()
    normalizer = json.loads(content).get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    one_space = any(s.get("pattern") == {"Regex": "\\s+"} and s.get("content") == " " for s in steps)
    parts = content, tokenizers.__version__.encode(), tiktoken.__version__.encode(), inspect.getsource(encoding).encode()
    return hashlib.sha256(b"".join(hashlib.sha256(part).digest() for part in parts)).hexdigest(), one_space


def content_digest(text: Column, one_space: bool) -> Column:
    """SHA-256 of a text; spacing that cannot change the count is evened out first."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[ \t-\r]+", " ") if one_space else text, 256))


def token_counts(
    docs: DataFrame, tokenizer: str, cache: CountCache, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    Counts are those of the tokenizers library for the whole text without added
    special tokens.  A NULL text counts as empty; repeated rows and copies are
    each returned and encoded once; other columns are ignored.  Copies are
    merged before the shuffle, so that texts move once and only if the cache
    lacks them.
    """
    version, one_space = tokenizer_version(tokenizer)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("content", content_digest(F.col("text"), one_space))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(encoder(tokenizer).encode(t.as_py())) // 4 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    missing = (
        texts.select("content", "text")
        .join(cache.read(version), "content", "left_anti")
        .groupBy("content")
        .agg(F.first("text").alias("text"))
    )
    cache.append(missing.mapInArrow(count, "content binary, n_tokens long"), version)
    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sized.join(cache.read(version), "content").select("doc_id", "n_bytes", "n_tokens")
