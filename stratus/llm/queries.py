"""Runnable jobs over the corpus tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import byte_bpe, edit_fingerprints, exact_copies, fill_in_middle, main_text, packing, quality, simhash
from stratus.llm import token_counts, token_files, toxicity, url_rules
from stratus.sinks.scratch import Scratch, shared_root
from stratus.sources.tables import read_input

#: Most tokens a document may have in one training sequence of the larger models.
TOKEN_LIMIT = 2048
#: End-of-document ids of the packed sequences and of the token files.
PACKED_END, FILED_END = 2, 1

URL_RULES = (
    url_rules.Rule("net/", "block"),
    url_rules.Rule("example.net/en/", "allow"),
    url_rules.Rule("example.com/de/", "block"),
    url_rules.Rule("org/fr/", "allow"),
)


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_input(spark, tables_dir, "documents"), Scratch(spark, "simhash"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_input(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract(read_input(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule decides each page's URL, and how."""
    return url_rules.judge_urls(read_input(spark, tables_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit; later runs reuse the counts."""
    cache = token_counts.CountCache(spark, f"{shared_root(spark)}/token-counts/cache")
    counts = token_counts.token_counts(read_input(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def edited_document_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's edit fingerprint, its group, and the fingerprint with the text's last half replaced."""
    return edit_fingerprints.compare_with_edited(read_input(spark, tables_dir, "documents"), Scratch(spark, "edited"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of each document, its host's record included."""
    return quality.judge(read_input(spark, tables_dir, "documents"), Scratch(spark, "quality"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    docs = read_input(spark, tables_dir, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), PACKED_END, Scratch(spark, "packing"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score; every fifth id, by checksum, is held out of the training."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_input(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.with_score(docs, toxicity.train(docs, labels), "text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and describe each as read back from them."""
    folder = Scratch(spark, "token-files").path("documents")
    docs = read_input(spark, tables_dir, "documents")
    token_files.write_token_files(docs, folder, vocabulary("word_bpe_49k.json"), FILED_END)
    length = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_token_files(spark, folder).select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal text stays, for each document."""
    return exact_copies.copy_groups(read_input(spark, tables_dir, "documents"), Scratch(spark, "copies"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rearranged for filling in its middle, as digests of the result and of the text rebuilt from it."""
    return fill_in_middle.with_digests(fill_in_middle.fill_in_middle(read_input(spark, tables_dir, "documents")))
