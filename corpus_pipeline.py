"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as a Parquet table in the shared
folder, so that a failure costs the current stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import packing, quality, simhash, toxicity
from stratus.llm.queries import PACKED_END, vocabulary
from stratus.sinks.scratch import Scratch
from stratus.sources.tables import read_input


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules on their own or with their host."""
    return quality.keep_good(docs, Scratch(spark, "quality"))


def civil_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, by a model fitted to the labelled ones among them."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_input(spark, tables_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, Scratch(spark, "distinct"))


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), PACKED_END, Scratch(spark, "packed"))


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    kept, scratch = read_input(spark, tables_dir, "documents"), Scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = scratch.keep(stage(spark, kept, tables_dir), f"stage-{number}")
    return kept
