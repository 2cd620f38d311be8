"""Equal texts against a plain grouping, on made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.llm import exact_copies
from stratus.sinks.scratch import Scratch


def made_up_texts(seed=3):
    """Rows with one text that a third of them share, small groups, and odd texts."""
    rng = random.Random(seed)
    ids = iter(rng.sample(range(10_000), 700))
    rows = [(next(ids), rng.choice(["very common\ntext", "very  common text"]), "x") for _ in range(200)]
    rows += [(next(ids), f"text\t{rng.randrange(150)}", "y") for _ in range(300)]
    odd = [None, "", " ", "\n\t", "Text 1", "text 1 ", "text 1", "text 1", "a" * 50_000 + " b", "a" * 50_000 + "\rb"]
    rows += [(next(ids), text, None) for text in odd]
    rows += [rows[0], rows[0], (None, "text 3", "z"), (None, "only without id", "z"), (None, "only without id", "z")]
    rng.shuffle(rows)
    return rows


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return groups


@pytest.mark.parametrize("share", [0.001, 0.2, 1.0])
def test_groups_equal_a_plain_grouping(spark, share):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string").repartition(7)
    found = exact_copies.copy_groups(docs, Scratch(spark, "copies"), share=share).collect()
    want = []
    for text, ids in grouped(rows).items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    key = lambda r: (r[0] is not None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(want, key=key)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(grouped(rows))
    assert all(r.doc_id == r.keep_id for r in kept)


def test_dropping_copies_keeps_the_first_row_whole(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    kept = exact_copies.drop_copies(docs, Scratch(spark, "drop"))
    assert kept.columns == docs.columns
    want = {min((i for i in ids if i is not None), default=None) for ids in grouped(rows).values()}
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == len(grouped(rows)) and {r[0] for r in found} == want
    assert set(found) <= set(rows)


def test_common_texts_are_found_and_counted(spark):
    docs = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, "a").otherwise(F.col("id").cast("string")).alias("text"))
    rows = docs.repartition(9).select("id", exact_copies.text_digest(F.col("text")).alias("text_sha256"))
    found = exact_copies.common_texts(rows, F.struct("id"), 0.1).collect()
    assert [(r.text_sha256, r.first.id, r.group_size) for r in found] == [(hashlib.sha256(b"a").hexdigest(), 0, 1667)]


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.copy_groups(docs, Scratch(spark, "none")).count() == 0
    assert exact_copies.drop_copies(docs, Scratch(spark, "none")).count() == 0
