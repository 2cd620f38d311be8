"""Near-duplicate groups against a plain comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stratus.llm import hamming, probes
from stratus.llm.components import connected_components
from stratus.llm.simhash import fingerprint, keep_one_of_each_group, near_duplicates
from stratus.sinks.scratch import Scratch


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        low = low.replace(space, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one TWO", "ÄB äb x", "a\x0bb\x0cc\rd", "one two", "x " * 5000]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(5, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append("  ".join(near).upper() if rng.random() < 0.3 else " ".join(near))
    return texts + texts[:12]


def test_fingerprint_matches_its_definition():
    for text in made_up_texts():
        got = fingerprint(None if text is None else text.encode())
        assert got % (1 << 64) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs, Scratch(spark, "t")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints)))}
    kept = keep_one_of_each_group(docs, Scratch(spark, "t"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(prints)))


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert near_duplicates(empty, Scratch(spark, "t")).count() == 0
    assert keep_one_of_each_group(empty, Scratch(spark, "t")).count() == 0
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "e f g h i"), (None, "e f g h i"), (None, "j k l m"), (2, None)]
    docs = spark.createDataFrame(rows, schema)
    assert near_duplicates(docs, Scratch(spark, "t")).count() == 6
    kept = sorted(map(tuple, keep_one_of_each_group(docs, Scratch(spark, "t")).collect()), key=str)
    assert kept == sorted({(1, "a b c d"), (None, "e f g h i"), (None, "j k l m"), (2, None)}, key=str)


@pytest.mark.parametrize("count", [10, 10**5, 10**11])
def test_thresholds_cover_every_pair(count):
    rng = np.random.default_rng(1)
    signs = np.where(rng.random((500, 64)) < rng.uniform(0.3, 0.7, 64), 1.0, -1.0)
    signs = np.hstack([signs, np.ones((500, 1))])
    parts = hamming.allocate(signs.T @ signs * count / 500, 3)
    assert sorted(b for p in parts for b in p.bits) == list(range(64))
    assert sum(p.threshold for p in parts) == 3 - len(parts) + 1
    masks = [m for p in parts for m in p.masks()]
    for _ in range(300):
        change = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(change & mask == 0 for mask in masks)


def test_full_probes_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(probes, "BLOCK", 8)
    rng = random.Random(2)
    prints = sorted({rng.getrandbits(8) << 20 | rng.getrandbits(6) for _ in range(150)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    scratch = Scratch(spark, "t")
    got = {r.node: r.component for r in connected_components(hamming.near_links(frame, 3, scratch), scratch).collect()}
    want = plain_groups(prints)
    assert {p: got.get(p, p) for p in prints} == {p: prints[g] for p, g in zip(prints, want)}


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = [(a, b) for a, b in zip(order, order[1:])] + [(1000, 1001), (7, 7), (None, 3)]
    frame = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame, Scratch(spark, "t")).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 1000: 1000, 1001: 1000}
