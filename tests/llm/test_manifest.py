"""The dataset manifest against hash trees built level by level in plain Python, on made-up rows."""

import hashlib
from collections import defaultdict

import pytest

from stratus.llm import merkle
from stratus.sinks.scratch import Scratch

SCHEMA = "doc_id long, source string, n_chars long, text string"
COLUMNS = ["doc_id", "source", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of ``nodes`` and each one's proof, as (place, siblings) from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run, place = nodes[i - i % 16 : i - i % 16 + 16], i % 16
            proof.append((place, run[:place] + run[place + 1 :]))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in names}
    trees = {g: tree([leaf(r) for r in members[g]]) for g in names}
    root, tops = tree([trees[g][0] for g in names])
    found = []
    for g, top in zip(names, tops):
        subroot, proofs = trees[g]
        found += [(r[0], leaf(r), subroot, proof + top) for r, proof in zip(members[g], proofs)]
    return root, found


def written(spark, rows, label):
    docs = spark.createDataFrame(rows, SCHEMA)
    folder = Scratch(spark, label).path("manifest")
    return docs, merkle.write_manifest(docs, folder, Scratch(spark, label), COLUMNS)


def proofs_of(rows):
    return [(r.doc_id, r.leaf, r.subroot, [(s.place, s.siblings) for s in r.proof]) for r in rows]


@pytest.mark.parametrize("sizes", [[1], [1, 2, 16, 17, 255, 256, 257], [5000] + [1] * 20])
def test_roots_and_proofs_equal_plain_trees(spark, sizes):
    rows = [(n * 10_000 + i, f"ä{n}", i % 7, f"Text {i}") for n, size in enumerate(sizes) for i in range(size)]
    docs, manifest = written(spark, rows[::-1], "sizes")
    root, want = expected(rows)
    checked = manifest.check(docs, COLUMNS).collect()
    assert manifest.root == root
    assert sorted(proofs_of(checked)) == sorted(want)
    assert all(r.verified and r.folded_root == root for r in checked)


def test_odd_rows_have_leaves_of_their_own(spark):
    rows = [(None, None, None, None), (1, None, 0, ""), (2, "", 3, "-"), (2, "", 3, "-"), (2, "", 3, "other"), (3, "Z", 1, "é" * 9)]
    docs, manifest = written(spark, rows, "odd")
    root, want = expected(rows)
    checked = manifest.check(docs, COLUMNS).collect()
    assert manifest.root == root and all(r.verified for r in checked)
    assert sorted(proofs_of(checked), key=str) == sorted(want, key=str)


def test_a_changed_or_missing_record_is_not_verified(spark):
    rows = [(i, f"s{i % 3}", i, f"Text {i}") for i in range(100)]
    _, manifest = written(spark, rows, "changed")
    now = [(i, s, n, text.lower() if i == 5 else text) for i, s, n, text in rows if i != 7] + [(500, "s1", 1, "new")]
    checked = {r.doc_id: r for r in manifest.check(spark.createDataFrame(now, SCHEMA), COLUMNS).collect()}
    assert set(checked) == set(range(100))
    assert {i for i, r in checked.items() if not r.verified} == {5, 7}
    place_of = dict((i, proof) for i, _, _, proof in expected(rows)[1])
    node = leaf((5, "s2", 5, "text 5"))
    for place, siblings in place_of[5]:
        node = sha(*siblings[:place], node, *siblings[place:])
    assert checked[5].folded_root == node and checked[7].folded_root is None


def test_an_empty_table_has_no_root(spark):
    docs, manifest = written(spark, [], "empty")
    assert manifest.root is None and manifest.check(docs, COLUMNS).count() == 0
