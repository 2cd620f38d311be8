"""Fingerprints that keep edit distance: texts that few edits apart get similar ones.

A text is walked through character by character.  At every step the current
character is written out, and a random bit, drawn from the step number and the
character, decides whether to move on.  All texts share these bits.  Two texts
that differ by an insertion soon fall back into step, so that few edits change
few places of the written-out sequence: edit distance becomes Hamming distance.

The sequence is sampled, not stored.  Each of 128 slots has its own increasing
list of steps and keeps the character written at the last of them that the walk
reaches.  Such a step is evenly distributed over a walk of any length, and two
walks of about equal length share most of them.  A slot holds four bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm import probes
from stratus.llm.components import connected_components
from stratus.sinks.scratch import Scratch

SLOTS = 128
#: Kinds of characters that draw different bits, and steps after which the bits repeat.
KINDS, PERIOD = 64, 4096
#: Characters of each text walked at a time, and texts walked at a time.
BLOCK, TEXTS = 512, 4096
#: Most bytes of several texts held at a time; a longer text is held by itself.
HELD = 1 << 22
#: From so many texts on, one array operation moves all of them by a character.
SIDE_BY_SIDE = 24
#: Bands of slots for finding pairs, and the slots sampled for each.
BANDS, BAND_SLOTS = 40, 8


def _random_walks(seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    move = rng.random((KINDS, PERIOD)) < 0.5
    move[:, -1] = True
    # waits[kind, step]: how long a character of that kind is written from that step on.
    # The last row is for places after a text's end.
    waits, wait = np.zeros((KINDS + 1, PERIOD), np.int64), np.zeros(KINDS, np.int64)
    for step in range(PERIOD - 1, -1, -1):
        wait = np.where(move[:, step], 1, wait + 1)
        waits[:KINDS, step] = wait
    steps, slots = [], []
    for slot in range(SLOTS):
        step = 0
        while step < 1 << 40:
            steps.append(step)
            slots.append(slot)
            step = max(step + 1, int((step + 1) / (1 - rng.random())))
    order = np.argsort(steps, kind="stable")
    bands = np.stack([np.sort(rng.choice(SLOTS, BAND_SLOTS, replace=False)) for _ in range(BANDS)])
    return waits.ravel(), np.array(steps)[order], np.array(slots)[order], bands


WAITS, STEPS, SLOT_OF, BAND_OF = _random_walks()
WAIT_LIST = WAITS.tolist()


@dataclass(frozen=True)
class Walks:
    """How far the walks through some texts have come, and what their slots hold."""

    steps: np.ndarray
    slots: np.ndarray

    @classmethod
    def start(cls, count: int) -> Walks:
        return cls(np.zeros(count, np.int64), np.zeros((count, SLOTS), np.uint8))

    def __getitem__(self, some: slice) -> Walks:
        return Walks(self.steps[some], self.slots[some])

    def on(self, texts: list[str]) -> Walks:
        """The walks after these further texts."""
        steps, slots = self.steps.copy(), self.slots.copy()
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = codes * np.uint32(2654435761)
        kinds = (mixed >> np.uint32(26)).astype(np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(sizes) - sizes
        for start in range(0, int(sizes.max(initial=0)), BLOCK):
            live = np.flatnonzero(sizes > start)
            for some in (live[i : i + TEXTS] for i in range(0, len(live), TEXTS)):
                width = min(BLOCK, int(sizes[some].max()) - start)
                places = start + np.arange(width)[:, None]
                inside = places < sizes[some]
                places = np.minimum(places + begins[some], len(kinds) - 1)
                reached = _advance(steps[some], np.where(inside, kinds[places], KINDS).astype(np.int64) * PERIOD)
                # Which sampled steps each walk passed, and the character written there.
                first, end = np.searchsorted(STEPS, reached[0]), np.searchsorted(STEPS, reached[-1])
                who = np.repeat(np.arange(len(some)), end - first)
                which = np.arange(len(who)) + np.repeat(first - (np.cumsum(end - first) - (end - first)), end - first)
                far = int(reached[-1].max()) + 1
                line = (reached[:-1] + np.arange(len(some)) * far).T.ravel()
                at = np.searchsorted(line, STEPS[which] + who * far, side="right") - 1 - who * width
                # Steps are in order, so a slot keeps its latest one.
                slots[some[who], SLOT_OF[which]] = (mixed[places[at, who]] >> np.uint32(20)) & np.uint32(15)
                steps[some] = reached[-1]
        return Walks(steps, slots)

    def fingerprints(self) -> list[str]:
        """One hexadecimal digit for each slot."""
        return [row.tobytes().hex()[1::2] for row in self.slots]


def _advance(steps: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The walks' steps before each character and after the last; ``rows`` are places in WAITS."""
    reached = np.empty((len(rows) + 1, len(steps)), np.int64)
    reached[0] = steps
    if len(steps) >= SIDE_BY_SIDE:
        for i, row in enumerate(rows):
            steps = steps + WAITS[row + (steps & (PERIOD - 1))]
            reached[i + 1] = steps
        return reached
    for n, step in enumerate(steps.tolist()):
        line = [step := step + WAIT_LIST[row + (step & (PERIOD - 1))] for row in rows[:, n].tolist()]
        reached[1:, n] = line
    return reached


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprints of whole texts; NULL counts as empty."""
    return Walks.start(len(texts)).on([t or "" for t in texts]).fingerprints()


def likeness(a: str, b: str) -> float:
    """The share of slots in which two fingerprints agree."""
    x, y = (np.frombuffer(f.encode(), np.uint8) for f in (a, b))
    return float((x == y).mean())


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
FIRST = "task int, first string, last string"


def _compare(ids: list, texts: list[str], shared: Walks, prints: list[str], following: list[str], after: list[str]) -> list[tuple]:
    """Result rows of documents, given the next documents' texts and fingerprints."""
    tails = [b[: len(a) // 2] for a, b in zip(texts, following)]
    edited = shared.on(tails).fingerprints()
    rows = []
    for doc_id, text, tail, own, other, beside in zip(ids, texts, tails, prints, edited, after):
        digest = hashlib.sha256((text[: len(text) - len(text) // 2] + tail).encode()).hexdigest()
        rows.append((doc_id, len(text), digest, own, other, likeness(own, other), likeness(own, beside)))
    return rows


def _walk(texts: list[str]) -> tuple[Walks, list[str]]:
    """The walks through the half of each text that stays, and the fingerprints of the whole."""
    shared = Walks.start(len(texts)).on([t[: len(t) - len(t) // 2] for t in texts])
    return shared, shared.on([t[len(t) - len(t) // 2 :] for t in texts]).fingerprints()


def held_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, whose second column has texts, in parts of up to ``HELD`` bytes or one row."""
    for batch in batches:
        start, held = 0, 0
        for row, size in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
            size = size or 0
            if row > start and held + size > HELD:
                yield batch[start:row]
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch[start:]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema.names)


_ROW = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string())]
    + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    + [("task", pa.int32()), ("first", pa.string()), ("last", pa.string())]
)


def _walk_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, first, held = TaskContext.get().partitionId(), None, None
    for batch in held_together(batches):
        ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        shared, prints = _walk(texts)
        if held is None:
            first = texts[0]
        else:
            yield _batch([(*row, None, None, None) for row in _compare(*held, texts[:1], prints[:1])], _ROW)
        if len(texts) > 1:
            rows = _compare(ids[:-1], texts[:-1], shared[:-1], prints[:-1], texts[1:], prints[1:])
            yield _batch([(*row, None, None, None) for row in rows], _ROW)
        held = ids[-1:], texts[-1:], shared[-1:], prints[-1:]
    if held is not None:
        yield _batch([(held[0][0], *[None] * 6, task, first, held[1][0])], _ROW)


def _across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in held_together(batches):
        ids, texts, following = (column.to_pylist() for column in batch.columns)
        rows = _compare(ids, texts, *_walk(texts), following, fingerprints(following))
        yield _batch(rows, pa.schema(list(_ROW)[:7]))


def compare_with_edited(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react when half of a text is replaced.

    The edited text is the document's, with its last half (rounded down)
    replaced by as many first characters of the next document in order of ids;
    the first document follows the last.  Texts are dealt out by ranges of ids, so
    that a document's successor is in its task; only the last document of each
    task is joined to the first of the next.  NULL ids come first, rows that share
    an id are ordered by their text's hash, and a NULL text counts as empty.
    ``component_id`` is the smallest id among the documents that links between
    similar fingerprints reach.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    walked = source.repartitionByRange(*order).sortWithinPartitions(*order)
    walked = scratch.keep(walked.mapInArrow(_walk_in_order, f"{RESULT}, {FIRST}"), "walked")
    ends = walked.where("task IS NOT NULL").select("doc_id", "task", "first", "last")
    # One number for each task that had rows.
    tasks = sorted(row.task for row in ends.select("task").collect())
    after = docs.sparkSession.createDataFrame(list(zip(tasks, tasks[1:] + tasks[:1])), "task int, after int")
    firsts = ends.select(F.col("task").alias("after"), F.col("first").alias("following"))
    joined = ends.join(after, "task").join(firsts, "after").select("doc_id", "last", "following")
    inside = walked.where("task IS NULL").drop("task", "first", "last")
    compared = scratch.keep(inside.unionByName(joined.mapInArrow(_across_tasks, RESULT)), "compared")
    scratch.drop("walked")
    return compared.join(similar_groups(compared, scratch), "fingerprint").select(*compared.columns, "component_id")


def _alike(least: float) -> probes.Near:
    def near(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        digits = values.view(np.uint8).reshape(-1, SLOTS)
        return (digits[a] == digits[b]).sum(axis=1) >= least * SLOTS

    return near


def similar_groups(prints: DataFrame, scratch: Scratch, least: float = 0.8) -> DataFrame:
    """``component_id`` for each distinct ``fingerprint`` of stored rows with ``doc_id``.

    Fingerprints that agree in all slots of some sampled band meet there and are
    compared in full.  With 40 bands of 8 slots, a pair that agrees in 0.8 of the
    slots is missed about once in 1,500.  Equal fingerprints are merged first.
    Most bands of a text are its own, so hashes find those that several
    fingerprints share before any fingerprint is moved.
    """
    distinct = scratch.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    bands = [F.xxhash64(*[F.substring("fingerprint", int(i) + 1, 1) for i in band]) for band in BAND_OF]
    met = distinct.select(F.posexplode(F.array(*bands)).alias("probe", "key"), F.xxhash64("fingerprint").alias("hash"))
    met = met.withColumn("number", F.count("*").over(Window.partitionBy("probe", "key"))).where("number > 1")
    values = distinct.select(F.xxhash64("fingerprint").alias("hash"), F.col("fingerprint").alias("value"))
    shared = scratch.keep(met.join(values, "hash").select("probe", "key", "value"), "shared")
    groups = connected_components(probes.links(shared, _alike(least), scratch), scratch)
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return labelled.join(smallest, "component").select("fingerprint", "component_id")


def similar_documents(
    docs: DataFrame, scratch: Scratch, least: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents whose fingerprints agree in a share ``least`` of slots.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that
    links reach, for each row of ``docs``.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in held_together(batches):
            found = pa.array(fingerprints(batch.column(1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = scratch.keep(source.mapInArrow(compute, f"doc_id {kind}, fingerprint string"), "prints")
    return prints.join(similar_groups(prints, scratch, least), "fingerprint").select("doc_id", "fingerprint", "component_id")
