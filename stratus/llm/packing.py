"""Documents packed into as few fixed-length training sequences as the search finds.

Only the number of pieces of each length matters for how they fit together, and
there are at most as many lengths as a sequence has tokens.  So the driver plans
on that histogram, whatever the number of documents, and tasks look up each
piece's place in the plan.

The plan comes from bin completion.  The longest piece left opens a sequence,
and fillings of the rest are tried from the least waste up; a filling is left
out when two of its pieces could be replaced by one of their common length.  A
branch ends when its sequences and a lower bound for what remains reach the best
packing so far, which starts as a best-fit packing.  A filling is used as often
as the pieces allow, so the plan stays short.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stratus.llm.encoding import encoder
from stratus.sinks.scratch import Scratch

LENGTH = 1024
#: Fillings tried before the search settles for the best packing found.
EFFORT = 3_000


@dataclass(frozen=True)
class Run:
    """``times`` sequences, each filled with the same lengths."""

    lengths: tuple[int, ...]
    times: int


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs: pieces over half a sequence never share one."""
    size = len(counts) - 1
    lengths = np.arange(size + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    half, best = size // 2, 0
    for small in range(half + 1):
        large = number[size] - number[half]
        beside = number[size - small] - number[half]
        room = beside * size - (tokens[size - small] - tokens[half])
        rest = tokens[half] - (tokens[small - 1] if small else 0)
        best = max(best, int(large + max(0, -(-(rest - room) // size))))
    return best


def best_fit(counts: np.ndarray) -> list[Run]:
    """Put the longest piece that fits into the open sequence until none does."""
    left, runs = counts.copy(), []
    size = len(counts) - 1
    while left.any():
        filling, room = [], size
        used: Counter[int] = Counter()
        while (fits := np.flatnonzero(left[: room + 1])).size:
            open_lengths = [int(n) for n in fits[::-1] if left[n] > used[int(n)]]
            if not open_lengths:
                break
            filling.append(open_lengths[0])
            used[open_lengths[0]] += 1
            room -= open_lengths[0]
        times = min(int(left[n]) // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
        runs.append(Run(tuple(filling), times))
    return runs


def fillings(left: np.ndarray, longest: int, room: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of ``room`` beside ``longest``, the least waste first."""
    lengths = [int(n) for n in np.flatnonzero(left[: room + 1])[::-1]]
    free = left.copy()
    free[longest] -= 1
    # reach[i]: sums that the lengths from i on can make, as bits of an integer
    reach = [1] * (len(lengths) + 1)
    full = (1 << (room + 1)) - 1
    for i in range(len(lengths) - 1, -1, -1):
        sums, step = reach[i + 1], lengths[i]
        copies = min(int(free[step]), room // step)
        while copies > 0:
            take = (copies + 1) // 2
            sums |= (sums << (take * step)) & full
            copies -= take
        reach[i] = sums

    def make(total: int, i: int, chosen: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield chosen
            return
        while i < len(lengths) and reach[i] >> total & 1:
            n = lengths[i]
            if n <= total and free[n] > chosen.count(n):
                merged = any(free[n + other] > chosen.count(n + other) for other in chosen if n + other <= room)
                if not merged:
                    yield from make(total - n, i, (*chosen, n))
            i += 1

    for total in range(room, -1, -1):
        if reach[0] >> total & 1:
            yield from make(total, 0, ())


def plan(counts: np.ndarray, effort: int = EFFORT) -> list[Run]:
    """Pack ``counts[n]`` pieces of each length n; the last length fills a sequence alone."""
    counts = np.asarray(counts, np.int64).copy()
    size = len(counts) - 1
    alone = [Run((size,), int(counts[size]))] if counts[size] else []
    counts[size] = counts[0] = 0
    if not counts.any():
        return alone
    best, needed = best_fit(counts), lower_bound(counts)
    fewest = sum(run.times for run in best)
    path: list[Run] = []
    left = counts

    def open_longest(state: np.ndarray) -> tuple[int, Iterator[tuple[int, ...]]]:
        longest = int(np.flatnonzero(state)[-1])
        return longest, fillings(state, longest, size - longest)

    stack = [(left, 0, *open_longest(left))]
    while stack and fewest > needed and effort > 0:
        left, spent, longest, options = stack[-1]
        effort -= 1
        filling = next(options, None)
        if filling is None:
            stack.pop()
            path = path[: len(stack) - 1] if stack else []
            continue
        path = path[: len(stack) - 1]
        used = Counter((longest, *filling))
        times = min(int(left[n]) // k for n, k in used.items())
        after = left.copy()
        for n, k in used.items():
            after[n] -= k * times
        path.append(Run((longest, *filling), times))
        if not after.any():
            if spent + times < fewest:
                best, fewest = list(path), spent + times
            continue
        if spent + times + lower_bound(after) < fewest:
            stack.append((after, spent + times, *open_longest(after)))
    return alone + best


class Places:
    """Where the n-th piece of each length goes: its sequence and its offset there."""

    def __init__(self, runs: list[Run]):
        slots: dict[int, list[tuple[int, int, int, int]]] = {}
        sequence, taken = 0, Counter()
        for run in runs:
            offset = 0
            for length in run.lengths:
                slots.setdefault(length, []).append((taken[length], sequence, offset, run.times))
                taken[length] += run.times
                offset += length
            sequence += run.times
        self.slots = {n: np.array(rows, np.int64).T for n, rows in slots.items()}

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            mine = np.flatnonzero(lengths == length)
            first, sequence, offset, _ = self.slots[int(length)]
            at = np.searchsorted(first, numbers[mine], side="right") - 1
            sequences[mine] = sequence[at] + numbers[mine] - first[at]
            offsets[mine] = offset[at]
        return sequences, offsets


def cut_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those over ``length`` tokens.

    The first piece takes what the whole pieces leave over.  Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``, with ``with_ids`` also
    ``ids`` (binary, four little-endian bytes each), and the piece's place among
    its task's pieces of that length (``task``, ``nth``).
    """
    kind = docs.schema[doc_id].dataType
    numbers = [("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids_crc32", LongType())]
    numbers += [("task", IntegerType()), ("nth", LongType())]
    schema = StructType([StructField("doc_id", kind), *(StructField(n, t) for n, t in numbers)])
    if with_ids:
        schema = schema.add("ids", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        task, seen = TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            rows, owners = [], []
            for at, value in enumerate(batch.column(1)):
                ids = encode(value.as_py()) + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    size = (total - start) % length or length
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append((piece, start, size, zlib.crc32(part), task, seen[size], *([part] * with_ids)))
                    owners.append(at)
                    seen[size] += 1
                    start, piece = start + size, piece + 1
            if rows:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                arrays = [pa.array(column, t) for column, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *arrays], schema.names)

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(cut, schema)


def pack(pieces: DataFrame, length: int = LENGTH, effort: int = EFFORT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces from ``cut_documents``.

    The driver sees one count for each length.  Pieces of a length are numbered
    over all tasks by adding up the tasks' counts, not by sorting the pieces.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(length + 1, np.int64)
    for size, number in pieces.groupBy("length").count().collect():
        counts[size] = number
    places = Places(plan(counts, effort))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    schema = StructType([*(pieces.schema[c] for c in kept), StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("length").to_numpy()
            found = places.find(sizes, batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, found)], schema.names)

    numbered = pieces.join(per_task, ["length", "task"]).select(*kept, (F.col("nth") + F.col("before")).alias("number"))
    return numbered.mapInArrow(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, scratch: Scratch, length: int = LENGTH, **columns: str
) -> DataFrame:
    """Every piece of every document and its place in a sequence of at most ``length`` tokens.

    A NULL or empty text is one piece, its end id.  Repeated rows are packed
    each; an empty table gives an empty result; other columns are ignored.
    """
    return pack(scratch.keep(cut_documents(docs, tokenizer, end_id, length, **columns), "pieces"), length)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of each sequence, from packed pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
