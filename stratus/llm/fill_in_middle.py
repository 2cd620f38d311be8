"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in three at two places drawn from its document's id, and a mark goes
before each part.  The suffix comes before the middle, so that a model that reads the
result has seen both sides when it reaches the middle.  Texts are kept as compressed
frames: a cut decompresses the frame it falls into, and all others are moved as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from stratus.llm.framed_text import FramedText

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
MARK_FRAMES = {mark: zstandard.compress(mark) for mark in MARKS}
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Results are passed on once they hold this many bytes.
BATCH = 1 << 24

SHAPE = [
    StructField("n", LongType()),
    StructField("form", StringType()),
    StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()),
]


@dataclass(frozen=True)
class Plan:
    """How often texts stay plain, and how often the suffix goes first in the others."""

    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20


def draws(doc_id: object, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the id and the seed only; NULL counts as an empty id."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    found = hashlib.sha256(key.encode()).digest()
    return [int.from_bytes(found[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: bytes, doc_id: object, plan: Plan = Plan()) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """The text's units, its form, the characters of prefix and middle, and the result's frames.

    Empty texts and texts that hold a mark stay plain, as do those that chance leaves so.
    """
    framed = FramedText.of(text)
    n = framed.units[-1]
    one, two, plain, order = draws(doc_id, plan.seed)
    if not text or any(mark in text for mark in MARKS) or plain % 100 >= 100 - plan.plain_percent:
        return n, PLAIN, None, None, framed.frames
    *start, before = framed.seek(min(one % (n + 1), two % (n + 1)))
    *end, through = framed.seek(max(one % (n + 1), two % (n + 1)))
    prefix = [MARK_FRAMES[PREFIX], *framed.between((0, 0), start)]
    suffix = [MARK_FRAMES[SUFFIX], *framed.between(end, (len(framed.frames), 0))]
    middle = [MARK_FRAMES[MIDDLE], *framed.between(start, end)]
    if order % 100 < plan.suffix_first_percent:
        return n, SUFFIX_FIRST, before, through - before, suffix + prefix + middle
    return n, PREFIX_FIRST, before, through - before, prefix + suffix + middle


def unpacked(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text of frames, one at a time."""
    return map(zstandard.decompress, frames)


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of a rearranged one, one frame at a time.

    Marks stand in frames of their own, and no text with a mark in it is rearranged.
    """
    if form == PLAIN:
        return unpacked(frames)
    parts: dict[bytes, list[bytes]] = {}
    for frame in frames:
        small = zstandard.frame_content_size(frame) == len(PREFIX)
        if small and (mark := zstandard.decompress(frame)) in MARKS:
            part = parts.setdefault(mark, [])
        else:
            part.append(frame)
    return unpacked(frame for mark in (PREFIX, MIDDLE, SUFFIX) for frame in parts[mark])


def sha256_of(parts: Iterable[bytes]) -> str:
    found = hashlib.sha256()
    for part in parts:
        found.update(part)
    return found.hexdigest()


def fill_in_middle(docs: DataFrame, plan: Plan = Plan(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's rearranged text.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` (NULL
    for a plain text) and ``frames``, which are one zstandard stream when joined.
    A NULL text is empty, repeated rows give repeated results, other columns are ignored.
    """
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *SHAPE, StructField("frames", ArrayType(BinaryType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            arrays = lambda rows: [pa.array(column, t) for column, t in zip(zip(*rows), types)]
            rows, held = [], 0
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((key, *rearrange(value.as_py() or b"", key, plan)))
                held += sum(map(len, rows[-1][-1]))
                if held > BATCH:
                    yield pa.RecordBatch.from_arrays(arrays(rows), schema.names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(arrays(rows), schema.names)

    return docs.select(doc_id, F.col(text).cast("string").cast("binary")).mapInArrow(run, schema)


def with_digests(rearranged: DataFrame) -> DataFrame:
    """Rows of ``fill_in_middle`` with the SHA-256 of the result and of the text rebuilt from it, without the frames."""
    names = ["output_sha256", "restored_sha256"]
    schema = StructType([*rearranged.drop("frames").schema, *(StructField(name, StringType()) for name in names)])
    frames_at, form_at = rearranged.columns.index("frames"), rearranged.columns.index("form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [column for i, column in enumerate(batch.columns) if i != frames_at]
            found = []
            for form, value in zip(batch.column(form_at).to_pylist(), batch.column(frames_at)):
                frames = value.as_py()
                found.append((sha256_of(unpacked(frames)), sha256_of(restored(frames, form))))
            digests = [pa.array([row[i] for row in found], pa.string()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*kept, *digests], schema.names)

    return rearranged.mapInArrow(run, schema)
