"""Token ids in binary files: blocks of ids as compressed byte or bit planes.

Ids of one vocabulary use few of their 32 bits, and those unevenly.  Each block
of ids is therefore transposed, so that the same byte (or bit) of all its ids
lies together, and each such plane is compressed with zstandard by itself.

Layout of a file: the planes of all blocks, then a footer with the place of
every plane and with the documents' ids and lengths, then the footer's length
and a mark.  A folder also has a table ``index`` with a row for each file.  It
is written last and names only files of tasks that succeeded, so files of lost
or repeated tasks are never read.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.encoding import encoder

#: Ids in a block.
BLOCK = 1 << 16
MARK = b"TOKPLAN1"
INDEX = "shard int, file string, n_docs long, n_tokens long"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The block's 4 byte planes, or its 32 bit planes, each compressed."""
    cells = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = cells.T if not bits else np.packbits(np.unpackbits(cells, axis=1, bitorder="little").T, axis=1)
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], count: int, bits: bool) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes])
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_file(out: io.IOBase, documents: Iterable[tuple[int | None, bytes]], bits: bool) -> tuple[int, int]:
    """Write documents given as (id, little-endian 32-bit ids); returns how many, and their ids."""
    doc_ids, lengths, sizes, waiting, held = [], [], [], [], 0

    def flush(rest: bool) -> None:
        nonlocal waiting, held
        ids = np.frombuffer(b"".join(waiting), "<u4")
        whole = len(ids) if rest else len(ids) - len(ids) % BLOCK
        for start in range(0, whole, BLOCK):
            planes = to_planes(ids[start : min(start + BLOCK, whole)], bits)
            sizes.extend(map(len, planes))
            out.write(b"".join(planes))
        waiting, held = [ids[whole:].tobytes()], len(ids) - whole

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        lengths.append(len(ids) // 4)
        waiting.append(ids)
        held += len(ids) // 4
        if held >= BLOCK:
            flush(False)
    flush(True)
    table = [
        np.array([i or 0 for i in doc_ids], "<i8"),
        np.array([i is not None for i in doc_ids], "<i8"),
        np.array(lengths, "<i8"),
        np.array(sizes, "<i8"),
    ]
    footer = struct.pack("<QQ?", len(doc_ids), len(sizes), bits) + b"".join(column.tobytes() for column in table)
    footer = zstandard.compress(footer)
    out.write(footer + struct.pack("<Q", len(footer)) + MARK)
    return len(doc_ids), sum(lengths)


def read_file(file) -> Iterator[tuple[int | None, bytes]]:
    """The documents of a file in order, holding one block and one document at a time."""
    file.seek(file.size() - 16)
    length, mark = struct.unpack("<Q8s", file.read(16))
    if mark != MARK:
        raise ValueError("not a file of token planes, or cut off")
    file.seek(file.size() - 16 - length)
    footer = zstandard.decompress(file.read(length))
    n_docs, n_sizes, bits = struct.unpack_from("<QQ?", footer)
    table = np.frombuffer(footer, "<i8", offset=17)
    doc_ids, known, lengths, sizes = np.split(table, [n_docs, 2 * n_docs, 3 * n_docs])
    per_block, total = 32 if bits else 4, int(lengths.sum())
    file.seek(0)

    def blocks() -> Iterator[bytes]:
        for number in range(n_sizes // per_block):
            planes = [file.read(int(size)) for size in sizes[number * per_block : (number + 1) * per_block]]
            yield from_planes(planes, min(BLOCK, total - number * BLOCK), bits).tobytes()

    source, block, at = blocks(), b"", 0
    for doc_id, valid, count in zip(doc_ids.tolist(), known.tolist(), lengths.tolist()):
        parts, need = [], 4 * count
        while need:
            if at == len(block):
                block, at = next(source), 0
            parts.append(block[at : at + need])
            at += len(parts[-1])
            need -= len(parts[-1])
        yield (doc_id if valid else None), b"".join(parts)


def open_storage(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it.

    Spark's names for object stores are accepted beside those of pyarrow, which
    takes its credentials from the environment.
    """
    known = re.sub("^s3[an]://", "s3://", re.sub("^dbfs:/+", "/dbfs/", address))
    try:
        return fs.FileSystem.from_uri(known)
    except pa.ArrowInvalid as error:
        raise ValueError(f"token files cannot be kept at {address!r}: {error}") from error


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    bits: bool = False,
) -> None:
    """Encode whole texts, end each with ``end_id``, and write them in ascending order of their ids.

    Texts are dealt out by ranges of document ids, so that each task writes one
    file and files follow each other; rows that share an id are told apart by
    their text's hash.  NULL ids come first, a NULL text is empty, repeated rows
    are all written, and an empty table gives an empty index.  An address that
    pyarrow cannot write to raises ValueError before any text is encoded.
    """
    root = folder.rstrip("/")
    open_storage(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i, t) for batch in batches for i, t in zip(batch.column(0).to_pylist(), batch.column(1)))
        first = next(rows, None)
        if first is None:
            return
        end, shard = end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.planes"
        store, path = open_storage(f"{root}/{name}")
        store.create_dir(path.rpartition("/")[0])

        def documents() -> Iterator[tuple[int | None, bytes]]:
            encode = encoder(tokenizer).encode
            yield first[0], encode(first[1].as_py()) + end
            for i, t in rows:
                yield i, encode(t.as_py()) + end

        with store.open_output_stream(path) as out:
            n_docs, n_tokens = write_file(out, documents(), bits)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": name, "n_docs": n_docs, "n_tokens": n_tokens}], INDEX_ARROW)

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    index = source.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, INDEX)
    index.write.mode("errorifexists").parquet(f"{root}/index")


INDEX_ARROW = pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it, over all files.
    ``ids`` is binary, four little-endian bytes for each id.
    """
    root, starts, before = folder.rstrip("/"), [], 0
    # One row for each file, as when Spark lists the files of a table.
    for row in spark.read.schema(INDEX).parquet(f"{root}/index").orderBy("shard").collect():
        starts.append((row.file, before))
        before += row.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids"]
        types = [pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for file, start in zip(*(column.to_pylist() for column in batch.columns)):
                store, path = open_storage(f"{root}/{file}")
                with store.open_input_file(path) as opened:
                    rows, size = [], 0
                    for doc_id, ids in read_file(opened):
                        rows.append((doc_id, start, ids))
                        start += len(ids) // 4
                        size += len(ids)
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.createDataFrame(starts, "file string, start long")
    return files.repartition(max(1, len(starts))).mapInArrow(read, "doc_id long, start long, ids binary")
