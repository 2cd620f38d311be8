"""Links between fingerprints that meet in a probe, without listing all pairs.

A probe is a key that fingerprints share, such as some of their bits.  All pairs
within a probe are compared, but only as many links are returned as connect what
the pairs connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.sinks.scratch import Scratch

#: Most fingerprints compared as one block; a fuller probe is cut into pairs of such blocks.
BLOCK = 4096

#: Tells for values at places a and b of an array which pairs are near.
Near = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def spanning_links(values: np.ndarray, ends: np.ndarray, near: Near) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked values, one link for each value that is not the first of its kind.

    Values lie group by group; ``ends`` holds the end of each value's group.
    Pairs that are already connected need no comparison.
    """
    root = np.arange(len(values))
    left, step = np.arange(len(values)), 1
    while (left := left[left + step < ends[left]]).size:
        a = left[root[left] != root[left + step]]
        a = a[near(values, a, a + step)]
        b = a + step
        while a.size:
            ra, rb = root[a], root[b]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != (up := root[root])).any():
                root = up
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(values)))
    return moved, root[moved]


def _linker(near: Near):
    def array(column: pa.Array) -> np.ndarray:
        values = column.to_numpy(zero_copy_only=False)
        return values if values.dtype != object else values.astype("S")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.append(np.diff(group), 1)) + 1
            ends = np.repeat(bounds, np.diff(bounds, prepend=0))
            column = rows["value"].combine_chunks()
            a, b = spanning_links(array(column), ends, near)
            return pa.RecordBatch.from_arrays([column.take(pa.array(a)), column.take(pa.array(b))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            keys = np.column_stack([rows[c].to_numpy() for c in ("probe", "key", "pair")])
            group = np.cumsum(np.append(0, (keys[1:] != keys[:-1]).any(axis=1)))
            # The last group may go on in the next batch.
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield links(rows[:cut], group[:cut])
            held = rows[cut:]
        if held is not None:
            yield links(held, np.zeros(held.num_rows, np.int64))

    return link


def links(probes: DataFrame, near: Near, scratch: Scratch) -> DataFrame:
    """Links ``a``, ``b`` between near values that share a ``probe`` and ``key``.

    ``probes`` has the columns ``probe`` (int), ``key`` (long) and ``value`` (a
    long or a string of one length).  A key that more than ``BLOCK`` values share
    is cut into blocks by hash, and each pair of blocks is compared by itself, so
    that no task holds more than about two blocks at a time and no pair is lost.
    """
    full = (
        probes.groupBy("probe", "key")
        .count()
        .where(F.col("count") > BLOCK)
        .select("probe", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    full = scratch.keep(full, "full-probes")
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    dealt = probes.join(full, ["probe", "key"], "left").select(
        "probe",
        "key",
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("pair"),
        "value",
    )
    grouped = dealt.repartition("probe", "key", "pair").sortWithinPartitions("probe", "key", "pair")
    kind = probes.schema["value"].dataType.simpleString()
    return grouped.mapInArrow(_linker(near), f"a {kind}, b {kind}")
