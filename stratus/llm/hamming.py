"""Links between 64-bit fingerprints that differ in few bits, by a generalised pigeonhole rule.

If the 64 bits are cut into m parts with thresholds t_1 .. t_m whose sum is
k - m + 1, then two fingerprints that differ in at most k bits differ in at
most t_i bits of some part i; a part with threshold -1 is never probed.

- Correlated bits go into the same part, so that the parts are as independent
  of each other as the data allow.
- How many pairs a part would bring at each threshold is estimated from the
  first two moments of all fingerprints' bits.  Dynamic programming then
  chooses the thresholds, and the number of parts, with the least total work.
- A part with threshold t is probed once for every choice of t of its bits,
  with those bits blanked out.  Fingerprints that meet in a probe are compared
  on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb, exp, lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm import probes
from stratus.sinks.scratch import Scratch

BITS = 64
#: Cost of writing, moving and sorting one probe row, in comparisons of two fingerprints.
ROW_COST = 200.0


@dataclass(frozen=True)
class Part:
    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> list[int]:
        """What remains visible of a fingerprint in each probe of this part."""
        if self.threshold < 0:
            return []
        whole = sum(1 << b for b in self.bits)
        return [whole - sum(1 << b for b in hidden) for hidden in combinations(self.bits, self.threshold)]


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS + 1, BITS + 1))
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
        for start in range(0, len(values), 1 << 16):
            signs = np.unpackbits(values[start : start + (1 << 16)], axis=1, bitorder="little") * 2.0 - 1
            signs = np.hstack([signs, np.ones((len(signs), 1))])
            total += signs.T @ signs
    yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])


def bit_moments(fingerprints: DataFrame) -> np.ndarray:
    """Sums of products of all pairs of bits, as +1 and -1, over a column of longs.

    Row and column 64 hold the sums of single bits and the count.  The driver
    gets these 65 x 65 numbers whatever the number of fingerprints.
    """
    rows = (
        fingerprints.mapInArrow(_moments, "sums array<double>")
        .select(F.posexplode("sums").alias("at", "value"))
        .groupBy("at")
        .agg(F.sum("value"))
        .collect()
    )
    moments = np.zeros((BITS + 1) ** 2)
    for at, value in rows:
        moments[at] = value
    return moments.reshape(BITS + 1, BITS + 1)


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Cut the bits into equal parts, each grown around its most correlated free bit."""
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = BITS // parts + (i < BITS % parts)
        rest = sorted(free)
        seed = max(rest, key=lambda b: (correlation[b, rest].sum(), -b))
        group = [seed]
        free.remove(seed)
        while len(group) < size:
            best = max(sorted(free), key=lambda b: (correlation[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(tuple(sorted(group)))
    return groups


def distance_odds(bits: tuple[int, ...], mean: np.ndarray, product: np.ndarray) -> list[float]:
    """Chance that two random fingerprints differ in 0, 1, .. of ``bits``.

    A beta-binomial with the mean and variance that the bits' moments give.
    """
    width, at = len(bits), list(bits)
    single = mean[at]
    expected = float(((1 - single**2) / 2).sum())
    spread = float((product[np.ix_(at, at)] ** 2 - np.outer(single, single) ** 2).sum() / 4)
    share = min(max(expected / width, 1e-6), 1 - 1e-6)
    even = width * share * (1 - share)
    overlap = min(max((spread / even - 1) / max(width - 1, 1), 1e-4), 0.999)
    a, b = share * (1 / overlap - 1), (1 - share) * (1 / overlap - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    return [comb(width, d) * exp(beta(d + a, width - d + b) - beta(a, b)) for d in range(width + 1)]


def allocate(moments: np.ndarray, max_bits: int) -> list[Part]:
    """The parts and thresholds with the least estimated work for ``max_bits``."""
    count = max(moments[BITS, BITS], 1.0)
    mean, product = moments[BITS, :BITS] / count, moments[:BITS, :BITS] / count
    deviation = np.sqrt(np.maximum(1 - mean**2, 1e-9))
    correlation = np.abs(product - np.outer(mean, mean)) / np.outer(deviation, deviation)
    best: tuple[float, list[Part]] | None = None
    for number in range(1, max_bits + 2):
        # reached[s]: least work of thresholds that sum to s over the parts seen so far
        reached: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in group_bits(correlation, number):
            odds, step = distance_odds(bits, mean, product), {}
            for threshold in range(-1, min(max_bits, len(bits)) + 1):
                work = 0.0
                if threshold >= 0:
                    meetings = sum(
                        odds[d] * comb(len(bits) - d, threshold - d) for d in range(threshold + 1)
                    )
                    work = ROW_COST * count * comb(len(bits), threshold) + meetings * count * count / 2
                for total, (spent, chosen) in reached.items():
                    if total + threshold not in step or spent + work < step[total + threshold][0]:
                        step[total + threshold] = (spent + work, [*chosen, Part(bits, threshold)])
            reached = step
        found = reached[max_bits - number + 1]
        if best is None or found[0] < best[0]:
            best = found
    return best[1]


def within(max_bits: int) -> probes.Near:
    """Whether pairs of 64-bit values differ in at most ``max_bits`` bits."""

    def near(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits = values.view(np.uint64)
        return np.bitwise_count(bits[a] ^ bits[b]) <= max_bits

    return near


def near_links(fingerprints: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one column of distinct, non-null longs.
    """
    value = F.col(fingerprints.columns[0])
    parts = allocate(bit_moments(fingerprints), max_bits)
    masks = [mask for part in parts for mask in part.masks()]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = F.array(*[F.lit(m).cast("long").bitwiseAND(value) for m in signed])
    return probes.links(fingerprints.select(F.posexplode(keys).alias("probe", "key"), value.alias("value")), within(max_bits), scratch)
