"""Toxicity scores from a factorisation machine over hashed terms.

A linear model adds up terms; a factorisation machine also learns a weight for
each pair of terms, as the product of two short vectors, so that words harmless
on their own can count together.  With x_i = 1 for each distinct term i,

    score = sigmoid(b + sum_i w_i + 1/2 sum_f ((sum_i v_if)^2 - sum_i v_if^2))

The model is fitted on the driver from a bounded sample of labelled texts, of
which it gets only hashed terms, and holds only terms that tell the labels apart, so that its size doesn't grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Length of each term's vector.
FACTORS = 4
#: Most labelled texts used to fit the model.
SAMPLE = 20_000
#: A term is used if so many sampled texts have it and its chi-squared statistic
#: with the label is this high, which random terms hardly ever reach.
LEAST_TEXTS, LEAST_CHI_SQUARED = 4, 18.0
#: Most telling and most other terms whose pairs are tested, those that split the sampled texts most
#: evenly, and the statistic a pair must reach; it is higher, as there are many pairs and copies of a text recur.
PAIRED, LEAST_PAIR = 512, 200.0
#: Texts whose pairs are counted at a time.
COUNTED = 4096
EPOCHS, BATCH, RATE, DECAY = 60, 256, 0.3, 1e-6
STEMS = (4, 5)
RANGE = 1 << 28
TERMS = re.compile(r"[^\W\d_]+").findall


def terms(text: str | None) -> np.ndarray:
    """The sorted buckets of a text's distinct lower-case words and of their stems.

    A stem is a word's first 4 or 5 letters: it joins the forms of one insult,
    most of which are rare.
    """
    words = set(TERMS((text or "").lower()))
    found = chain(words, *({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))
    return np.unique(np.fromiter((crc32(w.encode()) for w in found), np.uint32))


@dataclass
class Model:
    """Weights of the used buckets, which are sorted."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The chance that each text, given by its terms, is toxic."""
        return sigmoid(self.sums(*self.places(texts), len(texts))[0])

    def places(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each used term of each text: its place in the model and the text's number."""
        flat = np.concatenate([*texts, np.zeros(0, np.uint32)])
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        at = np.searchsorted(self.buckets, flat)
        used = np.append(self.buckets, 0)[at] == flat
        used &= at < len(self.buckets)
        return at[used], rows[used]

    def sums(self, at: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts' scores before the sigmoid, and their summed vectors."""
        vectors = self.factors[at]
        summed = np.stack([np.bincount(rows, vectors[:, f], count) for f in range(FACTORS)], 1)
        pairs = ((summed**2).sum(1) - np.bincount(rows, (vectors**2).sum(1), count)) / 2
        return self.bias + np.bincount(rows, self.weights[at], count) + pairs, summed


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chi_squared(n: np.ndarray, toxic: np.ndarray, seen: np.ndarray, both: np.ndarray) -> np.ndarray:
    """How far a term depends on the label among ``n`` texts.

    ``toxic`` of them have the label, ``seen`` have the term and ``both`` have both.
    """
    spread = seen * (n - seen) * toxic * (n - toxic)
    return n * (both * n - seen * toxic) ** 2 / np.maximum(spread, 1e-9)


def common_terms(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of several texts, how far each depends on the label, and how evenly it splits the texts."""
    nothing = np.zeros(0, np.uint32)
    buckets, seen = np.unique(np.concatenate([*texts, nothing]), return_counts=True)
    common = seen >= LEAST_TEXTS
    buckets, seen = buckets[common], seen[common].astype(float)
    found, times = np.unique(np.concatenate([*(t for t, y in zip(texts, labels) if y), nothing]), return_counts=True)
    toxic = np.zeros(len(buckets))
    _, at, of = np.intersect1d(buckets, found, assume_unique=True, return_indices=True)
    toxic[at] = times[of]
    n = len(labels)
    return buckets, chi_squared(n, labels.sum(), seen, toxic), np.minimum(seen, n - seen)


def telling_pairs(texts: list[np.ndarray], labels: np.ndarray, buckets: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Those of the sorted ``buckets`` that tell the labels apart only with another one, and the other one.

    Such a bucket depends on the label among the texts that have the other one,
    but not among all: two words can be harmless apart and harmful together.
    ``alone`` marks the buckets that need no other.
    """
    size = len(buckets)
    if not size:
        return buckets
    seen, toxic = np.zeros((size, size), np.float32), np.zeros((size, size), np.float32)
    for start in range(0, len(texts), COUNTED):
        some = texts[start : start + COUNTED]
        rows, flat = np.repeat(np.arange(len(some)), [len(t) for t in some]), np.concatenate(some)
        at = np.minimum(np.searchsorted(buckets, flat), size - 1)
        used = buckets[at] == flat
        has = np.zeros((len(some), size), np.float32)
        has[rows[used], at[used]] = 1
        seen += has.T @ has
        has = has[labels[start : start + COUNTED] > 0]
        toxic += has.T @ has
    found = np.zeros(size, bool)
    for one in range(size):
        n, positive = float(seen[one, one]), float(toxic[one, one])
        together = chi_squared(n, positive, seen[one].astype(float), toxic[one].astype(float)) >= LEAST_PAIR
        together &= ~alone
        found |= together
        found[one] |= together.any()
    return buckets[found]


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """Fit by AdaGrad on log loss; without both labels the score is constant."""
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    both = 0 < labels.sum() < len(labels)
    ranges = [(np.zeros(0, np.uint32), np.zeros(0), np.zeros(0))]
    # One range of buckets at a time: most terms of a sample are rare and soon dropped.
    for low in range(0, 1 << 32 if both else 0, RANGE):
        inside = [t[np.searchsorted(t, np.uint32(low)) :] for t in texts]
        inside = [t[: np.searchsorted(t, np.uint32(low + RANGE - 1), side="right")] for t in inside]
        ranges.append(common_terms(inside, labels))
    common, depends, even = map(np.concatenate, zip(*ranges))
    telling = depends >= LEAST_CHI_SQUARED
    tested = [common[kind][np.argsort(-even[kind], kind="stable")[:PAIRED]] for kind in (telling, ~telling)]
    tested = np.union1d(*tested)
    buckets = np.union1d(common[telling], telling_pairs(texts, labels, tested, np.isin(tested, common[telling])))
    texts = [np.intersect1d(t, buckets, assume_unique=True) for t in texts]
    rng, size = np.random.default_rng(seed), len(buckets)
    model = Model(buckets, float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.01, (size, FACTORS)))
    at, rows = model.places(texts)
    ends = np.searchsorted(rows, np.arange(len(texts) + 1))
    steps = [np.full(1, 1e-2), np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)]
    for _ in range(EPOCHS if both else 0):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            mine = np.concatenate([at[ends[i] : ends[i + 1]] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), ends[chosen + 1] - ends[chosen])
            raw, summed = model.sums(mine, row, len(chosen))
            error = (sigmoid(raw) - labels[chosen]) / len(chosen)
            pull = error[row, None] * (summed[row] - model.factors[mine])
            slopes = [
                np.array([error.sum()]),
                np.bincount(mine, error[row], size) + DECAY * model.weights,
                np.stack([np.bincount(mine, pull[:, f], size) for f in range(FACTORS)], 1) + DECAY * model.factors,
            ]
            for step, slope in zip(steps, slopes):
                step += slope**2
            moves = [RATE * slope / np.sqrt(step) for step, slope in zip(steps, slopes)]
            model.bias -= float(moves[0][0])
            model.weights -= moves[1]
            model.factors -= moves[2]
    return model


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Model:
    """Fit a model on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the document ids and ``toxic`` (0 or 1).  Rows without an id
    or a label are not used; of rows that share an id, one is.
    """
    chosen = (
        labels.where(F.col(doc_id).isNotNull() & F.col("toxic").isNotNull())
        .groupBy(F.col(doc_id).alias("id"))
        .agg(F.max("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample)
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([terms(t.as_py()).tobytes() for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["id", "toxic", "terms"])

    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    # The chosen labels are at most ``sample`` rows of two numbers.
    rows = (
        texts.join(F.broadcast(chosen), "id")
        .select("id", "toxic", "text")
        .mapInArrow(hashed, f"id {kind}, toxic double, terms binary")
        .groupBy("id")
        .agg(F.min(F.struct("toxic", "terms")).alias("row"))
        .select("row.*")
        .collect()
    )
    rows.sort()
    return fit([np.frombuffer(r.terms, np.uint32) for r in rows], np.array([r.toxic for r in rows]))


def with_score(docs: DataFrame, model: Model, text: str, score: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text in column ``score``; a NULL text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    schema = StructType([*docs.schema, StructField(score, DoubleType())])
    at = names.index(text)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(found))], schema.names)

    return docs.mapInArrow(compute, schema)


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([terms(t.as_py()) for t in batch.column(at)])
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
