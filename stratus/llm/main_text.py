"""The main text of web pages, by a linear-chain conditional random field over text blocks.

Each block is main text or not.  Features are the elements around it, the names
these carry, and the shape of its text; further weights say how likely a label
follows another.  The weights are fitted to labelled pages, and the best labels
of a whole page are found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratus.llm.blocks import Block, Element, read_blocks
from stratus.llm.layouts import labelled_pages

TRAINING_PAGES, EPOCHS, RATE, DECAY = 600, 6, 0.3, 1e-4


def surroundings(around: tuple[Element, ...]) -> set[str]:
    """What the elements around a block say about it."""
    found = {"any"}
    for element in around:
        found.add("in " + element.tag)
        found.update("named " + name for name in element.names)
    if around:
        found.add("directly in " + around[-1].tag)
    return found


def features(blocks: Iterable[Block]) -> Iterator[list[str]]:
    """What the model knows about each block of a page."""
    around, context = None, set()
    for block in blocks:
        # Neighbours in the same element share it.
        if block.around is not around:
            around, context = block.around, surroundings(block.around)
        found = set(context)
        words = block.text.count(" ") + 1
        found.add(f"words {min(words.bit_length(), 6)}")
        found.add(f"linked {round(3 * min(block.linked / len(block.text), 1))}")
        found.add("sentence" if block.text[-1] in ".!?…\"”»" else "no sentence")
        if "©" in block.text[:40]:
            found.add("copyright")
        yield sorted(found)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log1p(exp(-abs(a - b)))


@dataclass
class Field:
    """``weights`` speak for main text; ``follows[a][b]`` for label b after label a."""

    weights: dict[str, float] = field(default_factory=dict)
    follows: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def evidence(self, blocks: Iterable[Iterable[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in found) for found in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The best labels of a page: 1 for main text."""
        best, back = (0.0, 0.0), []
        for i, own in enumerate(self.evidence(features(blocks))):
            step = [[best[a] + (self.follows[a][b] if i else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(s[1] > s[0]) for s in step])
            best = max(step[0]), max(step[1]) + own
        labels, label = [], int(best[1] > best[0])
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return labels[::-1]

    def learn(self, blocks: list[list[str]], labels: list[int], rate: float) -> None:
        """One step up the log-likelihood of a page's labels, by forward and backward sums."""
        own, count = self.evidence(blocks), len(blocks)
        ahead, behind = [(0.0, own[0])], [(0.0, 0.0)]
        for x in own[1:]:
            a, f = ahead[-1], self.follows
            ahead.append((_add(a[0] + f[0][0], a[1] + f[1][0]), _add(a[0] + f[0][1], a[1] + f[1][1]) + x))
        for x in own[:0:-1]:
            b, f = behind[-1], self.follows
            behind.append((_add(f[0][0] + b[0], f[0][1] + x + b[1]), _add(f[1][0] + b[0], f[1][1] + x + b[1])))
        behind.reverse()
        whole = _add(*ahead[-1])
        moves = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, count):
            moves[labels[i - 1]][labels[i]] += 1
            for a in (0, 1):
                for b in (0, 1):
                    moves[a][b] -= exp(ahead[i - 1][a] + self.follows[a][b] + b * own[i] + behind[i][b] - whole)
        for i, found in enumerate(blocks):
            error = labels[i] - exp(ahead[i][1] + behind[i][1] - whole)
            for f in found:
                self.weights[f] = self.weights.get(f, 0.0) * (1 - DECAY) + rate * error
        for a in (0, 1):
            for b in (0, 1):
                self.follows[a][b] += rate * moves[a][b] / count


def train(pages: Iterable[tuple[str, set[str]]]) -> Field:
    """Fit a model to pages given with the texts of their main blocks."""
    examples = []
    for html, main in pages:
        if blocks := read_blocks(html):
            even = {" ".join(text.split()) for text in main}
            examples.append((list(features(blocks)), [int(b.text in even) for b in blocks]))
    model = Field()
    for epoch in range(EPOCHS):
        for blocks, labels in examples:
            model.learn(blocks, labels, RATE / (1 + epoch))
    return model


@cache
def default_model() -> Field:
    return train(labelled_pages(TRAINING_PAGES))


def main_text(html: str | None, model: Field) -> str:
    """The main blocks of a page, one to a line."""
    blocks = read_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def extract(
    pages: DataFrame, model: Field | None = None, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    The whole page is read.  NULL or empty HTML, and pages without main text, give
    an empty text; repeated rows are each returned; other columns are ignored.
    """
    field_model = model or default_model()
    kept = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"))
    schema = StructType([*kept.schema.fields[:2], StructField("text", StringType()), StructField("n_chars", LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), field_model) for page in batch.column(2)]
            arrays = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return kept.mapInArrow(compute, schema)
