"""Byte-level BPE as a finite-state transducer, and decoding as a stream.

Encoding.  A sequence of tokens is the BPE encoding of its bytes exactly when
each pair of neighbours is.  So the encodings of all prefixes of a piece can be
followed at once: a configuration holds the last finished token, the bytes read
since, and the tokens not yet written.  The set of configurations is the state
of a deterministic transducer; states and moves are built when a text first
needs them.  A token is written as soon as all configurations agree on it, which
takes at most as many more bytes as the longest token has.

Decoding.  A token may end inside a character.  The decoder's state is the
unfinished character's bytes; it writes whole characters and moves by token,
with moves built from a byte-wise UTF-8 automaton when first needed.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratus.llm.encoding import SPACED_PIECES, Recent, segments

#: How text is split into pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States kept before the transducer starts anew.
KEPT_STATES = 400_000
#: Rank of a merge that never happens.
NEVER = 1 << 62
BYTES = [bytes((value,)) for value in range(256)]

Configuration = tuple[int, bytes, tuple[int, ...]]


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a file of base64-coded tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State(dict):
    """Configurations; maps a byte to the tokens written and the next state.

    They stand in the order in which their unfinished tokens began.  The last one has
    none: it is the encoding of all bytes read, and as such the only one.
    """

    __slots__ = ("configurations", "transducer")

    def __missing__(self, byte: int) -> tuple[tuple[int, ...], State]:
        self[byte] = self.transducer.move(self.configurations, byte)
        return self[byte]


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longer = {token[:n] for token in ranks for n in range(1, len(token))}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple[Configuration, ...], State] = {}
        self.start = self._state(((-1, b"", ()),))

    def _state(self, configurations: tuple[Configuration, ...]) -> State:
        if configurations not in self.states:
            state = self.states[configurations] = State()
            state.configurations, state.transducer = configurations, self
        return self.states[configurations]

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens at one end of ``token`` while it is built, and the rank of the merge that ends each."""
        if (token, side) not in self.edges:
            edge = [(token, NEVER)]
            if len(token) > 1:
                part = self._halves(token)[side]
                inner = self._edge(part, side)
                edge = [*inner[:-1], (part, self.ranks[token]), *edge]
            self.edges[token, side] = edge
        return self.edges[token, side]

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether the two tokens stay apart: no merge across their border comes before those inside them."""
        if last < 0:
            return True
        pair = last, token
        if pair not in self.neighbours:
            if len(self.neighbours) > 5 * KEPT_STATES:
                self.neighbours.clear()
            left, right = self._edge(self.tokens[last], 1), self._edge(self.tokens[token], 0)
            i = j = 0
            while True:
                (a, until_a), (b, until_b) = left[i], right[j]
                rank = self.ranks.get(a + b, NEVER)
                if rank < until_a and rank <= until_b and rank != NEVER:
                    self.neighbours[pair] = False
                    break
                if until_a == until_b == NEVER:
                    self.neighbours[pair] = True
                    break
                # Of equal merges the one further left comes first.
                if until_a <= until_b:
                    i += 1
                else:
                    j += 1
        return self.neighbours[pair]

    def move(self, configurations: tuple[Configuration, ...], byte: int) -> tuple[tuple[int, ...], State]:
        """Read one byte: the tokens that are now certain, and the next state."""
        reached: list[Configuration] = []
        whole: Configuration | None = None
        for last, read, waiting in configurations:
            read += BYTES[byte]
            if read in self.longer:
                reached.append((last, read, waiting))
            if whole is None and (token := self.ranks.get(read)) is not None and self._may_follow(last, token):
                whole = token, b"", (*waiting, token)
        reached.append(whole)
        agreed = 0
        for tokens in zip(*[waiting for *_, waiting in reached]):
            if tokens.count(tokens[0]) < len(tokens):
                break
            agreed += 1
        written = whole[2][:agreed]
        if agreed:
            reached = [(last, read, waiting[agreed:]) for last, read, waiting in reached]
        return written, self._state(tuple(reached))

    def encode(self, piece: bytes) -> list[int]:
        """The ranks of one piece's tokens."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > KEPT_STATES:
            self._restart()
        state, ids = self.start, []
        for byte in piece:
            written, state = state[byte]
            if written:
                ids += written
        ids += state.configurations[-1][2]
        return ids


#: Bounds of the second byte of a character where the first byte narrows them.
SECOND_BYTE = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF), 0xF4: (0x80, 0x8F)}


def utf8_step(pending: bytes, byte: int) -> tuple[str, bytes]:
    """Read one byte after an unfinished character: the text written, and what is pending."""
    if not pending:
        if byte < 0x80:
            return chr(byte), b""
        return ("", bytes((byte,))) if 0xC2 <= byte <= 0xF4 else ("�", b"")
    low, high = SECOND_BYTE.get(pending[0], (0x80, 0xBF)) if len(pending) == 1 else (0x80, 0xBF)
    if not low <= byte <= high:
        text, pending = utf8_step(b"", byte)
        return "�" + text, pending
    pending += bytes((byte,))
    whole = len(pending) == 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0)
    return (pending.decode(), b"") if whole else ("", pending)


class Pending(dict):
    """The decoder after an unfinished character; maps a token to its text and the next state."""

    def __init__(self, states: dict[bytes, Pending], tokens: dict[int, bytes], pending: bytes):
        self.states, self.tokens, self.pending = states, tokens, pending

    def __missing__(self, token: int) -> tuple[str, Pending]:
        text, pending = [], self.pending
        for byte in self.tokens[token]:
            written, pending = utf8_step(pending, byte)
            text.append(written)
        if pending not in self.states:
            self.states[pending] = Pending(self.states, self.tokens, pending)
        self[token] = "".join(text), self.states[pending]
        return self[token]


class StreamDecoder:
    """Turns ids into text as they come; bytes that are not UTF-8 become U+FFFD."""

    def __init__(self, tokens: dict[int, bytes]):
        states: dict[bytes, Pending] = {}
        self.start = self.state = states[b""] = Pending(states, tokens, b"")

    def feed(self, ids: Iterable[int]) -> str:
        text, state = [], self.state
        for i in ids:
            written, state = state[i]
            text.append(written)
        self.state = state
        return "".join(text)

    def finish(self) -> str:
        """End the stream: an unfinished character becomes U+FFFD."""
        left, self.state = self.state.pending, self.start
        return "�" if left else ""


class Codec:
    """Encodes whole texts and decodes their ids for one file of ranks."""

    def __init__(self, path: str):
        self.transducer = Transducer(load_ranks(path))
        self.decoder = StreamDecoder(self.transducer.tokens)
        self.split = regex.compile(SPLIT).findall
        self.decimal = {i: str(i) for i in self.transducer.tokens}
        self.known: Recent[list[int]] = Recent()

    def encode(self, text: str | None) -> Iterator[list[int]]:
        """The ids of a text, in blocks that end before white space."""
        for part in segments(text or ""):
            words = SPACED_PIECES(part)
            ids = list(map(self.known.new.get, words))
            if None in ids:
                found = self.known.take({w for w, i in zip(words, ids) if i is None})
                for word, known in found.items():
                    if known is None:
                        pieces = self.split(word)
                        found[word] = [i for piece in pieces for i in self.transducer.encode(piece.encode())]
                self.known.put(found)
                ids = [found[w] if i is None else i for w, i in zip(words, ids)]
            yield list(chain.from_iterable(ids))

    def decode(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of ids that come in blocks, cut anywhere."""
        for block in blocks:
            yield self.decoder.feed(block)
        yield self.decoder.finish()


_CODECS: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """This process's codec for a file of ranks, loaded once."""
    if path not in _CODECS:
        _CODECS[path] = Codec(path)
    return _CODECS[path]


def encoded(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``ids`` (array<int>); a NULL text is empty and has none."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [[i for block in codec(ranks).encode(t.as_py()) for i in block] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string"))
    return source.mapInArrow(compute, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids array<int>")


def round_trip(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row for each row of ``docs``, repeated rows included: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded text's UTF-8 bytes).  A NULL text counts
    as empty.  Other columns are ignored.  There is no shuffle, and a long text
    is handled in parts.
    """
    schema = StructType(
        [
            StructField("doc_id", docs.schema[doc_id].dataType),
            StructField("n_tokens", LongType()),
            StructField("ids_sha256", StringType()),
            StructField("decoded_sha256", StringType()),
        ]
    )

    def digests(value: str | None) -> tuple[int, str, str]:
        both, count, written, read = codec(ranks), 0, hashlib.sha256(), hashlib.sha256()
        for ids in both.encode(value):
            if ids:
                written.update((" " * (count > 0) + " ".join(map(both.decimal.__getitem__, ids))).encode())
                count += len(ids)
                read.update(both.decoder.feed(ids).encode())
        read.update(both.decoder.finish().encode())
        return count, written.hexdigest(), read.hexdigest()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, texts = [], [], []
            for value in batch.column(1):
                for column, result in zip((counts, ids, texts), digests(value.as_py())):
                    column.append(result)
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(compute, schema)
