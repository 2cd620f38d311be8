"""Whole texts as token ids, as the tokenizers library gives them, at corpus speed.

Byte-level vocabularies, with or without marked word ends, are handed to tiktoken,
which gives the same ids several times faster.  For others, repeated words are
encoded once: no token of the supported vocabularies reaches from a word into the
white space after it, so a text can be cut before each run of white space and the
pieces encoded on their own.  A bounded table keeps the pieces' ids, and the library
encodes only pieces it has not seen lately.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: All characters with Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0  -     　"
#: A word of Latin letters and digits, or else whatever comes before the next white
#: space.  A word is only cut off before ASCII punctuation, which shares no token with it.
WORD = rf"(?:[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[{SPACES}!-/:-@\[-`{{-~]|$)|[^{SPACES}]+)"
SPACED_PIECES = re.compile(f"[{SPACES}]*{WORD}|[{SPACES}]+").findall
PIECES = re.compile(WORD).findall
CUT = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])")
#: Characters handled at a time, which bounds the memory of a long text.
SEGMENT = 1 << 19
#: Pieces kept between texts, and the longest kept.
KEPT_PIECES, KEPT_LENGTH = 400_000, 64


def segments(text: str, size: int = SEGMENT) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut before white space."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Recent[T]:
    """Values of recently seen pieces, in two generations of bounded size.

    When the new generation is full it becomes the old one.  Pieces still in
    use move back to the new one when they are next looked up.
    """

    def __init__(self) -> None:
        self.new: dict[str, T] = {}
        self.old: dict[str, T] = {}

    def take(self, pieces: Iterable[str]) -> dict[str, T | None]:
        """What the old generation holds of ``pieces``, else None."""
        return {p: self.old.get(p) for p in pieces}

    def put(self, found: dict[str, T]) -> None:
        if len(self.new) + len(found) > KEPT_PIECES:
            self.new, self.old = {}, self.new
        self.new.update((p, value) for p, value in found.items() if len(p) <= KEPT_LENGTH)


class WordwiseEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, four bytes a token.

    The ids are those that ``Tokenizer.encode(text, add_special_tokens=False)``
    gives for the whole text, special strings inside it included.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spaced = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.pieces = SPACED_PIECES if spaced else PIECES
        self.known: Recent[bytes] = Recent()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; NULL counts as empty."""
        return b"".join(map(self._segment, segments(text))) if text else b""

    def _segment(self, text: str) -> bytes:
        pieces = self.pieces(text)
        ids = list(map(self.known.new.get, pieces))
        if None in ids:
            found = self.known.take({p for p, i in zip(pieces, ids) if i is None})
            missing = [p for p, i in found.items() if i is None]
            found.update(zip(missing, self._library(missing)))
            self.known.put(found)
            ids = [found[p] if i is None else i for p, i in zip(pieces, ids)]
        return b"".join(ids)

    def _library(self, pieces: Iterable[str]) -> Iterator[bytes]:
        for encoded in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            yield b"".join([i.to_bytes(4, "little") for i in encoded.ids])


#: How a byte-level vocabulary splits texts into separately encoded pieces.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    # Visible characters stand for their own byte, the other bytes for characters from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}


def byte_level_ranks(settings: dict[str, Any]) -> dict[bytes, int] | None:
    """The tokens' bytes and ids if the vocabulary is plain byte-level BPE in order of its merges."""
    model, split = settings["model"], settings.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
    if not plain or settings.get("normalizer") or any(model.get(k) for k in ("end_of_word_suffix", "byte_fallback")):
        return None
    byte_of, vocabulary = bytes_of_characters(), model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    special = {token["content"] for token in settings["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}


class ByteLevelEncoder:
    """Encodes texts like ``WordwiseEncoder``, through tiktoken."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.codec = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; NULL counts as empty."""
        return self.codec.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() if text else b""


#: The normaliser and the split of the vocabularies that mark word ends.
LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Parts of a text that end a word or are one themselves, besides runs of letters.
BETWEEN_LETTERS = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+"
#: Characters that all Unicode versions in use treat alike.
SETTLED = (
    r"\0-\u0557\u0590-\u086a\u0900-\u0c5b\u1e00-\u208e\u20a0-\u20bf\u2100-\u218b\u2190-\u2426\u2500-\u2b73"
    r"\u3000-\u9fff\uac00-\ud7a3\ufe00-\uffef\U0001f300-\U0001f64f"
)


class WordEndEncoder:
    """Encodes texts like ``WordwiseEncoder`` by BPE with marked word ends, through tiktoken.

    A space after each word stands for the mark, and joining it to the word's last
    byte is the first merge.  Texts with special strings or characters new to
    Unicode are left to the library.
    """

    def __init__(self, path: str, settings: dict[str, Any]):
        model, byte_of = settings["model"], bytes_of_characters()
        special = [token["content"] for token in settings["added_tokens"]]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        single = sorted(model["vocab"].keys() - {*merged, *special}, key=len, reverse=True)
        mark, order = model["end_of_word_suffix"], [*single, *merged]
        ranks = {}
        for rank, token in enumerate(order):
            word = token.removesuffix(mark)
            ranks[bytes(map(byte_of.__getitem__, word)) + b" " * (word != token)] = rank
        self.codec = tiktoken.Encoding("word-ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array([model["vocab"][token] for token in order], "<u4")
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)").search
        self.unsettled = re.compile(f"[^{SETTLED}]").search
        self.even_spaces = re.compile(f"[{SPACES.replace(' ', '', 1)}]").sub
        self.set_apart = regex.compile(BETWEEN_LETTERS).sub
        self.set_apart_ascii = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^ 0-9a-z]+").sub
        self.library = WordwiseEncoder(path)

    @staticmethod
    def suits(settings: dict[str, Any]) -> bool:
        """Whether a tokenizer file describes a vocabulary of this kind."""
        steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        return (
            (settings.get("normalizer") or {}).get("normalizers") == LOWER_CASE
            and steps[0].get("pattern") == {"Regex": WORD_SPLIT}
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and bool(settings["model"].get("end_of_word_suffix"))
        )

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; NULL counts as empty."""
        return b"".join(map(self._segment, segments(text))) if text else b""

    def _segment(self, text: str) -> bytes:
        plain = text.isascii()
        if self.special(text) or not plain and self.unsettled(text):
            return self.library.encode(text)
        if not plain:
            # A capital sigma becomes the same small letter everywhere in a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        set_apart = self.set_apart_ascii if plain else self.set_apart
        words = set_apart(r" \g<0> ", self.even_spaces(" ", text.lower()))
        return self.ids[self.codec.encode_to_numpy(f"{words} ")].tobytes()


_ENCODERS: dict[str, ByteLevelEncoder | WordEndEncoder | WordwiseEncoder] = {}


def encoder(path: str) -> ByteLevelEncoder | WordEndEncoder | WordwiseEncoder:
    """This process's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        if ranks := byte_level_ranks(settings):
            _ENCODERS[path] = ByteLevelEncoder(ranks, special)
        elif WordEndEncoder.suits(settings):
            _ENCODERS[path] = WordEndEncoder(path, settings)
        else:
            _ENCODERS[path] = WordwiseEncoder(path)
    return _ENCODERS[path]
