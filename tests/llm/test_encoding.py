"""Token ids and decoded texts against the libraries that define them."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from stratus.llm import byte_bpe, encoding

PARTS = ["a", "B", "'s", "'LL", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "​", "é", "é"]
PARTS += ["İ", "Σ", "ß", "1", "23", "½", "!", "...", "<|endoftext|>", "日本", "한", "🎉", "ﬁ", "\x00", "the", " The", "\r\n", "٣"]


def made_up_texts(count=4000):
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(count)] + ["x" * 3000, " " * 3000]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(folder, name):
    path = os.path.join(folder, name)
    library, own = Tokenizer.from_file(path), encoding.encoder(path)
    assert own.encode(None) == own.encode("") == b""
    for text in made_up_texts():
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_texts_are_cut_without_effect(folder, monkeypatch):
    own = encoding.WordwiseEncoder(os.path.join(folder, "word_bpe_49k.json"))
    text = " ".join(made_up_texts(200))
    whole = own.encode(text)
    assert b"".join(own.encode(part) for part in encoding.segments(text, 50)) == whole
    assert "".join(encoding.segments(text, 50)) == text


def test_recent_pieces_stay_bounded(monkeypatch):
    monkeypatch.setattr(encoding, "KEPT_PIECES", 10)
    recent = encoding.Recent()
    for i in range(100):
        recent.put({str(i): i})
        assert len(recent.new) <= 10 and len(recent.old) <= 10
    assert recent.take(["99", "0"])["0"] is None


def test_transducer_gives_the_ids_of_plain_merging(folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    codec = byte_bpe.Codec(path)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={}
    )
    for text in made_up_texts():
        blocks = list(codec.encode(text))
        assert [i for block in blocks for i in block] == library.encode_ordinary(text)
        assert "".join(codec.decode(blocks)) == text


def test_stream_decoder_reads_any_bytes():
    decoder = byte_bpe.StreamDecoder({i: bytes((i,)) for i in range(256)})
    rng = random.Random(4)
    for _ in range(3000):
        data = bytes(rng.choices([0x41, 0x80, 0xBF, 0xC3, 0xA9, 0xE0, 0xED, 0xA0, 0xF0, 0x9F, 0xF4, 0x90, 0xFF], k=8))
        assert "".join([decoder.feed([b]) for b in data]) + decoder.finish() == data.decode("utf-8", "replace")


def test_round_trip_of_odd_rows(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    rows = [(1, None, 0), (1, None, 0), (None, "déjà vu", 1), (3, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = byte_bpe.round_trip(docs, path).collect()
    assert sorted(r.n_tokens for r in got) == [0, 0, 0, len(next(byte_bpe.codec(path).encode("déjà vu")))]
    assert byte_bpe.round_trip(docs.limit(0), path).count() == 0
    assert sorted(len(r.ids) for r in byte_bpe.encoded(docs, path).collect()) == sorted(r.n_tokens for r in got)
