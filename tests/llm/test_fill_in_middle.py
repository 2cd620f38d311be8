"""Rearranged texts against a plain version and an exact round trip, on made-up rows."""

import hashlib
import re

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from stratus.llm.fill_in_middle import Plan, draws, fill_in_middle, rearrange, restored, sha256_of, unpacked, with_digests
from stratus.llm.framed_text import FRAME, FramedText

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")
TEXTS = [None, "", "a", "é", "one two  three", "<P> inside", "a<S", "xyz" * FRAME, "ab, ç. " * 40_000, "日本" * 50_000, "\n\n<", "<P", "S>"]


def plain_version(text, doc_id, plan=Plan()):
    text = text or ""
    units = UNITS.findall(text)
    one, two, stay, order = draws(doc_id, plan.seed)
    start, end = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    if not text or re.search("<[PSM]>", text) or stay % 100 >= 100 - plan.plain_percent:
        return len(units), "plain", None, None, text
    if order % 100 < plan.suffix_first_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def same(text, doc_id, plan=Plan()):
    *found, frames = rearrange((text or "").encode(), doc_id, plan)
    *want, output = plain_version(text, doc_id, plan)
    assert found == want
    assert b"".join(unpacked(frames)) == output.encode()
    assert b"".join(restored(frames, found[1])) == (text or "").encode()


def test_whole_texts_equal_the_plain_version():
    for text in TEXTS:
        for doc_id in (None, 0, 7, -3, 12, 40):
            same(text, doc_id)


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from("aZ <PSM>é日\U0001f600\n"), max_size=40), st.integers(0, 50), st.integers(0, 100))
def test_any_text_is_rebuilt(text, doc_id, percent):
    same(text, doc_id, Plan(plain_percent=0, suffix_first_percent=percent))


@settings(deadline=None)
@given(st.text(st.sampled_from("abc é日.\U0001f600"), max_size=60), st.integers(1, 9))
def test_units_are_found_in_any_frames(text, frame):
    framed, units = FramedText.of(text.encode(), frame), UNITS.findall(text)
    assert framed.units[-1] == len(units) and framed.chars[-1] == len(text)
    for i in range(len(units) + 1):
        number, byte, chars = framed.seek(i)
        before = b"".join(unpacked(framed.between((0, 0), (number, byte))))
        assert before == "".join(units[:i]).encode() and chars == len("".join(units[:i]))


def test_frames_are_one_stream():
    frames = rearrange(TEXTS[8].encode(), 7)[-1]
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(frames), read_across_frames=True)
    assert stream.read() == b"".join(unpacked(frames))


def test_digests_of_a_table(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(None, "no id", None), (4, TEXTS[4], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = [tuple(r) for r in with_digests(fill_in_middle(docs)).collect()]
    want = []
    for doc_id, text, _ in rows:
        *shape, output = plain_version(text, doc_id)
        want.append((doc_id, *shape, hashlib.sha256(output.encode()).hexdigest(), sha256_of([(text or "").encode()])))
    assert sorted(found, key=str) == sorted(want, key=str)
    assert with_digests(fill_in_middle(docs.limit(0))).count() == 0
