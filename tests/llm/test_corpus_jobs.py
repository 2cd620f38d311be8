"""The corpus operators on small made-up rows, odd ones included."""

import hashlib
import io
import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stratus.llm import edit_fingerprints, encoding, packing, quality, token_counts, token_files, toxicity, url_rules
from stratus.llm.blocks import read_blocks
from stratus.llm.layouts import labelled_pages
from stratus.llm.main_text import default_model, extract, features, main_text
from stratus.llm.queries import document_token_counts
from stratus.sinks.scratch import Scratch, shared_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(count=60, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(60, 900))), "en", f"host{i % 3}", 0) for i in range(count)]
    return rows + [(1000, None, None, None, None), (1001, "", "en", "host1", 0), (1001, "", "en", "host1", 0)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS)


def test_token_counts_are_cached(spark, docs, tokenizer, monkeypatch):
    cache = token_counts.CountCache(spark, Scratch(spark, "t").path("cache"))
    library = Tokenizer.from_file(tokenizer)
    want = sorted((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "").ids)) for r in made_up_documents())
    assert sorted(map(tuple, token_counts.token_counts(docs, tokenizer, cache).collect())) == want
    stored = spark.read.parquet(cache.path).count()
    assert stored == len({r[1] or "" for r in made_up_documents()})
    assert sorted(map(tuple, token_counts.token_counts(docs, tokenizer, cache).collect())) == want
    assert spark.read.parquet(cache.path).count() == stored
    assert token_counts.token_counts(docs.limit(0), tokenizer, cache).count() == 0


def test_later_runs_reuse_token_counts(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(seed=5), DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first = sorted(map(tuple, document_token_counts(spark, str(tmp_path)).collect()), key=str)
    stored = spark.read.parquet(f"{shared_root(spark)}/token-counts/cache").count()
    assert stored >= len({r[1] or "" for r in made_up_documents(seed=5)})
    assert sorted(map(tuple, document_token_counts(spark, str(tmp_path)).collect()), key=str) == first
    assert spark.read.parquet(f"{shared_root(spark)}/token-counts/cache").count() == stored


def test_counts_of_another_encoder_are_not_reused(tokenizer, monkeypatch):
    version, one_space = token_counts.tokenizer_version(tokenizer)
    assert token_counts.tokenizer_version(tokenizer) == (version, one_space)
    monkeypatch.setattr(token_counts.tokenizers, "__version__", "0.0")
    assert token_counts.tokenizer_version(tokenizer)[0] != version


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(1)
    documents = [(i, rng.integers(0, 50000, n, dtype="<u4").tobytes()) for i, n in enumerate([3, 0, 200_000, 1])]
    documents.append((None, b"\xff" * 8))
    out = io.BytesIO()
    assert token_files.write_file(out, iter(documents), bits) == (5, 200_006)
    out.size = lambda: len(out.getvalue())
    assert list(token_files.read_file(out)) == documents


def test_token_files_read_back_in_order(spark, docs, tokenizer):
    folder = Scratch(spark, "t").path("ids")
    token_files.write_token_files(docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))), folder, tokenizer, 1)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted(r[0] for r in made_up_documents())]
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1].tolist()]
    texts, encode = {r[0]: r[1] for r in made_up_documents()}, encoding.encoder(tokenizer).encode
    assert all(bytes(r.ids) == encode(texts[r.doc_id]) + b"\x01\0\0\0" for r in rows[1:])
    empty = Scratch(spark, "t").path("ids")
    token_files.write_token_files(docs.limit(0), empty, tokenizer, 1)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_addresses_of_token_files(docs, monkeypatch):
    asked = []
    monkeypatch.setattr(token_files.fs, "FileSystem", type("Recorded", (), {"from_uri": staticmethod(asked.append)}))
    for address in ("s3a://bucket/ids", "s3n://bucket/ids", "dbfs:/ids", "/tmp/s3a://ids", "hdfs://host/ids"):
        token_files.open_storage(address)
    assert asked == ["s3://bucket/ids", "s3://bucket/ids", "/dbfs/ids", "/tmp/s3a://ids", "hdfs://host/ids"]
    monkeypatch.undo()
    with pytest.raises(ValueError, match="cannot be kept at 'ftp://host/ids'"):
        token_files.write_token_files(docs, "ftp://host/ids", "no tokenizer is read", 1)


@pytest.mark.parametrize("lengths", [[5, 5, 5, 3, 2, 10, 1], [6] * 7, [4, 6] * 5, [3, 3, 4, 4, 3, 3], []])
def test_plan_is_as_short_as_any(lengths):
    def fewest(left, rooms):
        if not left:
            return len(rooms)
        first, rest = left[0], left[1:]
        options = [fewest(rest, [*rooms[:i], r - first, *rooms[i + 1 :]]) for i, r in enumerate(rooms) if r >= first]
        return min([*options, fewest(rest, [*rooms, 10 - first])])

    runs = packing.plan(np.bincount(lengths, minlength=11))
    assert sorted(n for run in runs for n in run.lengths * run.times) == sorted(lengths)
    assert all(sum(run.lengths) <= 10 for run in runs)
    assert sum(run.times for run in runs) == (fewest(sorted(lengths)[::-1][:8], []) if len(lengths) <= 8 else sum(lengths) // 10)


def test_last_piece_of_a_length_replaces_no_others():
    left = np.bincount([10, 4, 2, 2], minlength=19)
    assert next(packing.fillings(left, 10, 8)) == (4, 2, 2)
    runs = packing.plan(np.bincount([1, 3, 3, 3, 4, 4, 4, 6, 8], minlength=13))
    assert sum(run.times for run in runs) == 3


def test_packed_pieces_make_up_the_documents(spark, docs, tokenizer):
    pieces = packing.cut_documents(docs, tokenizer, 2, length=128, with_ids=True)
    packed = packing.pack(Scratch(spark, "t").keep(pieces, "pieces"), 128)
    rows, whole = packed.collect(), {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    by_document = defaultdict(dict)
    for r in rows:
        part = whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
        assert zlib.crc32(part) == r.ids_crc32
        by_document[r.doc_id][r.start] = part
    encode = encoding.encoder(tokenizer).encode
    for doc_id, text, *_ in made_up_documents():
        assert b"".join(part for _, part in sorted(by_document[doc_id].items())) == encode(text) + b"\x02\0\0\0"
    assert all(len(ids) <= 4 * 128 for ids in whole.values())
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in rows)
    assert packing.pack_documents(docs.limit(0), tokenizer, 2, Scratch(spark, "t")).count() == 0


def test_quality_counts_and_hosts(spark):
    # One host whose documents nearly all fail; its one good document goes with it.
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, "too short", "x", "bad", 0) for i in range(60)] + [(60, good, "x", "bad", 0)]
    rows += [(100 + i, good if i % 10 else "short", "x", f"fine{i % 3}", 0) for i in range(90)] + [(300, good, "x", None, 0)]
    rows.append((301, "a b c a b c #\n\n a b c #\nline\nline\n", "x", "fine1", 0))
    docs = spark.createDataFrame(rows, DOCS)
    judged = {r.doc_id: r for r in quality.judge(docs, Scratch(spark, "t")).collect()}
    assert not judged[60].kept and not judged[60].base_failed
    assert judged[300].kept and judged[101].kept and not judged[100].kept
    r = judged[301]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 19, 2, 1, 11)
    kept = quality.keep_good(docs, Scratch(spark, "t"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in judged.items() if r.kept)
    assert quality.judge(docs.limit(0), Scratch(spark, "t")).count() == quality.keep_good(docs.limit(0), Scratch(spark, "t")).count() == 0


@pytest.mark.parametrize(
    "harmful",
    [lambda a, b: a and b, lambda a, b: a == b, lambda a, b: a != b],
    ids=["together", "both or neither", "one of them"],
)
def test_factors_learn_what_single_terms_cannot(harmful):
    # Made-up task: two invented words decide only together whether a text is harmful.
    rng = random.Random(2)
    chosen = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(3000)]
    texts = [f"{'grum' if a else 'plain'} {'zorp' if b else 'other'} {rng.choice('cdefgh') * 3}" for a, b in chosen]
    labels = np.array([float(harmful(a, b)) for a, b in chosen])
    model = toxicity.fit([toxicity.terms(t) for t in texts[:2000]], labels[:2000])
    scores = model.score([toxicity.terms(t) for t in texts[2000:]])
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.99


def test_a_neutral_term_counts_beside_a_telling_one():
    # Made-up task: "grum" is harmful with "zorp"; without "grum", "zorp" marks slightly fewer harmful texts.
    rng = random.Random(5)
    chosen = [(rng.random() < 0.3, rng.random() < 0.5, rng.random()) for _ in range(6000)]
    labels = np.array([float(b if a else chance < (0.0 if b else 0.43)) for a, b, chance in chosen])
    texts = [toxicity.terms(f"{'grum ' * a}{'zorp ' * b}{rng.choice('cdefgh') * 3}") for a, b, _ in chosen]
    model = toxicity.fit(texts[:4000], labels[:4000])
    among = np.array([a for a, *_ in chosen[4000:]])
    assert ((model.score(texts[4000:]) >= 0.5) == labels[4000:])[among].mean() > 0.99


def test_scores_are_those_of_the_formula():
    rng = np.random.default_rng(4)
    texts = [toxicity.terms(t) for t in ("one two three", "two unknown", "", "three one")]
    buckets = np.unique(np.concatenate(texts[::3]))
    model = toxicity.Model(buckets, -0.3, rng.normal(size=len(buckets)), rng.normal(size=(len(buckets), toxicity.FACTORS)))
    for text, score in zip(texts, model.score(texts)):
        at = [i for i, bucket in enumerate(buckets) if bucket in text]
        pairs = sum(model.factors[i] @ model.factors[j] for i, j in itertools.combinations(at, 2))
        assert score == pytest.approx(1 / (1 + np.exp(0.3 - model.weights[at].sum() - pairs)))


def test_one_row_of_a_repeated_id_is_learned(spark, monkeypatch):
    rows = [(1, "grum zorp")] * 50 + [(2, "plain"), (2, None), (3, "other")]
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, None)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: (len(texts), labels.tolist()))
    assert toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), labels) == (2, [0.0, 1.0])


def test_toxicity_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(0, 1), (None, 1), (1000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = toxicity.with_score(docs, model, "text").collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.drop_toxic(docs, toxicity.train(docs, labels.limit(0))).columns == docs.columns


def test_longest_rule_wins(spark):
    rules = [url_rules.Rule("net/", "block"), url_rules.Rule("a.net/x*/en/", "allow"), url_rules.Rule("b.net/", "allow")]
    urls = {
        "http://A.net/x9/en/1?q": ("a.net/x*/en/", "allow"),
        "https://www.a.net/en/": ("net/", "block"),
        "ftp://b.net/": ("b.net/", "allow"),
        "http://cab.net": (None, "none"),
        "http://internet/": (None, "none"),
        "a.net/x/en/": (None, "none"),
        None: (None, "none"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*urls, None])], "page_id long, url string, host string, rule string")
    got = url_rules.judge_urls(pages, rules, "none").orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [*urls.values(), (None, "none")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_main_text_of_held_out_layouts(spark):
    pages, model = labelled_pages(200, seed=77), default_model()
    exact = sum(set(main_text(html, model).split("\n")) == {" ".join(t.split()) for t in main} for html, main in pages)
    assert exact >= 170
    odd = "<p>Menu</p><article><h1>A &amp; B</h1><script>var x='</p>'</script><p>One <b>two<br>three.<p>Four\n five.</article>"
    rows = [(1, None, odd), (2, "u", None), (2, "u", ""), (3, "u", "<<<>&#x;</")]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert got[0].text.endswith("A & B\nOne two three.\nFour five.")
    assert [r.n_chars for r in got[1:3]] == [0, 0] and len(got) == 4


@pytest.mark.parametrize("tag", ["audio", "video", "canvas", "noscript", "svg", "object"])
@pytest.mark.parametrize("around", ["div", "span"])
def test_unclosed_hidden_elements_end_with_the_one_around(tag, around):
    page = f"<body><{around}><{tag} src=x>Hidden.</{around}><article><p>Shown.</p></article></body>"
    (block,) = read_blocks(page)
    assert (block.text, [e.tag for e in block.around]) == ("Shown.", ["body", "article", "p"])


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>, stop.</p>", ["If x=2, stop."]),
        ("<p>One <svg><title>Icon</title><g><path d=x /></g></svg> line.</p>", ["One line."]),
        ("<svg><g><path><p>After.</p>", ["After."]),
        ("<p><span><svg><g></span>After.</p>", ["After."]),
        ("<svg><foreignObject><div>Label</div></foreignObject></svg><p>After.</p>", ["After."]),
        ("<p>Before.<noscript><p>Switch it on.</p></noscript></p><p>After.</p>", ["Before.", "After."]),
        ("<div><video><source src=x><p>No video.</p></video>After.</div>", ["After."]),
        ("<p><video src=x><p>After.</p>", ["After."]),
    ],
)
def test_hidden_elements_and_formulas(page, texts):
    assert [block.text for block in read_blocks(page)] == texts


def test_fingerprints_follow_edits(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=rng.randint(300, 3000))) for _ in range(80)]
    edited = [t[:100] + "XY" + t[100:200] + t[203:] for t in texts]
    prints, near = edit_fingerprints.fingerprints(texts), edit_fingerprints.fingerprints(edited)
    assert prints == [edit_fingerprints.fingerprints([t])[0] for t in texts]
    assert np.mean([edit_fingerprints.likeness(a, b) for a, b in zip(prints, near)]) > 0.8
    assert np.mean([edit_fingerprints.likeness(a, b) for a, b in zip(prints, prints[1:])]) < 0.3
    close = [edit_fingerprints.likeness(a, b) >= 0.8 for a, b in zip(prints, near)]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(edited, 1000), (2000, None), (2001, "")], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in edit_fingerprints.similar_documents(docs, Scratch(spark, "t")).collect()}
    assert [groups[1000 + i] == i for i in range(80)] == close and groups[2001] == 2000


def test_edited_texts_take_from_the_next_document(spark):
    rows = [(5, "abcdef"), (1, "xy"), (None, "12345"), (3, None), (9, "q" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in edit_fingerprints.compare_with_edited(docs, Scratch(spark, "t")).collect()}
    want = {None: "123xy", 1: "x", 3: "", 5: "abcqqq", 9: "q" * 25 + "12345"}
    assert {i: r.edited_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in want.items()}
    assert {i: r.n_chars for i, r in got.items()} == {i: len(t or "") for i, t in rows}
    prints, following = {i: r.fingerprint for i, r in got.items()}, {None: 1, 1: 3, 3: 5, 5: 9, 9: None}
    for i, r in got.items():
        assert r.near_edited == edit_fingerprints.likeness(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == edit_fingerprints.likeness(r.fingerprint, prints[following[i]])
    assert {i: r.edited_fingerprint for i, r in got.items()} == {i: edit_fingerprints.fingerprints([t])[0] for i, t in want.items()}
    assert edit_fingerprints.compare_with_edited(docs.limit(0), Scratch(spark, "t")).count() == 0


def test_texts_are_held_up_to_a_size(monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "HELD", 10)
    texts = ["abcd", None, "é" * 3, "x", "y" * 30, "", "z" * 11, "a"]
    batches = [pa.record_batch([list(range(8)), texts], ["doc_id", "text"]), pa.record_batch([pa.array([], pa.int64()), pa.array([], pa.string())], ["doc_id", "text"])]
    parts = [part.column(1).to_pylist() for part in edit_fingerprints.held_together(iter(batches))]
    assert parts == [["abcd", None, "é" * 3], ["x"], ["y" * 30], [""], ["z" * 11], ["a"]]


def test_compared_documents_have_their_group(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(20)]
    rows = [*enumerate(texts), *((100 + i, t[:1900] + "XY" + t[1900:]) for i, t in enumerate(texts)), (200, texts[3]), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in edit_fingerprints.compare_with_edited(docs, Scratch(spark, "t")).collect()}
    close = [edit_fingerprints.likeness(got[i].fingerprint, got[100 + i].fingerprint) >= 0.8 for i in range(20)]
    assert sum(close) > 10 and [got[100 + i].component_id == i for i in range(20)] == close
    assert got[200].component_id == 3 and got[None].component_id is None and len(got) == len(rows)


def test_pipeline_keeps_clean_documents(spark):
    rows = made_up_documents(40)
    # Invented insult that marks the toxic texts of this test, and copies of one clean text.
    rows += [(500 + i, f"{rows[i][1]} you zarfnob", "en", "host1", 0) for i in range(20)]
    rows += [(600 + i, rows[0][1], "en", "host2", 0) for i in range(5)]
    folder = Scratch(spark, "t")
    folder.keep(spark.createDataFrame(rows, DOCS), "documents.parquet")
    labels = [(r[0], int(500 <= r[0] < 600)) for r in rows if r[0] < 1000]
    folder.keep(spark.createDataFrame(labels, "doc_id long, toxic int"), "labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder.root).collect()} == set(range(40))


def texts(html):
    return [block.text for block in read_blocks(html)]


def test_broken_marks_and_elements_of_a_line():
    for mark in ("<![ endif]>", "<![>", "<![foo[x]]>", "<![if !IE]>", "<!>", "</>", "<?x>"):
        assert texts(f"<p>One</p>{mark}<p>Two{mark} three</p>") == ["One", "Two three"]
    line = "<p>Hello <picture><source srcset=x><img src=y></picture> world, <ruby>a<rt>b</rt></ruby> <output>5</output> <x-y>t</x-y>.</p>"
    assert texts(line) == ["Hello world, ab 5 t."]
    assert texts("<p>A<img>b</p>") == ["Ab"]


def test_deeply_nested_pages_are_read_in_little_time_and_memory():
    deep = "<article><p>First.</p>" + "<div>" * 50_000 + "<p>Deep.</p>" + "</div>" * 50_000 + "<p>Last.</p></article><nav>Menu</nav>"
    blocks = read_blocks(deep)
    assert [b.text for b in blocks] == ["First.", "Deep.", "Last.", "Menu"]
    assert [e.tag for e in blocks[2].around] == ["article", "p"] and [e.tag for e in blocks[3].around] == ["nav"]
    unclosed = read_blocks("<div>x " * 20_000)
    assert len(unclosed) == 20_000 and len({id(b.around) for b in unclosed}) <= 512


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from("< > </ <! <![ [ ] ]]> -- <!-- --> div p svg script math = \" ' & &#x ; / a x-y td <? é".split() + [" "])))
def test_no_html_stops_the_reader(parts):
    read_blocks("".join(parts))


def test_the_best_labels_are_those_of_all_labellings():
    model = default_model()
    for html, _ in labelled_pages(8):
        blocks = read_blocks(html)[:9]
        own = model.evidence(features(blocks))

        def score(labels):
            return sum(x * y for x, y in zip(own, labels)) + sum(model.follows[a][b] for a, b in zip(labels, labels[1:]))

        best = max(map(score, itertools.product((0, 1), repeat=len(blocks))))
        assert score(model.decode(blocks)) == pytest.approx(best)
