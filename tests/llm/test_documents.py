"""Operators on whole documents and pages, against plain versions of their results."""

import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanwise.llm import repeated_text
from loanwise.llm.near_duplicates import aligned_similarity, document_sketches, duplicate_classes, keep_one_per_class
from loanwise.llm.page_content import default_model, extract_pages
from loanwise.llm.page_samples import labelled_pages
from loanwise.llm.page_tree import PageTree
from loanwise.llm.quality_model import ByteNetwork, fit_quality, keep_quality, quality_score
from loanwise.llm.repeated_text import LENGTH, cut_repeats, remove_repeats
from loanwise.llm.suffix_sort import sort_suffixes
from loanwise.session import BATCH_BYTES, BATCH_KEY

SCHEMA = "doc_id long, text string, row string, n_chars long"


def _prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(words))


def _documents(spark):
    """Copies, near copies, a shared passage, nulls, empty texts, a repeated row and a long text."""
    base, passage = _prose(1, 200), _prose(2, 30)
    near = base.split()
    near[50] = "changed"
    texts = [base, base, " ".join(near), passage + " " + _prose(3, 80), _prose(4, 90) + " " + passage, None, "", "é" * 40,
             "aé" * 60, "x" + "aé" * 60, "ab " * 30_000, _prose(5, 4)]
    rows = [(i, t, "extra", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, "no id", 0)], SCHEMA)


def _without_repeats(rows):
    first = {}
    ids = [2**63 - 1 if r.doc_id is None else r.doc_id for r in rows]
    raw = [(r.text or "").encode() for r in rows]
    for i, text in zip(ids, raw, strict=True):
        for at in range(len(text) - LENGTH + 1):
            key = text[at:at + LENGTH]
            first[key] = min(i, first.get(key, i))
    for i, text in zip(ids, raw, strict=True):
        gone = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - LENGTH + 1):
            if first[text[at:at + LENGTH]] < i:
                gone[at:at + LENGTH] = True
        yield i, bytes(b for b, g in zip(text, gone, strict=True) if not g), int(gone.sum())


def test_repeated_passages_match_a_plain_search(spark):
    documents = _documents(spark)
    found = cut_repeats(documents).collect()
    got = [(2**63 - 1 if r.document.doc_id is None else r.document.doc_id, bytes(r.cut.kept), r.cut.n_removed)
           for r in found]
    assert sorted(got) == sorted(_without_repeats(documents.collect()))
    left = remove_repeats(documents)
    assert left.columns == documents.columns
    assert remove_repeats(documents.limit(0)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    before = spark.conf.get(BATCH_KEY, None)
    spark.conf.unset(BATCH_KEY)
    texts = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('many words ', 10000)").alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    try:
        remove_repeats(texts.limit(1))
        found = [r.size for r in texts.mapInPandas(sizes, "size long").collect()]
        assert sum(found) == 400 * 110_000
        assert max(found) <= BATCH_BYTES + 110_000
        spark.conf.set(BATCH_KEY, "1000000")
        remove_repeats(texts.limit(1))
        assert spark.conf.get(BATCH_KEY) == "1000000"
    finally:
        spark.conf.unset(BATCH_KEY)
        if before:
            spark.conf.set(BATCH_KEY, before)


def test_texts_are_cut_once(spark):
    plan = remove_repeats(_documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_sketches_need_little_memory_beside_their_texts(spark):
    texts = spark.createDataFrame([(i, _prose(i, 5000)) for i in range(150)], "id long, text string").coalesce(1)

    class Traced:
        """Runs the sketches in this process, where their memory can be seen."""

        def select(self, *columns):
            return self

        def mapInPandas(self, work, schema):
            batch = texts.toPandas()
            tracemalloc.start()
            try:
                rows = sum(len(found) for found in work(iter([batch])))
                return rows, tracemalloc.get_traced_memory()[1], batch["text"].str.len().sum()
            finally:
                tracemalloc.stop()

    rows, peak, size = document_sketches(Traced())
    assert rows == 150 and size > 4_000_000
    assert peak < 10 * size


@settings(max_examples=50, deadline=None)
@given(st.text("ab", min_size=60, max_size=400))
def test_suffixes_are_sorted(text):
    data = np.frombuffer(text.encode(), np.uint8)
    at = np.arange(len(data) - 49)
    order, new = sort_suffixes(data, at, 50)
    found = [text[i:i + 50] for i in order]
    assert found == sorted(text[i:i + 50] for i in at)
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]


def test_one_key_with_very_many_windows(monkeypatch):
    r = random.Random(8)
    passage = _prose(9, 20).encode()
    # Every segment holds part of the passage, between bytes of its own.
    segments = []
    for i in range(300):
        low = r.randint(0, 30)
        segments.append(b"%d" % i + r.randbytes(9) + passage[low:low + r.randint(40, 90)] + r.randbytes(9))
    owners, keys = np.array(r.sample(range(1000), 300)), np.full(300, 7, np.uint64)
    first, wanted = {}, set()
    for owner, text in zip(owners.tolist(), segments, strict=True):
        for at in range(len(text) - LENGTH + 1):
            first[text[at:at + LENGTH]] = min(owner, first.get(text[at:at + LENGTH], owner))
    for i, text in enumerate(segments):
        wanted |= {(i, at) for at in range(len(text) - LENGTH + 1) if first[text[at:at + LENGTH]] < owners[i]}
    for limit in (500_000, 200):
        monkeypatch.setattr(repeated_text, "SORTED_WINDOWS", limit)
        found = repeated_text.repeated_windows(segments, keys, owners)
        assert {(i, at) for i, low, end in found for at in range(low, end - LENGTH + 1)} == wanted
    assert len(wanted) > 1000


def test_near_copies_share_a_class(spark):
    documents = _documents(spark)
    classes = {r.doc_id: r.class_id for r in duplicate_classes(documents).collect() if r.doc_id < 100}
    assert classes[0] == classes[1] == classes[2]
    assert classes[5] == classes[6]
    assert len({classes[i] for i in (0, 3, 4, 5, 7, 8, 9, 10, 11)}) == 9
    kept = keep_one_per_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 7, 8, 9, 10, 11]
    assert duplicate_classes(documents.limit(0)).count() == 0


def test_near_copies_are_found_among_texts_with_a_common_passage(spark):
    passage, texts = _prose(9, 60), []
    for pair in range(300):
        own = _prose(100 + pair, 40)
        texts += [f"{passage} {own} one", f"{passage} {own} two"]
    random.Random(1).shuffle(texts)
    documents = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    classes = {r.doc_id: r.class_id for r in duplicate_classes(documents).collect()}
    where = {}
    for i, text in enumerate(texts):
        where.setdefault(tuple(text.split()[60:70]), []).append(classes[i])
    assert sum(a != b for a, b in where.values()) == 0
    assert len(set(classes.values())) == len(where)


def test_copies_with_different_edits_meet_through_their_original(spark):
    # Copies are similar to their original only; the two originals share half of their words.
    passage, texts = _prose(11, 120), []
    originals = [f"{passage} {_prose(12, 120)}", f"{passage} {_prose(13, 120)}"]
    r = random.Random(2)
    for copy in range(300):
        words = originals[copy % 3 // 2].split()
        for part in range(4):
            words[60 * part + r.randint(5, 54)] = f"edit{copy}x{part}"
        texts.append((copy % 3 // 2, " ".join(words)))
    texts += enumerate(originals)
    documents = spark.createDataFrame([(i, t, "", 0) for i, (_, t) in enumerate(texts)], SCHEMA)
    classes = {r.doc_id: r.class_id for r in duplicate_classes(documents).collect()}
    assert classes == {i: 2 * group for i, (group, _) in enumerate(texts)}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=25), st.lists(st.integers(0, 9), min_size=1, max_size=25))
def test_alignment_matches_the_full_table(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    common = table[-1, -1]
    similarity = common / (len(a) + len(b) - common)
    found = aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.5)
    assert found == pytest.approx(similarity if similarity >= 0.5 else 0)


def test_article_text_is_told_from_the_rest():
    model, wrong, blocks = default_model(), 0, 0
    for page in labelled_pages(100, seed=77):
        nodes = PageTree(page).nodes
        article, _ = model.marginals(nodes)
        wrong += sum((p >= 0.5) != n.marked for n, p in zip(nodes, article, strict=True) if n.text)
        blocks += sum(bool(n.text) for n in nodes)
    assert wrong < 0.02 * blocks


@pytest.mark.parametrize("start", ["<p>", "<b>", "<img src=x>", "", "</head><body>", "<body>"])
def test_text_after_an_unclosed_head_is_seen(start):
    tree = PageTree(f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}First words<p>More")
    assert [n.text for n in tree.nodes if n.tag == "#text"] == ["First words", "More"]


def test_sentences_are_counted():
    nodes = PageTree("<p>One. Two! Three? Four.</p><p>No end</p><p>v1.2 is out.</p>").nodes
    assert [f for n in nodes for f in n.features if f.startswith("sentences")] == ["sentences:3", "sentences:0", "sentences:1"]


def test_deeply_nested_pages_take_little_time():
    start = time.process_time()
    nodes = PageTree("<div>" * 100_000 + "<p>Deep words<p>More").nodes
    assert len(nodes) == 100_005 and time.process_time() - start < 20


def test_pages_keep_every_row(spark):
    html = ('<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One  two.<br>Three <b>four.<p>Short.</article>'
            '<script>var t="</p>";</script><footer>&copy; us</footer>')
    pages = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "", "x"),
                                   (None, "u", "<![if x]><p", "x")], "page_id long, url string, html string, text string")
    rows = extract_pages(pages, default_model()).collect()
    assert len(rows) == 5
    assert next(r for r in rows if r.page_id == 1).text == "A & B\nOne two. Three four.\nShort."
    assert all(r.n_chars == len(r.text) for r in rows)


def test_quality_is_learned_from_labels(spark):
    rows = [(i, _prose(i, 40) if i % 2 else _prose(i, 40).upper() + "!!", "x", 0) for i in range(400)]
    odd = [(1000, None, "x", 0), (1001, "", "x", 0), (None, "text", "x", 0)]
    documents = spark.createDataFrame(rows + odd, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1000, None)], "doc_id long, quality int")
    network = fit_quality(documents, labels)
    scores = documents.select("doc_id", quality_score(documents["text"], network).alias("score")).collect()
    assert len(scores) == 403
    held_out = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert np.mean(held_out) > 0.97
    assert keep_quality(documents, labels).columns == documents.columns
    for one_sided in (labels.limit(0), labels.filter("quality = 1")):
        assert keep_quality(documents, one_sided).count() == documents.count()
    assert ((0 <= ByteNetwork().score(["", "a" * 5000])) & (ByteNetwork().score(["", "a" * 5000]) <= 1)).all()
