"""Source mixing, dated URL lists and chat examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanwise.llm.chat_format import chat_examples, conversation_digests, escape_control, read_turns, unescape_control
from loanwise.llm.source_mixing import mix_copies, mix_documents, source_targets
from loanwise.llm.url_lists import judge_captures

DOCUMENTS = "doc_id long, text string, source string, row string"


def _documents(spark):
    rows = [(i, "word " * (1 + i % 7), "big" if i % 3 else "small", "extra") for i in range(3000)]
    rows += [(5000, None, "small", ""), (5001, "", None, ""), (5002, "one two", None, ""), (1, "word word ", "big", "extra"),
             (None, "no id", "big", "")]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_each_source_is_taken_near_its_target(spark):
    documents = _documents(spark)
    mixed = mix_copies(documents).cache()
    assert mixed.count() == documents.count()
    assert mixed.filter("copies NOT IN (0, 1, 2)").count() == 0
    by_source = mixed.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"))
    for row in by_source.collect():
        assert abs(row.taken - row.target) <= 7
        assert row.target <= 2 * row["size"]
    assert sorted(mixed.collect(), key=str) == sorted(mix_copies(documents).collect(), key=str)
    written = mix_documents(documents)
    assert written.columns == documents.columns
    assert mix_documents(documents.limit(0)).count() == 0


def test_longer_documents_are_likelier_to_be_taken_once_more(spark):
    documents = spark.createDataFrame([(i, "word " * (100 if i % 2 else 10), "one", "") for i in range(2000)], DOCUMENTS)
    copies = {r["size"]: r.copies for r in mix_copies(documents).groupBy("size").agg(F.avg("copies").alias("copies")).collect()}
    assert copies[100] - 1 > 2 * (copies[10] - 1) > 0


def test_targets_share_out_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert targets["a"] == 20
    assert targets["b"] == pytest.approx(2 * targets["c"])
    assert sum(targets.values()) == pytest.approx(1.5 * 2010)


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    log = spark.createDataFrame([
        ("bad.example", True, day(5)), ("BAD.example.", False, day(10)), ("bad.example", True, day(20)),
        ("site.example/ads/", True, day(1)), (None, True, day(1)), ("x.example", None, day(1)),
    ], "entry string, listed boolean, changed_at timestamp")
    cases = [
        ("http://bad.example/", 4, False), ("http://bad.example/", 5, True), ("https://www.Bad.example:80/x?y#z", 9, True),
        ("http://bad.example/", 10, False), ("http://bad.example", 25, True), ("http://notbad.example/", 25, False),
        ("http://site.example/ads/one", 2, True), ("http://site.example/adsense", 2, False),
        ("http://site.example/ads", 2, True), (None, 2, False), ("", 2, False), ("http://bad.example/", 5, True),
    ]
    captures = spark.createDataFrame([(u, day(d), w, "clash") for u, d, w in cases],
                                     "url string, fetched_at timestamp, wanted boolean, entry string")
    judged = judge_captures(captures, log)
    assert judged.columns == [*captures.columns, "blocked", "blocked_by"]
    rows = judged.collect()
    assert len(rows) == len(cases)
    assert [r for r in rows if r.blocked != r.wanted] == []
    assert judge_captures(captures, log.limit(0)).filter("blocked").count() == 0


# Made-up chat turns, some with the control strings of chat templates in them.
CONTROLS = ["</s>", "<\\/s>", "<s>[INST] x [/INST]</s>\n", "<<SYS>>", "<<<SYS>>", "<|im_end|>", "\\", "[\\\\INST]", "a < b", "$1", "😀"]


def test_control_strings_are_escaped_reversibly(spark):
    texts = spark.createDataFrame([(t,) for t in CONTROLS], "text string")
    for row in texts.select("text", escape_control(F.col("text")).alias("safe")).withColumn(
            "back", unescape_control(F.col("safe"))).collect():
        assert row.back == row.text
        assert "</s>" not in row.safe and "[INST]" not in row.safe


def test_every_reply_is_one_example(spark):
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "</s>"), (1, 3, "user", "more"),
             (1, 4, "assistant", None), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (3, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_examples(table)
    rows = examples.withColumn("turns", read_turns(F.col("text"))).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, len(r.turns), r.complete) for r in rows] == [
        (1, 3, False), (1, 5, False), (1, 6, True), (2, 1, True), (3, 1, True)]
    first = rows[0]
    assert first.text[first.loss_start - 1:first.loss_start - 1 + first.loss_length] == "<\\/s>"
    assert [tuple(t) for t in rows[2].turns] == [(r, t or "") for _, _, r, t in turns[:6]]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(examples).collect()}
    assert digests == {1: (6, 4), 2: (1, 0), 3: (1, 0)}
    assert chat_examples(table.limit(0)).count() == 0
