"""The filter audit against running every order of the filters over the documents."""

import itertools
import re

from pyspark.sql import functions as F

from loanwise.llm import filter_audit
from loanwise.llm.filter_audit import audit_filters, term_matrix, word_totals

SCHEMA = "doc_id long, text string, source string, part string, failed string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    long = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "  \t\n", long, long, long + " $", long.upper(), "same " * 70, "Same same " * 40, "a\x0bb\x0cc\x1cd\x85e\xa0f",
             "É" * 60, long + "\r\nÄß 漢字 |", "x" * 100_000, long, "one & two", "ABC " * 60]
    sources = ["s", None, "", "t"]
    rows = [(i * 7 % 16, text, sources[i % 4], "an extra column", "") for i, text in enumerate(texts)]
    return rows + [(None, long, "s", "no id", ""), (None, long, "s", "no id", "")]


def _plain(rows, good, toxic):
    seen, judged = {}, []
    for i, text, *_ in rows:
        i = 2**63 - 1 if i is None else i
        seen[text or ""] = min(i, seen.get(text or "", i))
    for i, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "E": seen[text] < (2**63 - 1 if i is None else i)}
        judged.append((source or "", {f for f in fails if fails[f]}, i in good, i in toxic))
    for part in {j[0] for j in judged}:
        own, total, steps = [j for j in judged if j[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [j for j in left if f in j[1]], [j for j in left if f not in j[1]]
                total[f] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(f in j[1] for j in own) - len(gone),
                              sum(j[1] == {f} for j in own), sum(j[2] for j in gone), sum(j[3] for j in gone)))
        yield from ((*s, total[s[1][s[2] - 1]]) for s in steps)


def test_every_order_matches_running_it(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SLOT_WORDS", 20)
    documents = spark.createDataFrame(_rows(), SCHEMA)
    labels = spark.createDataFrame([(0, 1, 0), (7, 1, None), (5, 0, 1), (5, 1, 0), (None, 1, 1), (900, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in audit_filters(documents, labels).collect()]
    assert sorted(found) == sorted(_plain(_rows(), {0, 7, 5}, {5}))
    assert audit_filters(documents.limit(0), labels).count() == 0


def test_a_word_has_one_column_in_all_shards(spark):
    documents = spark.createDataFrame([(1, "a b a", "p"), (2, "b c", "p"), (3, None, "p")], "doc_id long, text string, part string")
    matrix = term_matrix(documents.repartition(3, "doc_id"))
    entries = matrix.select("documents", "starts", "columns", "counts").collect()
    found = {}
    for shard in entries:
        starts, columns, counts = (memoryview(bytes(shard[c])).cast(kind).tolist()
                                   for c, kind in (("starts", "i"), ("columns", "q"), ("counts", "i")))
        for i, d in enumerate(shard.documents):
            found[d.doc_id] = dict(zip(columns[starts[i]:starts[i + 1]], counts[starts[i]:starts[i + 1]], strict=True))
    assert sorted(found[1].values()) == [1, 2] and found[3] == {}
    shared = set(found[1]) & set(found[2])
    assert len(shared) == 1 and found[1][shared.pop()] == 1
    totals = {r.doc_id: (r.words, r.distinct_words) for r in word_totals(matrix).select(F.col("*")).collect()}
    assert totals == {1: (3, 2), 2: (2, 2), 3: (0, 0)}
