"""What each of several document filters removes, in every order they can run in.

Word counts come from a sparse document-term matrix.  Texts are split into
words in shards of rows, each with a dictionary of its own.  The shards'
dictionaries are then numbered together, so a word has the same column in
every shard, and the shards are kept as compressed sparse rows.  A document's
number of words is its row's sum, and its number of distinct words is its
row's number of entries.

A document's failures form a small bit mask.  Everything the audit reports
follows from the number of documents with each mask, so no order of the
filters reads the documents again.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.llm.storage import stored

# About this many characters of text make a shard of the matrix.
SHARD_CHARS = 4_000_000
# About so many words of the shards' dictionaries are numbered together.
SLOT_WORDS = 500_000
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#$%&*|")] = True

DOCUMENT = "struct<doc_id: bigint, part: string, digest: binary, chars: bigint, capitals: bigint, symbols: bigint>"


def _text_ranges(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``SHARD_CHARS``; a longer text has its own."""
    first, held = 0, 0
    for at, text in enumerate(texts):
        if at > first and held + len(text) > SHARD_CHARS:
            yield first, at
            first, held = at, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def _counts(places: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(places, edges))


def _thin(numbers: np.ndarray) -> bytes:
    """32-bit integers as their differences, low bytes first, which compresses well."""
    return np.diff(numbers.astype("<i4"), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _thick(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4")
    return np.cumsum(steps, dtype=np.int32)


def _local_shard(texts: list[str]) -> tuple[dict, dict]:
    """The matrix of some texts with columns of its own, and their character counts.

    The columns are in the order of the words' hashes.
    """
    raw = [text.encode("utf-8", "replace") for text in texts]
    # Without arguments, bytes are split at runs of the six ASCII white space characters.
    split = [r.split() for r in raw]
    seen: dict[bytes, int] = defaultdict(itertools.count().__next__)
    total = sum(map(len, split))
    column = np.fromiter(map(seen.__getitem__, itertools.chain.from_iterable(split)), np.int64, total)
    words = list(seen)
    order = np.argsort(np.fromiter(map(crc32, words), np.int64, len(words)), kind="stable")
    column = np.argsort(order)[column]
    row = np.repeat(np.arange(len(split)), [len(own) for own in split])
    entries, counts = np.unique(row * max(len(words), 1) + column, return_counts=True)
    row, column = np.divmod(entries, max(len(words), 1))
    data, edges = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    matrix = {
        "words": b" ".join([words[i] for i in order]), "word_count": len(words),
        "starts": _thin(np.searchsorted(row, np.arange(len(split) + 1))), "columns": _thin(column), "counts": _thin(counts),
    }
    letters = {"capitals": _counts(np.flatnonzero((data >= 65) & (data <= 90)), edges),
               "symbols": _counts(np.flatnonzero(SYMBOL[data]), edges), "digest": [md5(r).digest() for r in raw]}
    return matrix, letters


def term_matrix(documents: DataFrame) -> DataFrame:
    """``(shard, documents, starts, columns, counts)``: the document-term matrix in shards of rows.

    Reads ``doc_id``, ``part`` and ``text``; a null text is empty.  Row ``i``
    of a shard has the entries ``starts[i]`` to ``starts[i + 1]`` of
    ``columns`` (64-bit word numbers, the same in all shards) and ``counts``
    (32-bit), all packed as little-endian integers.  ``documents`` describes
    the shard's rows: id, part, digest, and numbers of characters, of capitals
    A to Z and of symbols.  Words are runs of characters other than ASCII
    white space; their case counts.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for low, high in _text_ranges(texts):
                matrix, letters = _local_shard(texts[low:high])
                ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"].iloc[low:high]]
                rows = [dict(doc_id=i, part=p, digest=d, chars=len(t), capitals=int(c), symbols=int(s)) for i, p, d, t, c, s in zip(
                    ids, batch["part"].iloc[low:high], letters["digest"], texts[low:high], letters["capitals"],
                    letters["symbols"], strict=True)]
                yield pd.DataFrame([{"shard": number, "documents": rows, **matrix}])
                number += 1

    shard = f"shard long, documents array<{DOCUMENT}>, starts binary, columns binary, counts binary"
    local = stored(
        documents.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "part", "text").mapInPandas(
            build, f"{shard}, words binary, word_count long"), "term-shards")
    slots = 1 + (local.agg(F.sum("word_count")).first()[0] or 0) // SLOT_WORDS
    numbers = column_numbers(local.select("shard", "words"), slots)

    def number_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                known = np.frombuffer(b"".join([] if r.numbers is None else r.numbers), "<i8")
                starts, columns, counts = map(_thick, (r.starts, r.columns, r.counts))
                yield pd.DataFrame([{"shard": r.shard, "documents": r.documents, "starts": starts.tobytes(),
                                     "columns": known[columns].tobytes(), "counts": counts.tobytes()}])

    return local.drop("words", "word_count").join(numbers, "shard", "left").mapInPandas(number_columns, shard)


def column_numbers(dictionaries: DataFrame, slots: int) -> DataFrame:
    """``(shard, numbers)``: packed 64-bit numbers of each shard's words, in their order.

    Words are dealt into ``slots`` by their hash.  A slot numbers its distinct
    words in sorted order, so a task that runs again gives the same numbers.
    The slots take turns, which leaves few gaps.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, joined in zip(batch["shard"], batch["words"], strict=True):
                words = joined.split()
                edges = [bisect_left(words, -(-(s << 32) // slots), key=crc32) for s in range(slots)] + [len(words)]
                rows = [(shard, s, b" ".join(words[edges[s]:edges[s + 1]])) for s in range(slots) if edges[s] < edges[s + 1]]
                yield pd.DataFrame(rows, columns=["shard", "slot", "words"])

    def number(group: pd.DataFrame) -> pd.DataFrame:
        known = sorted(set().union(*(words.split() for words in group["words"])))
        places = dict(zip(known, range(int(group["slot"].iloc[0]), len(known) * slots + slots, slots), strict=False))
        packed = [np.array([places[w] for w in words.split()], "<i8").tobytes() for words in group["words"]]
        return pd.DataFrame({"shard": group["shard"], "slot": group["slot"], "numbers": packed})

    dealt = dictionaries.mapInPandas(deal, "shard long, slot long, words binary")
    numbered = dealt.groupBy("slot").applyInPandas(number, "shard long, slot long, numbers binary")
    return numbered.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("slot", "numbers")))["numbers"].alias("numbers"))


def word_totals(matrix: DataFrame) -> DataFrame:
    """The matrix's documents with ``words`` (the row sum) and ``distinct_words`` (the row's entries)."""

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for starts, counts in zip(batch["starts"], batch["counts"], strict=True):
                starts = np.frombuffer(starts, "<i4")
                sums = np.append(0, np.cumsum(np.frombuffer(counts, "<i4"), dtype=np.int64))
                found.append([dict(words=int(w), distinct_words=int(d)) for w, d in zip(
                    np.diff(sums[starts]), np.diff(starts), strict=True)])
            yield pd.DataFrame({"documents": batch["documents"], "totals": found})

    rows = matrix.select("documents", "starts", "counts").mapInPandas(
        totals, f"documents array<{DOCUMENT}>, totals array<struct<words: bigint, distinct_words: bigint>>")
    return rows.select(F.inline(F.arrays_zip("documents", "totals"))).select("documents.*", "totals.*")


def failed_filters(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` of every row; bit ``i`` of ``failed`` is set if it fails filter ``i``.

    The filters: A, fewer than ``LEAST_WORDS`` words; B, under
    ``LEAST_DISTINCT`` % of the words are distinct; C, over ``MOST_CAPITALS`` %
    of the characters are capitals A to Z; D, one of ``#$%&*|`` occurs; E, a
    smaller id has the same text.  Reads the columns of ``term_matrix``.  Rows
    without an id count as the last ones and all but themselves precede them.
    """
    totals = stored(word_totals(term_matrix(documents)), "word-totals")
    last = F.coalesce("doc_id", F.lit(2**63 - 1))
    copied = (
        totals.groupBy("digest").agg(F.min(last).alias("first"), F.max(last).alias("last"))
        .filter("first < last").select("digest", "first")
    )
    fails = [
        F.col("words") < LEAST_WORDS,
        100 * F.col("distinct_words") < LEAST_DISTINCT * F.col("words"),
        100 * F.col("capitals") > MOST_CAPITALS * F.col("chars"),
        F.col("symbols") > 0,
        F.coalesce(last > F.col("first"), F.lit(False)),
    ]
    mask = sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))
    return totals.join(copied, "digest", "left").select("doc_id", "part", mask.alias("failed"))


def audit_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per ``part``, order of the filters and step, from ``(part, failed, good, toxic)`` rows.

    ``failed`` is a bit mask over ``filters``; ``good`` and ``toxic`` are
    booleans, where null is false.  See ``audit_filters`` for the columns.
    """
    masks = failed.groupBy("part", "failed").agg(
        F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # At most one entry for each of the masks.
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("failed", "rows", "good", "toxic")).alias("masks"))

    bits = np.arange(1 << len(filters))
    steps, removes = [], []
    kept, redundant, unique = [], [], []
    for order in itertools.permutations(range(len(filters))):
        before = 0
        for step, f in enumerate(order, 1):
            fails, gone = bits >> f & 1 > 0, bits & before > 0
            before |= 1 << f
            steps.append(("".join(filters[i] for i in order), step, f))
            removes.append(fails & ~gone)
            redundant.append(fails & gone)
            kept.append(bits & before == 0)
            unique.append(bits == 1 << f)
    names, numbers, filter_of = (np.array(c) for c in zip(*steps, strict=True))
    removes, kept, redundant, unique = (np.array(m, np.int64) for m in (removes, kept, redundant, unique))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, entries in zip(batch["part"], batch["masks"], strict=True):
                rows, good, toxic = np.zeros((3, len(bits)), np.int64)
                for e in entries:
                    rows[e["failed"]], good[e["failed"]], toxic[e["failed"]] = e["rows"], e["good"], e["toxic"]
                removed = removes @ rows
                shares = np.array([removed[filter_of == f].sum() for f in range(len(filters))])
                yield pd.DataFrame({
                    "part": part, "filter_order": names, "step": numbers, "kept": kept @ rows, "removed": removed,
                    "redundant": redundant @ rows, "unique_fails": unique @ rows, "good_lost": removes @ good,
                    "toxic_lost": removes @ toxic, "shapley": shares[filter_of]})

    return parts.mapInPandas(
        report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How the five filters of ``failed_filters`` interact, for each ``source``.

    One row per ``part`` (a source; null becomes an empty string), order of
    the filters and step.  Of the part's documents, ``kept`` are left after
    the step, ``removed`` go there, ``redundant`` fail its filter but had gone
    before, and ``unique_fails`` fail no other filter.  ``good_lost`` and
    ``toxic_lost`` are those removed that ``labels`` marks with ``quality`` or
    ``toxic`` 1 in any of their rows.  ``shapley`` sums what the step's filter
    removes over all orders.  No documents give no rows.
    """
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(failed_filters(texts).join(marks, "doc_id", "left"))


def filter_audit_query(spark: SparkSession, location: str) -> DataFrame:
    """The interaction of five filters over all documents, by source."""
    return audit_filters(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/labels.parquet"))
