"""Removal of passages that an earlier document already has.

A passage is any string of ``LENGTH`` bytes.  Sorting every suffix of every
document would move many times the text, so the work is dealt out by content:

1. Every window of ``LENGTH`` bytes is keyed by the smallest hash of the short
   strings in it.  Equal windows have equal keys, and neighbouring windows
   mostly share one.  Keys that only one document has are dropped.
2. Runs of windows with a key left are sent to the task for that key, and
   their suffixes are sorted.  Equal windows lie together there, and all but
   those of the smallest document id are repeats.
3. The repeats go back to their documents, which lose the bytes they cover.

Texts that are copies as a whole, and equal runs, are told by comparing them;
the suffix sort decides the runs that overlap in part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanwise.llm.shingles import mix, text_batches
from loanwise.llm.suffix_sort import sort_suffixes, words_at
from loanwise.session import bound_python_batches

LENGTH = 50
KEY_BYTES = 16
# About this much text is keyed to one task.
SLICE_BYTES = 20_000_000
# Windows keyed at a time, and windows sorted together.  These are whole keys;
# one key with many more windows is sorted in portions.
KEYED_WINDOWS, SORTED_WINDOWS = 250_000, 500_000
LAST_ID = 2**63 - 1
CUT = T.StructType([
    T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
    T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
])


def window_keys(data: np.ndarray) -> np.ndarray:
    """The key of the window at each position of ``data``."""
    words = words_at(data)
    least = mix(words[:-8] ^ mix(words[8:]))
    reach, wanted = 1, LENGTH - KEY_BYTES + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def key_runs(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: text number, first window, number of windows, key."""
    data = np.frombuffer(b"".join(raw), np.uint8)
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    sizes = np.array([len(r) for r in raw])
    ends = np.cumsum(sizes)
    keys = np.empty(len(data) - LENGTH + 1, np.uint64)
    for at in range(0, len(keys), KEYED_WINDOWS):
        keys[at:at + KEYED_WINDOWS] = window_keys(data[at:at + KEYED_WINDOWS + LENGTH - 1])
    owner = np.repeat(np.arange(len(raw), dtype=np.int32), sizes)[:len(keys)]
    # The last places of a text start no whole window.
    last = np.maximum(ends[:, None] - np.arange(1, LENGTH), (ends - sizes)[:, None])[sizes > 0]
    inside = np.ones(len(keys), dtype=bool)
    inside[last[last < len(keys)]] = False
    change = np.flatnonzero((keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])) + 1
    first = np.append(0, change)
    count = np.diff(np.append(first, len(keys)))
    kept = inside[first]
    first, count = first[kept], count[kept]
    return owner[first], first - (ends - sizes)[owner[first]], count, keys[first]


def _encoded(texts: pd.Series) -> Iterator[tuple[int, int, list[bytes]]]:
    texts = texts.fillna("").tolist()
    for low, high in text_batches(texts):
        yield low, high, [t.encode("utf-8", "replace") for t in texts[low:high]]


def _by_slice(keys: np.ndarray, slices: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each slice, in their own order."""
    slot = (keys >> np.uint64(32)) % np.uint64(slices)
    order = np.argsort(slot, kind="stable")
    edges = np.searchsorted(slot[order], np.arange(slices + 1))
    for s in range(slices):
        if edges[s] < edges[s + 1]:
            yield s, order[edges[s]:edges[s + 1]]


def _grouped(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else []
    for low, high in zip(edges, [*edges[1:], len(keys)], strict=True):
        yield keys[order[low]], *(c[order[low:high]] for c in columns)


def _packed(rows: np.ndarray, values: np.ndarray, packs: int) -> pd.DataFrame:
    """Values by row, as one table row for each of ``packs`` groups of rows."""
    found = [(p, rows[at].tobytes(), values[at].tobytes()) for p, at in _by_slice(rows.view(np.uint64), packs)]
    return pd.DataFrame(found, columns=["pack", "rows", "values"])


def _per_row(packed: DataFrame, width: int) -> DataFrame:
    """``(row, values)``: each row's values, ``width`` bytes apiece, from all packs."""

    def unpack(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(group["rows"]), np.int64)
        values = np.frombuffer(b"".join(group["values"]), f"V{width}")
        return pd.DataFrame([(r, v.tobytes()) for r, v in _grouped(rows, values)], columns=["row", "values"])

    return packed.groupBy("pack").applyInPandas(unpack, "row long, values binary")


def _portions(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray | slice]:
    """The windows at ``at`` in portions to sort one by one; equal windows are in the same one."""
    if len(at) <= 2 * SORTED_WINDOWS:
        yield slice(None)
        return
    ends = mix(words_at(data, at) ^ mix(words_at(data, at + LENGTH // 2) ^ mix(words_at(data, at + LENGTH - 8))))
    for _, portion in _by_slice(ends, 1 + len(at) // SORTED_WINDOWS):
        yield portion


def repeated_windows(segments: list[bytes], keys: np.ndarray, owners: np.ndarray) -> list[tuple[int, int, int]]:
    """``(segment, first byte, end)`` of the windows that a smaller owner's segment also has.

    Segments are distinct; ``owners`` has the smallest id that has each.
    """
    found = []
    order = np.argsort(keys, kind="stable")
    key_starts = np.flatnonzero(np.append(True, np.diff(keys[order].astype(np.int64)) != 0))
    key_sizes = np.diff(np.append(key_starts, len(order)))
    order = order[np.repeat(key_sizes > 1, key_sizes)]
    windows = np.array([len(segments[i]) - LENGTH + 1 for i in order], dtype=np.int64)
    held = np.cumsum(windows)
    low = 0
    while low < len(order):
        high = max(low + 1, np.searchsorted(held, held[low] - windows[low] + SORTED_WINDOWS))
        while high < len(order) and keys[order[high]] == keys[order[high - 1]]:
            high += 1
        chosen, counts = order[low:high], windows[low:high]
        data = np.frombuffer(b"".join(segments[i] for i in chosen), np.uint8)
        before = np.cumsum(counts) - counts
        segment = np.repeat(np.arange(len(chosen)), counts)
        inner = np.arange(counts.sum()) - before[segment]
        at = inner + (before + np.arange(len(chosen)) * (LENGTH - 1))[segment]
        owner = owners[chosen][segment]
        least = np.empty_like(owner)
        for portion in _portions(data, at):
            sort, new = sort_suffixes(data, at[portion], LENGTH)
            own = owner[portion][sort]
            first = np.empty_like(own)
            first[sort] = np.minimum.reduceat(own, np.flatnonzero(new))[np.cumsum(new) - 1]
            least[portion] = first
        hit = np.flatnonzero(least < owner)
        if len(hit):
            breaks = np.append(True, (np.diff(hit) > 1) | (np.diff(segment[hit]) > 0))
            first, last = hit[breaks], hit[np.append(breaks[1:], True)]
            found += zip(chosen[segment[first]].tolist(), inner[first].tolist(), (inner[last] + LENGTH).tolist(),
                         strict=True)
        low = high
    return found


def repeated_spans(rows: DataFrame, slices: int) -> DataFrame:
    """``(row, values, copy)``: where the rows with ``(row, doc_id, text)`` repeat earlier documents.

    ``values`` are packed pairs of 32-bit byte positions, which may overlap;
    ``copy`` marks a text that is repeated as a whole.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = batch["row"].to_numpy()
            for low, _, raw in _encoded(batch["text"]):
                owner, _, _, key = key_runs(raw)
                yield pd.DataFrame(
                    [(s, key[at].tobytes(), names[low + owner[at]].tobytes()) for s, at in _by_slice(key, slices)],
                    columns=["slice", "keys", "rows"])

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        key = np.frombuffer(b"".join(group["keys"]), np.uint64)
        row = np.frombuffer(b"".join(group["rows"]), np.int64)
        order = np.argsort(key, kind="stable")
        key, row = key[order], row[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        several = np.minimum.reduceat(row, starts) != np.maximum.reduceat(row, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(key))))
        return _packed(row[kept], key[kept], slices)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, ids = batch["row"].to_numpy(), batch["doc_id"].fillna(LAST_ID).to_numpy(np.int64)
            for low, high, raw in _encoded(batch["text"]):
                owner, first, count, key = key_runs(raw)
                wanted = np.frombuffer(b"".join(batch["values"].iloc[low:high]), np.uint64)
                kept = np.isin(key, wanted)
                owner, first, count, key = owner[kept], first[kept], count[kept], key[kept]
                out = []
                for s, at in _by_slice(key, slices):
                    # Each batch sends a segment once, with all who have it.
                    texts: dict[bytes, int] = {}
                    places = zip(owner[at].tolist(), first[at].tolist(), count[at].tolist(), strict=True)
                    which = [texts.setdefault(raw[o][f:f + n + LENGTH - 1], len(texts)) for o, f, n in places]
                    which = np.array(which, np.int32)
                    text_keys = np.zeros(len(texts), np.uint64)
                    text_keys[which] = key[at]
                    lengths = np.fromiter(map(len, texts), np.int32, len(texts))
                    out.append((s, b"".join(texts), lengths.tobytes(), text_keys.tobytes(), which.tobytes(),
                                ids[low + owner[at]].tobytes(), names[low + owner[at]].tobytes(),
                                first[at].astype(np.int32).tobytes()))
                yield pd.DataFrame(out, columns=["slice", "texts", "lengths", "keys", "which", "ids", "rows", "starts"])

    def repeats(group: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        which, keys = [], []
        for r in group.itertuples():
            lengths = np.frombuffer(r.lengths, np.int32)
            ends = np.cumsum(lengths, dtype=np.int64)
            own = []
            for end, length, key in zip(ends.tolist(), lengths.tolist(), np.frombuffer(r.keys, np.uint64), strict=True):
                number = known.setdefault(r.texts[end - length:end], len(known))
                if number == len(keys):
                    keys.append(key)
                own.append(number)
            which.append(np.array(own, np.int64)[np.frombuffer(r.which, np.int32)])
        which = np.concatenate(which)
        ids, row = (np.frombuffer(b"".join(group[c]), np.int64) for c in ("ids", "rows"))
        start = np.frombuffer(b"".join(group["starts"]), np.int32).astype(np.int64)
        texts = list(known)
        owners = np.full(len(texts), LAST_ID)
        np.minimum.at(owners, which, ids)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        later = ids > owners[which]
        spans = [np.column_stack([row, start, start + lengths[which]])[later]]
        found = np.array(repeated_windows(texts, np.array(keys, np.uint64), owners), np.int64).reshape(-1, 3)
        if len(found):
            first = np.flatnonzero(~later)
            first = first[np.argsort(which[first], kind="stable")]
            low = np.searchsorted(which[first], found[:, 0])
            each = np.searchsorted(which[first], found[:, 0], side="right") - low
            part = np.repeat(np.arange(len(found)), each)
            holder = first[np.arange(len(part)) - np.repeat(np.cumsum(each) - each, each) + low[part]]
            spans.append(np.column_stack([row[holder], start[holder] + found[part, 1], start[holder] + found[part, 2]]))
        spans = np.concatenate(spans)
        return _packed(spans[:, 0].copy(), spans[:, 1:].astype(np.int32), slices)

    packed = "pack int, rows binary, values binary"
    copies = later_copies(rows)
    others = rows.join(copies, "row", "left").filter("copy IS NULL").drop("copy")
    common = _per_row(
        others.mapInPandas(keys, "slice int, keys binary, rows binary").groupBy("slice").applyInPandas(shared, packed), 8)
    spans = _per_row(
        others.join(common, "row", "left").filter("values IS NOT NULL")
        .mapInPandas(segments, "slice int, texts binary, lengths binary, keys binary, which binary, "
                               "ids binary, rows binary, starts binary")
        .groupBy("slice").applyInPandas(repeats, packed), 8)
    whole = copies.select("row", F.lit(None).cast("binary").alias("values"), "copy")
    return spans.withColumn("copy", F.lit(None).cast("boolean")).unionByName(whole)


def later_copies(rows: DataFrame) -> DataFrame:
    """``(row, copy)`` of texts of ``LENGTH`` bytes or more that a smaller id has word for word.

    Nothing is left of them, and what they could cover elsewhere the first
    copy covers too, so they need no search.
    """
    ids = F.coalesce("doc_id", F.lit(LAST_ID))
    digests = rows.filter(F.octet_length("text") >= LENGTH).select("row", ids.alias("id"), F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return (digests.join(first, "digest").filter("id > first")
            .select("row", F.lit(True).alias("copy")).distinct())


@F.pandas_udf(CUT)
def cut_spans(texts: pd.Series, spans: pd.Series, copies: pd.Series) -> pd.DataFrame:
    """What is left of each text's bytes without its spans; nothing of a copy."""
    out = []
    for text, found, copy in zip(texts, spans, copies, strict=True):
        raw = (text or "").encode("utf-8", "replace")
        if copy:
            out.append((b"", len(raw), len(raw), 1))
        elif found:
            edges = np.zeros(len(raw) + 1, np.int32)
            start, end = np.frombuffer(found, np.int32).reshape(-1, 2).T
            np.add.at(edges, start, 1)
            np.add.at(edges, end, -1)
            gone = np.cumsum(edges)[:-1] > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()), runs))
        else:
            out.append((raw, len(raw), 0, 0))
    return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])


# A filter on the result would otherwise cut every text again, in a second Python worker for each task.
cut_spans = cut_spans.asNondeterministic()


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``(document, cut)`` for every row: the row itself and what is left of its text.

    Reads ``doc_id`` and ``text``; a null text is empty.  Every byte covered by
    a string of ``LENGTH`` UTF-8 bytes that also starts in a document with a
    smaller id is removed, judged on the texts as given.  ``cut`` has ``kept``
    (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.  Rows of one
    id never repeat each other; a null id counts as the largest.

    Where ``documents`` has no other columns, its texts are shuffled once and
    both joins read that shuffle.
    """
    bound_python_batches(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    covered = repeated_spans(rows, 1 + size // SLICE_BYTES)
    if set(documents.columns) - {"doc_id", "text"}:
        rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
        text = F.col("document.text")
    else:
        text = F.col("text")
    joined = rows.join(covered, "row", "left").withColumn("cut", cut_spans(text, "values", F.coalesce("copy", F.lit(False))))
    return joined.select("document" if "document" in rows.columns else F.struct("doc_id", "text").alias("document"), "cut")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents without the passages that earlier ones have.

    ``text`` and, if there is one, ``n_chars`` follow what is left.  A
    character cut in half is dropped, and so is a document with nothing left.
    """
    cut = cut_repeats(documents).filter("cut.n_removed = 0 OR cut.n_removed < cut.n_bytes")
    left = F.regexp_replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), "\ufffd", "")
    text = F.when(F.col("cut.n_removed") == 0, F.col("document.text")).otherwise(left)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[changed[c].alias(c) if c in changed else F.col(f"document.`{c}`") for c in documents.columns])


def repeated_text_query(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without passages from earlier ones."""
    cut = cut_repeats(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"))
    return cut.select("document.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                      F.sha2("cut.kept", 256).alias("kept_sha256"))
