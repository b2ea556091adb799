"""Near-duplicate documents by Order MinHash and banded alignment.

Each sketch of a document takes the few smallest of its hashed word runs,
where the second occurrence of a run counts as another run, and keeps them in
text order.  Two documents share a sketch only if they share these runs in the
same order, so sketches follow edit similarity rather than set overlap.
Documents that share a sketch are compared by aligning their runs, unless
others already link them or a bound shows that they differ too much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwise.llm.shingles import mix, shingle_hashes, text_batches
from loanwise.llm.storage import stored
from loanwise.operators.components import connected_components
from loanwise.session import bound_python_batches

SIMILARITY = 0.8
# (sketches, runs in a sketch, fewest and most runs of the texts that get them).  Long
# texts that only share a passage seldom share a sketch of five runs; short texts may
# have fewer runs than that.  Texts similar enough to link have one of the kinds in common.
SKETCH_KINDS = ((16, 3, 1, 20), (24, 5, 16, 2**62))
# A sketch first looks at about so many of a text's smallest runs.
LOOKED_AT = 14
SIGNATURE_WORDS = 16
# Texts are sketched together up to about this many characters; hashing takes some 40 times as much memory.
SKETCHED_CHARS = 500_000
# Up to so many ids of texts to compare are broadcast, so that only those texts are shuffled.
BROADCAST_IDS = 1_000_000
# Texts of one sketch are paired in blocks of about this many.
BLOCK_TEXTS = 8000


def _starts(owner: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))


def occurrence_labelled(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The runs hashed with their number among equal runs of the same text."""
    order = np.lexsort((runs, owner))
    first = np.append(True, (runs[order][1:] != runs[order][:-1]) | (owner[order][1:] != owner[order][:-1]))
    place = np.arange(len(runs))
    occurrence = np.empty(len(runs), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mix(runs + occurrence * np.uint64(0xD1342543DE82EF95))


def order_sketches(labelled: np.ndarray, owner: np.ndarray, sketches: int, kept: int) -> np.ndarray:
    """One row of sketch hashes for each text that ``owner`` names, in order."""
    starts = _starts(owner)
    counts = np.diff(np.append(starts, len(labelled)))
    text = np.repeat(np.arange(len(starts)), counts)
    found = np.zeros((len(starts), sketches), dtype=np.uint64)
    low = np.minimum(LOOKED_AT / counts, 1) * (2**64 - 2048)
    low = np.repeat(np.where(counts <= LOOKED_AT, np.uint64(2**64 - 1), low.astype(np.uint64)), counts)
    wanted = np.minimum(counts, kept)
    for s in range(sketches):
        rank = mix(labelled ^ mix(np.full(1, (s + 1) * 64 + kept, dtype=np.uint64)))
        near = rank <= low
        short = np.add.reduceat(near, starts, dtype=np.int64) < wanted
        if short.any():
            near |= np.repeat(short, counts)
        near = np.flatnonzero(near)
        near = near[np.lexsort((rank[near], text[near]))]
        chosen = near[np.arange(len(near)) - np.searchsorted(text[near], text[near]) < kept]
        chosen.sort()
        place = np.arange(len(chosen)) - np.searchsorted(text[chosen], text[chosen])
        found[:, s] = np.uint64(s * 64 + kept)
        for i in range(kept):
            at = chosen[place == i]
            found[text[at], s] = mix(found[text[at], s] * np.uint64(31) + labelled[at])
    return found


def run_signatures(labelled: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One row of ``SIGNATURE_WORDS`` integers for each text that ``owner`` names, in order.

    Every labelled run flips one bit of its text's row, so the rows of two texts
    differ in at most as many bits as there are runs that only one of them has.
    """
    starts = _starts(owner)
    word, bit = (labelled >> np.uint64(6)) % np.uint64(SIGNATURE_WORDS), np.uint64(1) << (labelled & np.uint64(63))
    return np.column_stack([
        np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), starts) for w in range(SIGNATURE_WORDS)])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs matched in order, as a share of all runs of either text.

    Pairs that can't reach ``least`` give 0.  Others are aligned inside the
    band that such a similarity allows, after the common start and end.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    needed = least * (len(a) + len(b)) / (1 + least)
    if min(len(a), len(b)) < needed - 1e-9 or np.isin(a, b).sum() < needed - 1e-9:
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = differ[0] if len(differ) else short
    differ = np.flatnonzero(a[::-1][:short - head] != b[::-1][:short - head])
    tail = differ[0] if len(differ) else short - head
    matched = head + tail + _common(a[head:len(a) - tail], b[head:len(b) - tail], int(len(a) + len(b) - 2 * needed) + 1)
    similarity = matched / (len(a) + len(b) - matched)
    return similarity if similarity >= least - 1e-12 else 0.0


def _common(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The longest common subsequence whose matched positions differ by at most ``band``."""
    best = np.zeros(len(b) + 1, dtype=np.int64)
    for i, run in enumerate(a):
        low, high = max(0, i - band), min(len(b), i + band + 1)
        if low >= high:
            break
        through = np.where(b[low:high] == run, best[low:high] + 1, best[low + 1:high + 1])
        best[low + 1:high + 1] = np.maximum(np.maximum.accumulate(through), best[low])
        best[high + 1:high + 2] = best[high]
    return int(best.max(initial=0))


def document_sketches(documents: DataFrame) -> DataFrame:
    """``(id, digest, runs, sketches, signature)``: a digest of each text's words, its size, and hashes of its runs."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for low, high in text_batches(texts, SKETCHED_CHARS):
                runs, owner = shingle_hashes(texts[low:high])
                rows: list = [None] * (high - low)
                signatures: list = [None] * (high - low)
                sizes = np.bincount(owner, minlength=high - low)
                if len(runs):
                    runs = occurrence_labelled(runs, owner)
                    for at, bits in zip(np.unique(owner), run_signatures(runs, owner).view(np.int64), strict=True):
                        rows[at], signatures[at] = [], bits
                for sketches, kept, fewest, most in SKETCH_KINDS:
                    own = (sizes[owner] >= fewest) & (sizes[owner] <= most)
                    if own.any():
                        found = order_sketches(runs[own], owner[own], sketches, kept).view(np.int64)
                        for at, sketch in zip(np.unique(owner[own]), found, strict=True):
                            rows[at].extend(sketch.tolist())
                digest = [hashlib.md5(" ".join(t.lower().split()).encode("utf-8", "replace")).digest()
                          for t in texts[low:high]]
                yield pd.DataFrame({"id": batch["id"].to_numpy()[low:high], "digest": digest,
                                    "runs": sizes, "sketches": rows,
                                    "signature": signatures})

    return documents.select("id", "text").mapInPandas(
        sketch, "id long, digest binary, runs long, sketches array<long>, signature array<long>")


def first_pairs(shared: DataFrame) -> DataFrame:
    """``(a, b)``: the hub of each of a text's sketches, and its neighbour there, with the text.

    The hub is the text whose own sketches have the most texts.  Among edited
    copies that is the original: each edit takes a copy out of some of the
    sketches that most others have.
    """
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weights, "id").groupBy("sketch").agg(F.max(F.struct("weight", "id"))["id"].alias("hub"))
    neighbour = F.lag("id").over(Window.partitionBy("sketch").orderBy("runs", "id"))
    return (
        shared.withColumn("near", neighbour).join(hubs, "sketch")
        .select(F.col("id").alias("b"), F.explode(F.array("hub", "near")).alias("a"))
        .filter("a <> b").distinct()
    )


def open_pairs(shared: DataFrame, classes: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """``(a, b)``: all texts that share a sketch, are in different classes and could be similar.

    Pairs are left out only if their sizes or signatures prove a similarity
    below ``least``.  The texts of a sketch are dealt into blocks, and each
    pair of blocks is a key of its own, so no task pairs a whole large sketch.
    """
    placed = shared.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    mixed = placed.groupBy("sketch").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    texts = stored(
        placed.join(mixed.filter("low < high").select("sketch"), "sketch").join(signatures, "id")
        .select("sketch", "id", "runs", "class_id", "signature", blocks.alias("blocks"),
                F.pmod(F.xxhash64("id"), blocks).alias("block")),
        "open-texts")
    a = texts.withColumn("low", F.col("block")).withColumn("high", F.explode(F.expr("sequence(block, blocks - 1)")))
    b = texts.withColumn("high", F.col("block")).withColumn("low", F.explode(F.expr("sequence(0L, block)")))
    apart = " + ".join(f"bit_count(a.signature[{w}] ^ b.signature[{w}])" for w in range(SIGNATURE_WORDS))
    return (
        a.alias("a").join(b.alias("b"), (F.col("a.sketch") == F.col("b.sketch")) & (F.col("a.low") == F.col("b.low"))
                          & (F.col("a.high") == F.col("b.high")) & (F.col("a.class_id") != F.col("b.class_id"))
                          & F.expr("a.low < a.high OR a.id < b.id")
                          & (F.least("a.runs", "b.runs") >= F.greatest("a.runs", "b.runs") * least - 1e-6)
                          & (F.expr(apart) <= (F.col("a.runs") + F.col("b.runs")) * ((1 - least) / (1 + least)) + 1e-6))
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    )


def similar_pairs(named: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs (a, b)`` whose texts align to a similarity of ``least``.

    A text ``a`` may have very many partners.  It is joined last, so it isn't
    copied for each of them before the shuffle.
    """
    pairs = stored(pairs, "candidates")
    asked = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    if asked.count() <= BROADCAST_IDS:
        asked = F.broadcast(asked)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
                runs, owner = shingle_hashes([a, b])
                similar.append(aligned_similarity(runs[owner == 0], runs[owner == 1], least) > 0)
            yield batch.loc[similar, ["a", "b"]]

    compared = stored(named.join(asked, "id").select("id", "text"), "compared-texts")
    return stored(
        pairs.join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .mapInPandas(align, "a long, b long"), "similar-pairs")


def duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` for every row; near-duplicates share the smallest id of their class.

    Reads ``doc_id`` and ``text``.  Texts are the same if their lower-cased
    words are; a null text is empty, and all empty texts are copies.  Texts
    link if their runs of five words align to a similarity of ``least``, and
    classes are the connected components of the links.  A row without an id
    takes a hash of its text for one.

    Copies are reduced to one text first.  Each text is then compared with the
    hub of each of its sketches and with its neighbour there, which links most
    of a large class in proportion to its size, not to its square.  All texts
    that share a sketch and are still in different classes are compared next.
    """
    bound_python_batches(documents.sparkSession)
    named = documents.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("id"), "text")
    sketched = stored(document_sketches(named), "sketches")
    texts = sketched.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("runs").alias("runs"), F.min("sketches").alias("sketches"))
    members = stored(
        texts.filter("runs > 0").select(F.col("first").alias("id"), "runs", F.explode("sketches").alias("sketch")),
        "sketch-members")
    sizes = members.groupBy("sketch").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(members.join(sizes, "sketch"), "shared-sketches")
    classes = connected_components(similar_pairs(named, first_pairs(shared), least))
    signatures = sketched.select("id", "signature").distinct()
    more = similar_pairs(named, open_pairs(shared, classes, signatures, least), least)
    if not more.isEmpty():
        classes = connected_components(more.unionByName(classes.select(F.col("id").alias("a"), F.col("class_id").alias("b"))))
    joined = classes.withColumnRenamed("id", "first")
    of_text = texts.select("digest", "first").join(joined, "first", "left").select(
        "digest", F.coalesce("class_id", "first").alias("class_id"))
    return sketched.join(of_text, "digest").select(F.col("id").alias("doc_id"), "class_id")


def keep_one_per_class(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the smallest id stays."""
    classes = duplicate_classes(documents, least)
    firsts = classes.filter("doc_id = class_id").select(F.col("doc_id").alias("first")).distinct()
    named = documents.select(F.struct("*").alias("document"))
    own_id = F.coalesce("document.doc_id", F.xxhash64("document.text"))
    # Rows repeated under one id are copies too; different texts under one id are not.
    return (
        named.select("document", own_id.alias("first"), F.xxhash64("document.text").alias("same"))
        .join(firsts, "first").dropDuplicates(["first", "same"]).select("document.*")
    )


def near_duplicate_query(spark: SparkSession, location: str) -> DataFrame:
    """The duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{location}/documents.parquet"))
