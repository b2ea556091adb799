"""Hard negatives: rows nearly as close to an anchor as its positives, but with another label.

Anchors are clustered by direction.  No anchor of a cluster lies more than the
cluster's reach from its centre, so a row's own angle to the centre bounds the
inner product of the row with every one of them.  Each task sorts its rows by
that bound once for a cluster, and all of the cluster's anchors walk the same
list.  An anchor stops when the next bound proves that no later row can be
among its matches.

Positives are found first.  Their scores then give the range in which each
positive's negatives must lie, and a second walk finds those.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.llm.multi_index import fit_centroids
from loanwise.llm.storage import stored
from loanwise.llm.vectors import each_batch, matrix, usable_vectors

CLUSTERS = 16
# The clusters' centres are fitted on at most this many anchors; every anchor is placed.
FIT_ANCHORS = 8192
# Most searches, and about the most rows, that one task compares.
SEARCH_BLOCK, PART_ROWS = 4096, 8192
# Searches and rows that are scored together.
STRIP = 512
# Less than any score, and exact as a floating-point number too.
NONE = -(2**62)
MATCHES = "anchor_id long, search long, vec_id long, score long"


def labelled_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, vector)`` of the rows that can be compared, components as ``floor(scale * x)``.

    Rows with a null id, label, vector or component, or with a component that
    isn't finite, are left out.  A repeated id counts once, with its smallest
    label and vector.
    """
    labelled = rows.filter("label IS NOT NULL")
    vectors = usable_vectors(labelled, lambda x: F.floor(x * F.lit(scale)))
    return labelled.groupBy("vec_id").agg(F.min("label").alias("label")).join(vectors, "vec_id")


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _angles(vectors: np.ndarray, lengths: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The angle of each vector to each unit-length centre; 0 for a zero vector."""
    along = vectors.astype(np.float64) @ centres.T
    cosine = np.divide(along, lengths[:, None], out=np.ones_like(along), where=lengths[:, None] > 0)
    return np.arccos(np.clip(cosine, -1, 1))


class Best:
    """The ``k`` best rows of each search so far: highest score first, ties to the smaller id."""

    def __init__(self, searches: int, k: int):
        self.score = np.full((searches, k), NONE)
        self.row = np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, searches: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``scores[i, j]`` of search ``searches[i]`` and row ``rows[j]``; ``NONE`` is no match."""
        k = self.score.shape[1]
        least = self.score[searches, -1]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        at, to = np.nonzero((scores >= least[:, None]) & (scores > NONE))
        changed = np.unique(at)
        if not len(changed):
            return
        search = np.concatenate([at, np.repeat(changed, k)])
        score = np.concatenate([scores[at, to].astype(np.int64), self.score[searches[changed]].ravel()])
        row = np.concatenate([rows[to], self.row[searches[changed]].ravel()])
        order = np.lexsort((row, -score, search))
        order = order[np.arange(len(order)) - np.searchsorted(search[order], search[order]) < k]
        self.score[searches[changed]] = score[order].reshape(-1, k)
        self.row[searches[changed]] = row[order].reshape(-1, k)


def walk_list(rows: pd.DataFrame, searches: pd.DataFrame, centre: np.ndarray, k: int, same_label: bool) -> pd.DataFrame:
    """The ``k`` best rows of each search of one cluster; all searches walk one sorted list.

    ``rows`` has ``(vec_id, label, vector)``; ``searches`` has ``(anchor_id,
    search, label, vector, low, high)`` and wants scores in ``[low, high]``.
    """
    vectors, points = matrix(rows["vector"]), matrix(searches["vector"])
    lengths, own_lengths = _lengths(vectors), _lengths(points)
    if lengths.max() * own_lengths.max() < 2**53:  # Then floating point gives exact integers, and faster.
        vectors, points = vectors.astype(np.float64), points.astype(np.float64)
    reach = _angles(points, own_lengths, centre[None, :]).max() + 1e-6
    apart = np.maximum(_angles(vectors, lengths, centre[None, :])[:, 0] - reach, 0)
    bound = lengths * np.cos(apart) * (1 + 1e-9) + 1e-9
    order = np.argsort(-bound, kind="stable")
    vectors, bound = vectors[order], np.append(bound[order], 0)
    ids, labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
    anchors, low, high, wanted = (searches[c].to_numpy() for c in ("anchor_id", "low", "high", "label"))

    best = Best(len(searches), k)
    for first in range(0, len(searches), STRIP):
        live = np.arange(first, min(first + STRIP, len(searches)))
        for start in range(0, len(ids), STRIP):
            part = slice(start, start + STRIP)
            # Searches of one anchor follow each other and share their scores.
            new = np.append(True, anchors[live][1:] != anchors[live][:-1])
            scores = (points[live[new]] @ vectors[part].T)[np.cumsum(new) - 1]
            fits = (wanted[live, None] == labels[None, part]) == same_label
            fits &= anchors[live, None] != ids[None, part]
            fits &= (scores >= low[live, None]) & (scores <= high[live, None])
            best.add(live, np.where(fits, scores, NONE), ids[part])
            # A zero vector scores 0 with every row, whatever the bound.
            reachable = own_lengths[live] * bound[min(start + STRIP, len(ids))]
            live = live[reachable >= np.maximum(best.score[live, -1], low[live])]
            if not len(live):
                break
    search, place = np.nonzero(best.score > NONE)
    return pd.DataFrame({"anchor_id": anchors[search], "search": searches["search"].to_numpy()[search],
                         "vec_id": best.row[search, place], "score": best.score[search, place]})


def _blocks(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first block of each cluster's searches, and over how many blocks they are dealt."""
    blocks, number, held = {}, 0, 0
    for cluster, size in sorted(sizes.items()):
        if held and held + size > SEARCH_BLOCK:
            number, held = number + 1, 0
        blocks[cluster] = (number, math.ceil(size / SEARCH_BLOCK))
        held += size
        if size > SEARCH_BLOCK:
            number, held = number + blocks[cluster][1], 0
    return blocks


def ranged_matches(vectors: DataFrame, searches: DataFrame, centres: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, search, vec_id, score, rank)``: the ``k`` best rows of each search.

    ``searches`` has ``(anchor_id, search, label, vector, low, high)``.  Rows
    are dealt into parts and searches into blocks, and each task holds one of
    each.  It sends back at most ``k`` rows per search.
    """
    spark = vectors.sparkSession

    def place(batch: pd.DataFrame) -> pd.DataFrame:
        points = matrix(batch["vector"])
        return batch.assign(cluster=_angles(points, _lengths(points), centres).argmin(axis=1))

    fields = ", ".join(f"{c} {searches.schema[c].dataType.simpleString()}" for c in searches.columns)
    placed = stored(searches.mapInPandas(each_batch(place), f"{fields}, cluster int"), "placed-searches")
    blocks = _blocks({r["cluster"]: r["count"] for r in placed.groupBy("cluster").count().collect()})
    parts = max(1, math.ceil(vectors.count() / PART_ROWS))
    count = max((first + over for first, over in blocks.values()), default=1)
    table = spark.createDataFrame([(c, *b) for c, b in blocks.items()], "cluster int, first int, over int")
    block = (F.col("first") + F.pmod(F.xxhash64("anchor_id"), "over")).cast("int").alias("block")
    asked = placed.join(F.broadcast(table), "cluster").select(
        *placed.columns, block, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    rows = vectors.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))

    def walk(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=["anchor_id", "search", "vec_id", "score"], dtype="int64")]
        if len(rows):
            asked = asked.sort_values(["cluster", "anchor_id", "search"])
            found += [walk_list(rows, own, centres[cluster], k, same_label) for cluster, own in asked.groupby("cluster")]
        return pd.concat(found)

    matches = rows.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInPandas(walk, MATCHES)
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs have ``(vec_id, label, vector)`` with unique ids and integer
    vectors of one length, whose inner products fit 62 bits; ``anchors`` are
    some of ``vectors``.  An anchor's positives are its ``positives`` best
    other rows of the same label.  A positive's negatives are the best rows of
    other labels that score between ``least`` and ``most`` percent of it.
    Scores are inner products with the anchor, ties go to the smaller id, and
    fewer matches than asked for are all returned.
    """
    spark = vectors.sparkSession
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ANCHORS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    points = matrix(sample["vector"]).astype(np.float64)
    centres = fit_centroids(points / np.maximum(_lengths(points), 1e-300)[:, None], CLUSTERS)
    centres = centres / np.maximum(_lengths(centres), 1e-300)[:, None]

    asked = anchors.select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    any_score = [F.lit(int(edge)).cast("long").alias(c) for c, edge in (("low", NONE), ("high", -NONE))]
    near = stored(ranged_matches(vectors, asked.select("*", F.lit(0).cast("long").alias("search"), *any_score),
                                 centres, positives, True), "positives")
    # The smallest and largest whole scores within the percentages; a negative score has none.
    low = F.expr(f"({least} * CAST(score AS decimal(20, 0)) + 99) div 100").alias("low")
    high = F.expr(f"{most} * CAST(score AS decimal(20, 0)) div 100").alias("high")
    ranges = near.filter("score >= 0").select("anchor_id", F.col("vec_id").alias("search"), low, high)
    far = ranged_matches(vectors, asked.join(ranges, "anchor_id"), centres, negatives, False)
    scores = near.select("anchor_id", F.col("vec_id").alias("search"), F.col("score").alias("positive_score"))
    return far.join(scores, ["anchor_id", "search"]).select(
        "anchor_id", F.col("search").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
