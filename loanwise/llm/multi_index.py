"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, so ``c`` centroids per half
give ``c * c`` cells.  A query ranks the centroids of each half by distance,
takes centroid pairs in order of their summed distance from a heap until the
cells hold enough rows, and reranks those rows by their exact inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.llm.storage import stored
from loanwise.llm.vectors import (
    Cells, each_batch, matrix, search_cells, top_ranked, usable_vectors,
)

CENTROIDS = 64
# The codebooks are fitted on at most this many rows; every row is indexed.
FIT_ROWS = 8192
# A query reads cells until they hold this share of all rows.
VISITED_SHARE = 0.6


def fit_centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Lloyd's k-means; starts from points spread over the sample's order."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(count, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(axis=0)
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)[None, :] - 2 * points @ centres.T


def nearest_cells(first: np.ndarray, second: np.ndarray, rows: np.ndarray, enough: float) -> np.ndarray:
    """Marks the centroid pairs taken, by summed distance, until they hold ``enough`` rows."""
    by_first, by_second = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap = [(first[by_first[0]] + second[by_second[0]], 0, 0)]
    taken, held = np.zeros(rows.shape, dtype=bool), 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        taken[by_first[i], by_second[j]] = True
        held += rows[by_first[i], by_second[j]]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return taken


def approximate_top_k(vectors: DataFrame, queries: DataFrame, k: int,
                      visited_share: float = VISITED_SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found per query.

    Both inputs have ``(vec_id, vector)`` with unique ids, vectors of one
    length and no zero vectors.  A query never matches its own id, ties go to
    the smaller id, and a query always gets ``k`` rows where there are as
    many candidates.  Scores are the inner products of the given vectors.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toPandas()
    if sample.empty:
        return top_ranked(vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    points = matrix(sample["vector"])
    half = points.shape[1] // 2
    codebooks = [fit_centroids(points[:, :half], CENTROIDS), fit_centroids(points[:, half:], CENTROIDS)]

    def distances(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        points = matrix(frame["vector"])
        return _squares(points[:, :half], codebooks[0]), _squares(points[:, half:], codebooks[1])

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        first, second = distances(frame)
        return frame.assign(cell=first.argmin(axis=1), slot=second.argmin(axis=1))

    placed = stored(
        vectors.select("vec_id", "vector").mapInPandas(
            each_batch(place), "vec_id long, vector array<double>, cell int, slot int"),
        "multi-index",
    )
    cells = Cells(placed.groupBy("cell", "slot").agg(F.count("*").alias("rows")).toPandas())
    index = cells.deal(placed)
    pairs = cells.slots["cell"].to_numpy(), cells.slots["slot"].to_numpy()
    rows = np.zeros((len(codebooks[0]), len(codebooks[1])), dtype=np.int64)
    rows[pairs] = cells.slots["rows"]
    enough = max(k + 1, visited_share * rows.sum())

    def visits(asked: pd.DataFrame) -> pd.DataFrame:
        wanted = [nearest_cells(a, b, rows, enough)[pairs] for a, b in zip(*distances(asked), strict=True)]
        return cells.visits(asked, np.array(wanted))

    asked = queries.select(F.col("vec_id").alias("query_id"), "vector")
    visited = asked.mapInPandas(each_batch(visits), "cell int, part int, slots array<int>, query_id long, vector array<double>")
    return top_ranked(search_cells(index, visited, asked.count(), k), k)


def multi_index_query(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding, by inner product."""
    rows = usable_vectors(spark.read.parquet(f"{location}/embeddings.parquet"))
    vectors = stored(rows.filter(F.exists("vector", lambda x: x != 0)), "vectors")
    return approximate_top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
