"""Exact search for the largest inner products with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to that pivot.
The vectors around one pivot form annuli, sorted by distance.  A query visits
the annuli in order of how near they can be.  The first ones give it ``k``
matches, and so a radius; an annulus that the triangle inequality places
outside that radius holds no better match and is never visited.

Largest inner product is turned into smallest distance by one more
coordinate: with ``m`` the longest norm, a row ``x`` gets
``sqrt(m^2 - |x|^2)`` and a query 0, so that
``distance^2 = |q|^2 + m^2 - 2 q.x``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.llm.storage import stored
from loanwise.llm.vectors import (
    Cells, each_batch, matrix, search_cells, top_ranked, usable_vectors,
)

PIVOTS = 64
RINGS = 32
COMPONENT_SCALE = 1024


def _lifted(vectors: np.ndarray, norm2: float) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    rest = np.maximum(norm2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    Both inputs have ``(vec_id, vector)`` with unique ids and vectors of one
    length.  A query never matches its own id.  Ties go to the smaller id; a
    query with fewer than ``k`` candidates gets them all.  Only the pivots and
    the size of each annulus (at most ``pivots * (RINGS + 1)`` rows) reach the
    driver.
    """
    spark = vectors.sparkSession
    norm2 = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.agg(F.max(norm2)).first()[0]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    if not sample:
        empty = vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.element_at("vector", 1).alias("score"))
        return top_ranked(empty, k)
    centres = _lifted(np.unique(np.array([r.vector for r in sample]), axis=0), longest)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        away = _distances(_lifted(matrix(rows["vector"]), longest), centres)
        pivot = away.argmin(axis=1)
        return rows.assign(cell=pivot, distance=away[np.arange(len(rows)), pivot])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = stored(
        vectors.select("vec_id", "vector").mapInPandas(
            each_batch(place), f"vec_id long, vector {kind}, cell int, distance double"),
        "pivot-index",
    )
    near, far = placed.agg(F.min("distance"), F.max("distance")).first()
    width = max(far - near, 1e-9) / RINGS
    ring = F.floor((F.col("distance") - F.lit(near)) / F.lit(width)).cast("int")
    ringed = placed.withColumn("slot", ring)
    annuli = ringed.groupBy("cell", "slot").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("rows"))
    cells = Cells(annuli.toPandas())
    index = cells.deal(ringed)
    low, high, rows = (cells.slots[c].to_numpy() for c in ("low", "high", "rows"))

    def visits(asked: pd.DataFrame, opening: bool) -> pd.DataFrame:
        points = matrix(asked["vector"]).astype(np.float64)
        points = np.column_stack([points, np.zeros(len(points))])
        away = _distances(points, centres)[:, cells.slots["cell"].to_numpy()]
        gap = np.maximum(np.maximum(low - away, away - high), 0)
        order = np.argsort(gap, axis=1, kind="stable")
        before = np.cumsum(rows[order], axis=1) - rows[order]
        first = np.zeros(gap.shape, dtype=bool)
        np.put_along_axis(first, order, before <= k, axis=1)
        wanted = first
        if not opening:
            radius2 = (points**2).sum(axis=1) + longest - 2 * asked["worst"].to_numpy(dtype=np.float64)
            radius = np.sqrt(np.maximum(radius2, 0)) * (1 + 1e-9) + 1e-6 * np.sqrt(1 + longest)
            wanted = ~first & (gap <= radius[:, None])
        return cells.visits(asked, wanted)

    schema = f"cell int, part int, slots array<int>, query_id long, vector {kind}"
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector")
    count = asked.count()
    opening = stored(
        search_cells(index, asked.mapInPandas(each_batch(lambda q: visits(q, True)), schema), count, k),
        "opening-matches",
    )
    worst = top_ranked(opening, k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("worst"))
    bounded = asked.join(worst.filter("worst IS NOT NULL"), "query_id")
    rest = search_cells(index, bounded.mapInPandas(each_batch(lambda q: visits(q, False)), schema), count, k)
    return top_ranked(opening.unionByName(rest), k)


def exact_search_query(spark: SparkSession, location: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all embeddings.

    Components become the integers ``floor(1024 * x)``, so scores are exact.
    """
    rows = spark.read.parquet(f"{location}/embeddings.parquet")
    scaled = usable_vectors(rows, lambda x: F.floor(x * F.lit(COMPONENT_SCALE)))
    vectors = stored(scaled, "vectors")
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)
