"""Vector rows and the block-wise scoring that both vector searches share."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most queries, and about the most indexed rows, that one task compares at a time.
QUERY_BLOCK = 4096
PART_ROWS = 8192


def usable_vectors(rows: DataFrame, component=lambda x: x) -> DataFrame:
    """``(vec_id, vector)`` of every row whose vector can be compared.

    ``component`` maps each component (a double column) before use.  Rows
    with a null id, a null vector, or a null or non-finite component are left
    out.  A repeated id counts once, with its smallest vector.  Shorter
    vectors are padded with zeros to the longest length.
    """
    vector = F.col("embedding").cast("array<double>")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    kept = (
        rows.select("vec_id", vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
        .select("vec_id", F.transform("vector", component).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    zero = F.lit(0).cast(kept.schema["vector"].dataType.elementType)
    padding = F.array_repeat(zero, F.lit(longest) - F.size("vector"))
    return kept.withColumn("vector", F.concat("vector", padding))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a pandas column as the rows of one array."""
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def best_matches(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query its ``k`` largest inner products among the ``rows`` in its slots.

    A query's own id is left out.  A matrix product finds every pair that can
    be among the best.  Those pairs are scored again component by component,
    so equal vectors get equal scores wherever they lie, and integer vectors
    get exact integers.
    """
    row_slots = rows["slot"].to_numpy()
    open_slots = np.zeros((len(queries), row_slots.max() + 1), dtype=bool)
    for at, slots in enumerate(queries["slots"]):
        open_slots[at, slots[slots < open_slots.shape[1]]] = True
    used = open_slots.any(axis=0)[row_slots]
    rows, row_slots = rows[used], row_slots[used]
    if rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    left, right = matrix(queries["vector"]), matrix(rows["vector"])
    query_ids, row_ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    rough = left.astype(np.float64) @ right.astype(np.float64).T
    slack = 1e-9 * (1 + np.abs(rough).max(axis=1))
    rough[(query_ids[:, None] == row_ids[None, :]) | ~open_slots[:, row_slots]] = -np.inf
    worst = np.partition(rough, -k, axis=1)[:, -k] - slack if len(rows) > k else np.full(len(queries), -np.inf)
    at, to = np.nonzero((rough >= worst[:, None]) & (rough > -np.inf))
    score = np.zeros(len(at), dtype=left.dtype)
    for j in range(left.shape[1]):
        score += left[at, j] * right[to, j]
    order = np.lexsort((row_ids[to], -score, at))
    at, to, score = at[order], to[order], score[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    at, to, score = at[place < k], to[place < k], score[place < k]
    return pd.DataFrame({"query_id": query_ids[at], "vec_id": row_ids[to], "score": score})


class Cells:
    """The cells of a vector index, each divided into slots.

    ``slots`` is a table of ``(cell, slot, rows)``, bounded by the index's own
    parameters.  A large cell is dealt into parts of about ``PART_ROWS`` rows.
    """

    def __init__(self, slots: pd.DataFrame):
        self.slots = slots.sort_values(["cell", "slot"]).reset_index(drop=True)
        self.parts = -(-self.slots.groupby("cell")["rows"].sum() // PART_ROWS)

    def deal(self, placed: DataFrame) -> DataFrame:
        """Give each placed row the part of its cell that holds it."""
        parts = placed.sparkSession.createDataFrame(
            list(zip(self.parts.index.tolist(), self.parts.tolist(), strict=True)), "cell int, parts int")
        part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part")
        return placed.join(F.broadcast(parts), "cell").select("cell", part, "slot", "vec_id", "vector")

    def visits(self, asked: pd.DataFrame, wanted: np.ndarray) -> pd.DataFrame:
        """One row per query and part of a cell to visit; ``wanted`` marks (query, slot row)."""
        found = []
        for cell, at in self.slots.groupby("cell").groups.items():
            here, slot = wanted[:, at], self.slots["slot"].to_numpy()[at]
            visitors = np.nonzero(here.any(axis=1))[0]
            slots = [slot[here[v]] for v in visitors]
            for part in range(self.parts[cell]):
                found.append(pd.DataFrame({
                    "cell": cell, "part": part, "slots": slots,
                    "query_id": asked["query_id"].to_numpy()[visitors],
                    "vector": asked["vector"].to_numpy()[visitors]}))
        return pd.concat(found)


def search_cells(index: DataFrame, visits: DataFrame, query_count: int, k: int) -> DataFrame:
    """Score every visited slot of ``index`` for the queries that visit it.

    ``index`` has ``(cell, part, slot, vec_id, vector)``; ``visits`` has
    ``(cell, part, slots, query_id, vector)``.  Queries are dealt into blocks
    of about ``QUERY_BLOCK``, and each task holds one part of one cell and one
    block of queries, so its memory is bounded whatever the cell or table size.
    """
    blocks = math.ceil(query_count / QUERY_BLOCK) or 1
    kind = "long" if dict(index.dtypes)["vector"] == "array<bigint>" else "double"
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    keys = ["cell", "part", "block"]
    rows = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def score(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if found.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_matches(queries, found, k)

    return (
        rows.groupBy(*keys)
        .cogroup(visits.withColumn("block", block).groupBy(*keys))
        .applyInPandas(score, f"query_id long, vec_id long, score {kind}")
    )


def top_ranked(matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query: highest score first, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def each_batch(work):
    """Wrap a function of one pandas frame for ``mapInPandas``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield work(batch)

    return run
