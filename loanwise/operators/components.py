"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, class_id)`` for every id in ``links (a, b)``; the class is its smallest id.

    Rounds of two steps (large star, small star) hang every id onto smaller
    and smaller ids of its component.  They end when a round changes nothing,
    after about as many rounds as the logarithm of the longest chain.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.filter("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("class_id")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Ids without a larger neighbour keep the smallest one they have.
        large = large.unionByName(edges.groupBy("a").agg(F.min("b").alias("b"))).filter("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(lowest.select("a", F.col("least").alias("b"))).distinct(), "links")
