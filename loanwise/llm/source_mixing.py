"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Every document first gets the
whole copies that its source's expected number of copies makes certain.  The
fraction ``p`` left over is the share of the source to take once more.  A
document's own inclusion odds for that copy are ``p/(1-p)`` times its size over
the source's mean size, so longer documents are likelier.  Documents are ranked
by random odds ``u/(1-u)`` divided by inclusion odds, and the lowest ranks are
taken until the source's target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwise.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_COPIES = 2
# Ranks are summed per bucket first, so that no task holds a whole source.
RANK_BUCKETS = 65536


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, \\v, \\f and return; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """Add ``target`` to a table with ``source`` and ``source_size``, one row per source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``MOST_COPIES`` times
    its source; the excess goes to the others by weight.  Capping sources in
    the order of ``limit / weight`` finds the final level in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    capped_before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    left = F.col("total") - F.coalesce(F.sum("most").over(capped_before), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # Words per weight, were all sources before this one at their limit.  It
    # rises while they should be and falls after, so the largest is right.
    levels = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(MOST_COPIES)))
        .withColumn("total", total)
        .withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
    )
    target = F.least("most", F.col("level") * F.col("weight"))
    return levels.select(*sizes.columns, target.alias("target"))


def mix_copies(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, row, source, size, source_size, target, copies)`` per row of ``documents``.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``row`` is a hash of the id and text.
    ``copies`` is 0 to ``MOST_COPIES``.  The words taken from a source differ
    from its target by at most half of one document.  Random numbers are
    hashes of the id and text, so reruns agree and repeated rows tie; ties
    are cut in any order, which changes only which equal row is taken.
    """
    size = word_count(F.col("text"))
    random = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    sized = stored(
        documents.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("row"), size.alias("size"),
                         random.alias("u")),
        "document-sizes",
    )
    targets = source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.least(F.floor(expected), F.lit(MOST_COPIES))
    # Empty documents count as one word here, so they keep a chance.
    odds = F.col("p") / (1 - F.col("p")) * F.greatest("size", F.lit(1)) / F.col("mean_size")
    rank = F.when(F.col("p") > 0, F.col("u") / (1 - F.col("u")) / odds)
    ranked = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("certain", certain)
        .withColumn("p", expected - F.col("certain"))
        .withColumn("rank", rank)
        .withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * F.lit(RANK_BUCKETS)))
    )
    buckets = ranked.filter("rank IS NOT NULL").groupBy("source", "bucket").agg(
        F.sum("size").alias("words"), F.first(F.col("target") - F.col("certain") * F.col("source_size")).alias("room"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        buckets.withColumn("held", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .filter((F.col("held") < F.col("room")) & (F.col("held") + F.col("words") >= F.col("room")))
        .select(F.col("source").alias("edge_of"), F.col("bucket").alias("edge"), "held", "room")
    )
    in_edge = Window.partitionBy("source", "bucket").orderBy("rank", "doc_id", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    cut = ranked.join(edges, F.col("source").eqNullSafe(F.col("edge_of")), "left")
    # Only one bucket of each source needs its documents in order.
    inside = cut.filter(F.col("bucket") == F.col("edge")).withColumn(
        "more", F.col("held") + F.coalesce(F.sum("size").over(in_edge), F.lit(0)) + F.col("size") / 2 <= F.col("room"))
    outside = cut.filter(~F.coalesce(F.col("bucket") == F.col("edge"), F.lit(False))).withColumn(
        "more", F.coalesce(F.col("rank").isNotNull() & (F.col("edge").isNull() | (F.col("bucket") < F.col("edge"))),
                           F.lit(False)))
    return inside.unionByName(outside).select(
        "doc_id", "row", "source", "size", "source_size", "target",
        (F.col("certain") + F.col("more").cast("int")).cast("int").alias("copies"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it, with all its columns."""
    copies = mix_copies(documents).groupBy("row").agg(F.sum("copies").cast("int").alias("copies"))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    return (
        rows.join(copies.filter("copies > 0"), "row").dropDuplicates(["row"])
        .select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")
    )


def source_mix_query(spark: SparkSession, location: str) -> DataFrame:
    """The words that the mix takes from every document."""
    copies = mix_copies(spark.read.parquet(f"{location}/documents.parquet"))
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
