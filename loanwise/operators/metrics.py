"""Model quality over a scored table: exact and binned ROC AUC, confusion counts, rates.

The exact AUC sums, over distinct scores, positives times (negatives below +
half the negatives tied).  Negatives below a score need a running sum in
score order; an unpartitioned window would run in one task, so distinct
scores are range-bucketed by approximate quantiles (one bucket per
``scores_per_bucket`` distinct scores), each bucket runs its own window, and
per-bucket offsets (one small row for each bucket, so they are broadcast) are
joined back.  The per-score
counts are checkpointed to the shared folder, so the later passes read that
reduced table instead of recomputing the scores.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.session import shared_dir

# Standard errors that a difference by chance exceeds on one side in 2.5 % of cases.
CERTAIN = 1.96


def _labelled(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label).cast("int").alias("_y"), F.col(score).cast("double").alias("_s")
    )


def _bucketed(df: DataFrame, cuts: list[float]) -> DataFrame:
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    return Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(df)


def _result(spark, auc, positives, negatives) -> DataFrame:
    return spark.createDataFrame([(auc, positives, negatives)], "auc double, positives bigint, negatives bigint")


def with_counts_below(per_score: DataFrame, scores_per_bucket: int = 50_000) -> DataFrame:
    """Stored counts per distinct score (``_s``, ``_pos``, ``_neg``) plus those of all lower scores.

    These are ``_pos_below`` and ``_neg_below``.  Each range of scores has a
    window of its own, so no task orders all scores.
    """
    buckets = max(1, per_score.count() // scores_per_bucket)
    if buckets > 1:
        bucketed = _bucketed(per_score, per_score.approxQuantile(
            "_s", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets)))
    else:
        bucketed = per_score.withColumn("_b", F.lit(0.0))
    sums = [F.sum(c).alias(c) for c in ("_pos", "_neg")]
    per_bucket = sorted(tuple(r) for r in bucketed.groupBy("_b").agg(*sums).collect())
    starts = [accumulate([0] + [r[i] for r in per_bucket[:-1]]) for i in (1, 2)]
    offsets = per_score.sparkSession.createDataFrame(
        [(r[0], p, n) for r, p, n in zip(per_bucket, *starts, strict=False)], "_b double, _pos_start bigint, _neg_start bigint")
    lower = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(F.broadcast(offsets), "_b").select(
        "_s", "_pos", "_neg",
        *[(F.coalesce(F.sum(c).over(lower), F.lit(0)) + F.col(f"{c}_start")).alias(f"{c}_below") for c in ("_pos", "_neg")])


def roc_auc(df: DataFrame, label: str = "is_fpd", score: str = "p1", scores_per_bucket: int = 50_000) -> DataFrame:
    """Exact ROC AUC with ties counting half; NULL when a class is absent."""
    rows = _labelled(df, label, score)
    shared_dir(df.sparkSession)
    per_score = rows.groupBy("_s").agg(
        F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg")
    ).checkpoint()
    totals = per_score.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
    positives, negatives = int(totals["p"] or 0), int(totals["n"] or 0)
    spark = df.sparkSession
    if positives == 0 or negatives == 0:
        return _result(spark, None, positives, negatives)
    pairs = with_counts_below(per_score, scores_per_bucket).select(
        (F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("w")
    )
    total = pairs.agg(F.sum("w").alias("w")).first()["w"]
    return _result(spark, total / (positives * negatives), positives, negatives)


def compare_auc(df: DataFrame, label: str, first: str, second: str, scores_per_bucket: int = 50_000) -> DataFrame:
    """Whether the score ``first`` ranks rows better than ``second`` does, beyond chance; one row.

    Rows that lack a label or a score are left out.  ``difference`` is the
    first AUC minus the second.  Its standard error comes from how much each
    row's share of rightly ranked rows of the other class changes between the
    scores, so it allows for both scores being taken on the same rows.  What a
    missing class leaves undefined is NULL.
    """
    y, scores = F.col(label), {"_first": first, "_second": second}
    shared_dir(df.sparkSession)
    # Rows with the same label and scores are ranked alike.
    rows = df.where(y.isNotNull() & F.col(first).isNotNull() & F.col(second).isNotNull()).groupBy(
        (y == 1).alias("_y"), *[F.col(c).cast("double").alias(n) for n, c in scores.items()]
    ).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    placed = rows
    for name in scores:
        per_score = rows.groupBy(F.col(name).alias("_s")).agg(
            F.sum(F.when(F.col("_y"), F.col("_n")).otherwise(0)).alias("_pos"),
            F.sum(F.when(F.col("_y"), 0).otherwise(F.col("_n"))).alias("_neg")).checkpoint()
        # A positive should be above negatives, a negative below positives.
        ranks = with_counts_below(per_score, scores_per_bucket).select(
            F.col("_s").alias(name), (F.col("_neg_below") + F.col("_neg") / 2).alias(f"{name}_under"),
            (F.col("_pos_below") + F.col("_pos") / 2).alias(f"{name}_over"))
        placed = placed.join(ranks, name)
    n, gap = F.col("_n"), F.col("_gap")
    sides = placed.select("_y", "_n", *[F.when(F.col("_y"), F.col(f"{s}_under")).otherwise(-F.col(f"{s}_over")).alias(s) for s in scores])
    sums = {r["_y"]: r for r in sides.withColumn("_gap", F.col("_first") - F.col("_second")).groupBy("_y").agg(
        F.sum("_n").alias("n"), F.sum(n * F.col("_first")).alias("first"), F.sum(n * F.col("_second")).alias("second"),
        F.sum(n * gap).alias("gap")).collect()}
    positives, negatives = (int(sums[k]["n"]) if k in sums else 0 for k in (True, False))
    auc_1 = auc_2 = difference = error = None
    if positives and negatives:
        pairs = positives * negatives
        auc_1, auc_2 = sums[True]["first"] / pairs, sums[True]["second"] / pairs
        difference = auc_1 - auc_2
        if positives > 1 and negatives > 1:
            mean = F.when(F.col("_y"), sums[True]["gap"] / positives).otherwise(sums[False]["gap"] / negatives)
            spread = {r["_y"]: r["v"] for r in sides.groupBy("_y").agg(
                F.sum(n * F.pow(F.col("_first") - F.col("_second") - mean, F.lit(2))).alias("v")).collect()}
            error = math.sqrt(spread[True] / negatives**2 / (positives - 1) / positives
                              + spread[False] / positives**2 / (negatives - 1) / negatives)
    better = None if error is None else difference > CERTAIN * error
    return df.sparkSession.createDataFrame(
        [(positives + negatives, positives, auc_1, auc_2, difference, error, better)],
        "rows bigint, positives bigint, first_auc double, second_auc double, difference double, standard_error double, better boolean")


def roc_auc_binned(df: DataFrame, label: str = "is_fpd", score: str = "p1", bins: int = 1000) -> DataFrame:
    """ROC AUC from at most ``bins`` score bins, pairs in a bin counted as ties.

    Half of the edges are quantiles of the positives' scores and half of the
    negatives'.  So no bin mixes many of the rarer class with others, and the
    error stays below ``2 / bins`` however rare a class is.
    """
    shared_dir(df.sparkSession)
    rows = _labelled(df, label, score).checkpoint()
    probs = [2 * i / bins for i in range(1, bins // 2)]
    cuts = [q for y in (0, 1) for q in rows.where(F.col("_y") == y).approxQuantile("_s", probs, 1.0 / (5 * bins))]
    counts = sorted(
        (r["_b"], r["pos"], r["neg"])
        for r in _bucketed(rows, cuts).groupBy("_b").agg(
            F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
        ).collect()
    )
    positives = sum(p for _, p, _ in counts)
    negatives = sum(n for _, _, n in counts)
    spark = df.sparkSession
    if positives == 0 or negatives == 0:
        return _result(spark, None, positives, negatives)
    below, area = 0, 0.0
    for _, pos, neg in counts:
        area += pos * (below + neg / 2.0)
        below += neg
    return _result(spark, area / (positives * negatives), positives, negatives)


def _cells(df: DataFrame, label: str, predicted: str) -> DataFrame:
    y, p = F.col(label), F.col(predicted)
    return df.where(y.isNotNull()).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def confusion_matrix(df: DataFrame, label: str = "is_fpd", predicted: str = "predicted") -> DataFrame:
    """Four rows (actual, predicted, rows), zero counts included."""
    return _cells(df, label, predicted).select(
        F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, rows)")
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("bigint"))


def classification_rates(df: DataFrame, label: str = "is_fpd", predicted: str = "predicted") -> DataFrame:
    """Counts plus precision, recall and accuracy; a rate is NULL when its denominator is 0."""
    c = _cells(df, label, predicted)
    tp, fp, fn, tn = (F.col(k).cast("double") for k in ("tp", "fp", "fn", "tn"))
    return c.select(
        "tp", "fp", "fn", "tn",
        F.try_divide(tp, F.nullif(tp + fp, F.lit(0.0))).alias("precision"),
        F.try_divide(tp, F.nullif(tp + fn, F.lit(0.0))).alias("recall"),
        F.try_divide(tp + tn, F.nullif(tp + fp + fn + tn, F.lit(0.0))).alias("accuracy"),
    )


def score_bands(df: DataFrame, label: str = "is_fpd", score: str = "score", p1: str = "p1",
                width: int = 100, top: int = 1000) -> DataFrame:
    """Per score band [low, low + width): loans, labelled loans, defaults, default rate, mean p1.

    The last band also holds ``top``.  Every band is listed, empty ones with
    zero counts; the band table has ``top / width`` rows, so the aggregated
    side (one row per band) is broadcast.
    """
    count = top // width
    band = F.least(F.greatest(F.floor(F.col(score) / width), F.lit(0)), F.lit(count - 1)).cast("int")
    per_band = df.where(F.col(score).isNotNull()).groupBy(band.alias("_band")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(label).alias("labelled"),
        F.count_if(F.col(label) == 1).alias("defaults"),
        F.avg(p1).alias("mean_p1"),
    )
    bands = df.sparkSession.range(count).select(F.col("id").cast("int").alias("_band"))
    joined = bands.join(F.broadcast(per_band), "_band", "left")
    loans, labelled, defaults = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("loans", "labelled", "defaults"))
    return joined.select(
        (F.col("_band") * width).cast("int").alias("band_low"),
        (F.col("_band") * width + width).cast("int").alias("band_high"),
        loans.alias("loans"), labelled.alias("labelled"), defaults.alias("defaults"),
        F.try_divide(defaults.cast("double"), F.nullif(labelled, F.lit(0)).cast("double")).alias("fpd_rate"),
        F.col("mean_p1").cast("double").alias("mean_p1"),
    )
