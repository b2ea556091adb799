"""Fitting the preprocessing artifacts over training rows.

All statistics are distributed aggregates; only artifact-sized results (at
most a few hundred rows) reach the driver.

* Exact medians: a global ``median`` would merge every distinct value in one
  task.  Instead an approximate quantile brackets the two middle ranks,
  exact counts are taken only inside that narrow bracket, and a running sum
  over the bracket finds the two middle values on the executors.  Exact
  deciles work alike.
* Modes: value counts per (feature, value) are grouped across the cluster;
  a hot value is combined map-side like any other.
* Frequent levels keep levels whose share of rows is at least ``min_share``,
  plus the mode, so at most ``1 / min_share + 1`` levels per feature.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.numbers import nan_to_null
from loanwise.operators.preprocess import RARE, Artifacts
from loanwise.plans.features import MODEL_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

FILL_SCHEMA = "feature string, number double, text string"
LEVEL_SCHEMA = "feature string, level string, is_mode boolean"
ENCODING_SCHEMA = "feature string, level string, value double"

# Rank accuracy of the quantile sketch that brackets a median (1 / accuracy of n).
SKETCH_ACCURACY = 100_000


def _valid(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])


def _long_form(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(feature, value) rows for the non-NULL values of ``cols``."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value")) for c in cols
    ])).alias("kv")).select("kv.feature", "kv.value")
    return stacked.where(F.col("value").isNotNull())


def values_at_ranks(df: DataFrame, cols: Sequence[str], shares: Sequence[float], ranks: Callable[[int], Sequence[int]],
                    spread: float = 4.0 / SKETCH_ACCURACY) -> dict[str, dict[int, float]]:
    """Per column, the exact values at the 0-based ``ranks(n)`` of its ``n`` non-missing values.

    The ranks must lie near the ``shares`` of all values, which are ascending.
    A sketch brackets each share.  Inside the brackets every distinct value is
    counted; all values between two brackets are counted together.  A running
    sum then gives each distinct value its ranks.  A column whose ranks fall
    outside its brackets is searched again with wider ones.  Columns without
    values give no ranks.
    """
    values = _valid(df, cols)
    around = [min(1.0, max(0.0, share + side)) for share in shares for side in (-spread, spread)]
    first = values.agg(*[
        expr for c in cols for expr in (
            F.count(c).alias(f"n_{c}"), F.percentile_approx(c, around, SKETCH_ACCURACY).alias(f"q_{c}"))
    ]).first()
    wanted = {c: set(ranks(first[f"n_{c}"])) for c in cols if first[f"n_{c}"]}
    if not wanted:
        return {c: {} for c in cols}

    def keyed(c: str) -> F.Column:
        edges, value = first[f"q_{c}"], F.col(c)
        low = F.coalesce(*[F.when(value <= hi, F.lit(lo)) for lo, hi in zip(edges[::2], edges[1::2], strict=True)])
        # Values below their bracket come first under its lower edge.
        return F.struct(F.lit(c).alias("feature"), F.greatest(value, low).alias("value"),
                        (value >= low).alias("inside"), low.isNotNull().alias("kept"))

    counted = (
        values.select(F.explode(F.array(*[keyed(c) for c in wanted])).alias("k")).select("k.*").where("kept")
        .groupBy("feature", "value", "inside").agg(F.count(F.lit(1)).alias("n"))
    )
    upto = Window.partitionBy("feature").orderBy("value", "inside").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = counted.withColumn("end", F.sum("n").over(upto)).withColumn("start", F.col("end") - F.col("n"))
    holds = [(F.col("feature") == c) & (F.col("start") <= k) & (F.col("end") > k) for c, ks in wanted.items() for k in ks]
    found: dict[str, dict[int, float]] = {c: {} for c in cols}
    for r in ranged.where(F.col("inside") & reduce(or_, holds)).collect():
        found[r["feature"]].update({k: r["value"] for k in wanted[r["feature"]] if r["start"] <= k < r["end"]})
    missed = [c for c, ks in wanted.items() if len(found[c]) < len(ks)]
    return found | (values_at_ranks(df, missed, shares, ranks, spread * 16) if missed else {})


def exact_medians(df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> dict[str, float | None]:
    """Exact median of each column over non-NULL, non-NaN values (mean of the two middle ones)."""
    middle = values_at_ranks(df, cols, [0.5], lambda n: [(n - 1) // 2, n // 2])
    return {c: (min(v.values()) + max(v.values())) / 2.0 if v else None for c, v in middle.items()}


def exact_deciles(df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> dict[str, list[float]]:
    """Nine ascending edges per column: the smallest value that at least j tenths of the values don't exceed."""
    def ranks(n: int) -> list[int]:
        return [-(-j * n // 10) - 1 for j in range(1, 10)]

    found = values_at_ranks(df, cols, [j / 10 for j in range(1, 10)], ranks)
    counts = _valid(df, cols).agg(*[F.count(c).alias(c) for c in cols]).first()
    return {c: [found[c][k] for k in ranks(counts[c])] if counts[c] else [] for c in cols}


def approx_medians(df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate medians (rank error at most ``n / accuracy``) in one pass."""
    values = _valid(df, cols)
    row = values.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def value_counts(df: DataFrame, cols: Sequence[str] = TEXT_FEATURES) -> DataFrame:
    """(feature, value, n): how often each non-NULL text value occurs."""
    return _long_form(df, cols, "string").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def modes(counts: DataFrame) -> DataFrame:
    """(feature, mode): the most frequent value per feature, ties to the smallest value."""
    top = counts.groupBy("feature").agg(F.max("n").alias("top"))
    return (
        counts.join(top, "feature")
        .where(F.col("n") == F.col("top"))
        .groupBy("feature")
        .agg(F.min("value").alias("mode"))
    )


def fill_table(spark, numbers: dict[str, float | None], texts: dict[str, str | None]) -> DataFrame:
    rows = [(c, numbers.get(c), None) if c in NUMERIC_FEATURES else (c, None, texts.get(c)) for c in MODEL_FEATURES]
    return spark.createDataFrame(rows, FILL_SCHEMA)


def fit_fill_values(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Eleven rows (feature, number, text): medians of numeric inputs, modes of text inputs."""
    numbers = approx_medians(df) if approximate else exact_medians(df)
    texts = {r["feature"]: r["mode"] for r in modes(value_counts(df)).collect()}
    return fill_table(df.sparkSession, numbers, texts)


def fit_frequent_levels(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(feature, level, is_mode): levels with a row share of at least ``min_share``, plus the mode."""
    n = df.count()
    counts = value_counts(df)
    mode = modes(counts)
    if n == 0:
        return df.sparkSession.createDataFrame([], LEVEL_SCHEMA)
    return (
        counts.join(mode, "feature", "left")
        .withColumn("is_mode", F.coalesce(F.col("value") == F.col("mode"), F.lit(False)))
        .where((F.col("n") / F.lit(n) >= F.lit(min_share)) | F.col("is_mode"))
        .select("feature", F.col("value").alias("level"), "is_mode")
    )


# Group key of the extra (feature, level) pair that carries the overall mean label.
_ALL = "_all"


def fit_target_encodings(folded: DataFrame, label: str = "is_fpd") -> DataFrame:
    """(feature, level, value): mean label per folded level, with a 'rare' row for every feature.

    One grouped pass gives every level's mean and, under an extra group
    holding every row, the overall mean label (the value of 'rare' for a
    feature without that level).  The result has at most
    ``1 / min_share + 2`` levels per feature, so it is collected once.
    """
    keys = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in TEXT_FEATURES]
    keys.append(F.struct(F.lit(_ALL).alias("feature"), F.lit(_ALL).alias("level")))
    pairs = folded.select(label, F.explode(F.array(*keys)).alias("kv")).select("kv.feature", "kv.level", label)
    stats = pairs.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(F.avg(label).alias("value")).collect()
    overall = next((r["value"] for r in stats if r["feature"] == _ALL), None)
    rows = [(r["feature"], r["level"], None if r["value"] is None else float(r["value"]))
            for r in stats if r["feature"] != _ALL]
    present = {f for f, level, _ in rows if level == RARE}
    rows += [(c, RARE, None if overall is None else float(overall)) for c in TEXT_FEATURES if c not in present]
    return folded.sparkSession.createDataFrame(rows, ENCODING_SCHEMA)


def collect_fills(fills: DataFrame) -> dict[str, float | str | None]:
    return {r["feature"]: r["number"] if r["feature"] in NUMERIC_FEATURES else r["text"] for r in fills.collect()}


def collect_levels(levels: DataFrame) -> tuple[dict[str, tuple[str, ...]], dict[str, str]]:
    level_map: dict[str, list[str]] = {}
    mode_map: dict[str, str] = {}
    for r in levels.collect():
        level_map.setdefault(r["feature"], []).append(r["level"])
        if r["is_mode"]:
            mode_map[r["feature"]] = r["level"]
    return {k: tuple(sorted(v)) for k, v in level_map.items()}, mode_map


def collect_encodings(encodings: DataFrame) -> dict[str, dict[str, float]]:
    enc: dict[str, dict[str, float]] = {}
    for r in encodings.collect():
        enc.setdefault(r["feature"], {})[r["level"]] = r["value"]
    return enc


def artifacts_from_tables(fills: DataFrame, levels: DataFrame, encodings: DataFrame) -> Artifacts:
    """Collect the (bounded) fitted tables into an ``Artifacts`` value."""
    level_map, mode_map = collect_levels(levels)
    return Artifacts(fills=collect_fills(fills), levels=level_map, modes=mode_map, encodings=collect_encodings(encodings))


def local_copy(df: DataFrame, schema: str) -> DataFrame:
    """Collect a small fitted table once and re-create it without its lineage."""
    return df.sparkSession.createDataFrame(df.collect(), schema)
