"""Join and pick patterns shared by the feature operators.

* ``pick_highest`` picks one row per key with an aggregate of a struct rather
  than a ``row_number`` window: the aggregate combines map-side, so a key that
  holds a large share of all rows is reduced before the shuffle instead of
  being sorted in one task.
* ``band_join`` keeps the day band inside the join condition, so Spark plans a
  hash or sort-merge equi-join with a residual predicate, never a nested loop.
  Like ``left_join_hot_keys`` it is one inner join: whether a left row has a
  match depends only on its key and calendar day, so the (key, day) pairs
  without one are found from distinct day sets (at most one row per key and
  day, however hot the key) and get an all-NULL marker row each.
* ``left_join_hot_keys`` is a left outer join written as one inner join.
  Adaptive execution can split a skewed partition on either side of an inner
  join, but not on the right side of a left outer join.  The right side gets
  one all-NULL marker row for every left key it lacks (and one for the NULL
  key), so each left row still matches at least once.  The key sets are
  distinct values, pre-aggregated map-side, and the left plan runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_highest(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``order`` and ``cols`` from the row with the highest ``order``.

    ``order`` must be non-NULL and unique within a key (an id), so the pick is
    repeatable and all columns come from the same source row.
    """
    picked = F.max(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in cols])).alias("_pick")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_pick.{c}").alias(c) for c in (order, *cols)])


def day_band(later: Column, earlier: Column, lo: int, hi: int) -> Column:
    """Calendar days from ``earlier`` to ``later`` (times ignored) lie in ``[lo, hi]``."""
    return F.datediff(later.cast("date"), earlier.cast("date")).between(lo, hi)


def band_join(
    left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str, lo: int, hi: int,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join on ``on`` equality where the day difference left minus right is in ``[lo, hi]``.

    ``right`` must not carry ``left_time``; the join key is kept once.
    ``left_keys`` may name a cheaper source of the left (``on``,
    ``left_time``) pairs (any table holding at least every left pair); by
    default they are read from ``left`` itself.
    """
    r = right.where(F.col(on).isNotNull())
    right_cols = [c for c in r.columns if c != on]
    fields = {f.name: f.dataType for f in r.schema.fields}
    right_days = r.select(F.col(on).alias("_k"), F.col(right_time).cast("date").alias("_rday")).distinct()
    pairs = (left if left_keys is None else left_keys).select(
        F.col(on).alias("_k"), F.col(left_time).cast("date").alias("_mday")
    ).where(F.col("_k").isNotNull()).distinct()
    missing = pairs.join(right_days, (pairs["_k"] == right_days["_k"])
                         & F.datediff(pairs["_mday"], right_days["_rday"]).between(lo, hi), "left_anti")
    null_key = left.sparkSession.range(1).select(
        F.lit(None).cast(fields[on]).alias("_k"), F.lit(None).cast("date").alias("_mday")
    )
    nulls = [F.lit(None).cast(fields[c]).alias(c) for c in right_cols]
    markers = missing.unionByName(null_key).select("_k", *nulls, F.lit(True).alias("_marker"), "_mday")
    rows = r.select(F.col(on).alias("_k"), *right_cols, F.lit(False).alias("_marker"),
                    F.lit(None).cast("date").alias("_mday"))
    padded = rows.unionByName(markers)
    in_band = ~padded["_marker"] & day_band(left[left_time], padded[right_time], lo, hi)
    marked = padded["_marker"] & (
        padded["_k"].isNull() | padded["_mday"].eqNullSafe(left[left_time].cast("date"))
    )
    joined = left.join(padded, left[on].eqNullSafe(padded["_k"]) & (in_band | marked), "inner")
    return joined.select(*left.columns, *right_cols)


def left_join_hot_keys(left: DataFrame, right: DataFrame, on: str, left_keys: DataFrame | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``on``), safe when a few keys hold most right rows.

    Rows whose key is NULL or unmatched keep NULLs in the right columns, like
    a left outer join; the result has the left columns then the right ones.
    ``left_keys`` may name a cheaper source of the left keys (any table whose
    ``on`` column holds at least every non-NULL left key); by default they
    are read from ``left`` itself.
    """
    right = right.where(F.col(on).isNotNull())
    right_cols = [c for c in right.columns if c != on]
    fields = {f.name: f.dataType for f in right.schema.fields}
    keys = (left if left_keys is None else left_keys).select(on).where(F.col(on).isNotNull()).distinct()
    missing = keys.join(right.select(on).distinct(), on, "left_anti")
    null_key = left.sparkSession.range(1).select(F.lit(None).cast(fields[on]).alias(on))
    markers = missing.unionByName(null_key).select(on, *[F.lit(None).cast(fields[c]).alias(c) for c in right_cols])
    padded = right.select(on, *right_cols).unionByName(markers).withColumnRenamed(on, "_hot_key")
    joined = left.join(padded, left[on].eqNullSafe(padded["_hot_key"]), "inner")
    return joined.select(*left.columns, *right_cols)
