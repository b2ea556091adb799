"""Common names behind misspelt ones.

Two names that are one slip apart become equal when at most one character is
taken out of each.  So every name is keyed by all texts it leaves that way,
and an ordinary join on these keys finds every pair without comparing all
names with each other.  Where the characters were taken out tells whether a
pair is really one slip apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_slip_pairs(names: DataFrame) -> DataFrame:
    """``(a, b)``: structs of all columns of ``names`` whose distinct ``name`` values are one slip apart, both ways round.

    A slip adds, drops or replaces one character or swaps two neighbours.
    One that touches a digit doesn't count, since numbers tell names apart.
    """
    # Place 0 takes nothing out.
    places = names.select(F.struct(*names.columns).alias("row"), F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at"))
    name, at = F.col("row.name"), F.col("at")
    keyed = places.select(
        "row", "at", F.when(at > 0, F.substring(name, at, F.lit(1))).otherwise("").alias("out"),
        F.when(at > 0, F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))
        .otherwise(name).alias("rest"))
    a, b = (keyed.select("rest", *[F.col(c).alias(f"{side}_{c}") for c in ("row", "at", "out")]) for side in "ab")

    def plain(c: Column) -> Column:
        return ~c.rlike("[0-9]")

    a_at, b_at = F.col("a_at"), F.col("b_at")
    # The neighbour that a moved character has changed places with.
    passed = F.substring(F.col("a_row.name"), b_at, F.lit(1))
    one_out = (a_at == 0) | (b_at == 0) | (a_at == b_at)
    swapped = (a_at > 0) & (b_at > 0) & (F.abs(a_at - b_at) == 1) & (F.col("a_out") == F.col("b_out")) & plain(passed)
    return (
        a.join(b, "rest").where(F.col("a_row.name") != F.col("b_row.name"))
        .where((one_out | swapped) & plain(F.col("a_out")) & plain(F.col("b_out")))
        .select(F.col("a_row").alias("a"), F.col("b_row").alias("b"))
    )


def misspelt_names(rows: DataFrame, column: str) -> DataFrame:
    """``(name, accounts, suggested_name, suggested_accounts)`` for names one slip away from a more frequent one.

    The most frequent such name is suggested, of equally frequent ones the
    smallest.  NULL and empty names are left out.
    """
    counts = rows.where(F.col(column) != "").groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("accounts"))
    best = F.min(F.struct((-F.col("b.accounts")).alias("order"), F.col("b.name").alias("name"))).alias("best")
    return (
        one_slip_pairs(counts).where(F.col("b.accounts") > F.col("a.accounts"))
        .groupBy(F.col("a.name").alias("name"), F.col("a.accounts").alias("accounts")).agg(best)
        .select("name", "accounts", F.col("best.name").alias("suggested_name"), (-F.col("best.order")).alias("suggested_accounts"))
    )
