"""How loans fall behind and recover, from all their nightly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _time_line() -> WindowSpec:
    """A loan's snapshots in order: at most one a night, so the window stays small."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """The snapshots without repeated rows."""
    return snapshots.dropDuplicates(["loan_id", "snapshot_date"])


def delinquency_spells(snapshots: DataFrame) -> DataFrame:
    """One row per unbroken run of late snapshots of a loan.

    ``ended_at`` is the next snapshot after the run; NULL means that the loan
    was still late when last seen.  Nights without a snapshot don't end a run.
    """
    late = F.coalesce(F.col("days_since_due") > 0, F.lit(False))
    # Late snapshots with as many others before them belong to one run.
    placed = distinct_snapshots(snapshots).select(
        "loan_id", "snapshot_date", "days_since_due", late.alias("late"),
        F.count_if(~late).over(_time_line()).alias("run"), F.lead("snapshot_date").over(_time_line()).alias("next_at"))
    return (
        placed.where("late").groupBy("loan_id", "run")
        .agg(F.min("snapshot_date").alias("started_at"), F.max(F.struct("snapshot_date", "next_at")).alias("last"),
             F.count(F.lit(1)).alias("late_snapshots"), F.max("days_since_due").alias("max_days_late"))
        .select("loan_id", "started_at", F.col("last.snapshot_date").alias("last_late_at"),
                F.col("last.next_at").alias("ended_at"), "late_snapshots", "max_days_late")
    )


def delinquency_roll_rates(snapshots: DataFrame) -> DataFrame:
    """How often a loan in one bucket is in another, or the same, at its next snapshot."""
    moves = distinct_snapshots(snapshots).select(
        "loan_id", F.col("bucket_name").alias("from_bucket"), F.lead("bucket_name").over(_time_line()).alias("to_bucket"),
        "snapshot_date", F.lead("snapshot_date").over(_time_line()).alias("next_at"),
    ).where(F.col("next_at").isNotNull())
    days = F.datediff(F.col("next_at").cast("date"), F.col("snapshot_date").cast("date"))
    per_loan = moves.groupBy("from_bucket", "to_bucket", "loan_id").agg(F.count(F.lit(1)).alias("moves"), F.sum(days).alias("days"))
    pairs = per_loan.groupBy("from_bucket", "to_bucket").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("loans"), F.sum("days").alias("days"))
    # One row per pair of buckets is left here.
    return pairs.select("from_bucket", "to_bucket", "moves", "loans", (F.col("days") / F.col("moves")).alias("mean_days"),
                        (F.col("moves") / F.sum("moves").over(Window.partitionBy("from_bucket"))).alias("roll_rate"))
