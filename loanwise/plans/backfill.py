"""Feature tables of past days, one stored partition for each.

The joins run once for up to ``DAYS_AT_ONCE`` days.  A day then only picks its
snapshots from the joined rows, without a shuffle, and replaces its own
partition, so a run that stopped, or a day whose snapshots were corrected, is
simply run again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.plans.features import features_of_day, undated_features
from loanwise.session import stored

# Days whose snapshots are joined together.
DAYS_AT_ONCE = 31
# Days written at the same time, so that the last tasks of one leave no core idle.
WRITES_AT_ONCE = 4
# Rows in a file of the joined table; loans that match very many inquiries are read by several tasks.
FILE_ROWS = 500_000


def days_to_fill(snapshots: DataFrame) -> list[dt.date]:
    """The day after each calendar day that has snapshots."""
    days = snapshots.select(F.date_add(F.col("snapshot_date").cast("date"), 1).alias("day")).distinct()
    return sorted(r["day"] for r in days.collect())


def backfill_loan_features(tables: dict[str, DataFrame], output: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Write the feature table of each day to ``output/as_of=<day>``; one summary row per day.

    ``days`` defaults to all that the snapshots allow.  Partitions of other
    days stay as they are.  The summary is counted from the stored tables.
    """
    spark = tables["loans"].sparkSession
    days = days_to_fill(tables["snapshots"]) if days is None else sorted(set(days))
    listed = spark.createDataFrame([(day,) for day in days], "as_of date")
    paths = {day: os.path.join(output, f"as_of={day}") for day in days}
    for first in range(0, len(days), DAYS_AT_ONCE):
        some = days[first:first + DAYS_AT_ONCE]
        undated = stored(undated_features(tables, some), "undated-features", FILE_ROWS)

        def write(day: dt.date, undated: DataFrame = undated) -> None:
            features_of_day(undated, day).write.mode("overwrite").parquet(paths[day])

        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            list(pool.map(inheritable_thread_target(spark)(write), some))
    counts = ("feature_rows", "loans", "matched_loans", "late_loans")
    if not days:
        return listed.select("as_of", *[F.lit(0).cast("bigint").alias(c) for c in counts])
    per_loan = (
        spark.read.option("basePath", output).parquet(*paths.values()).groupBy(F.col("as_of").cast("date").alias("as_of"), "loan_id")
        .agg(F.count(F.lit(1)).alias("feature_rows"), F.count("snapshot_date").alias("matched"),
             F.count_if(F.col("is_late") == 1).alias("late"))
    )
    found = per_loan.groupBy("as_of").agg(
        F.sum("feature_rows").alias("feature_rows"), F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("matched") > 0).alias("matched_loans"), F.count_if(F.col("late") > 0).alias("late_loans"))
    return listed.join(found, "as_of", "left").select("as_of", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
