"""How the loans funded in one month pay, payment by payment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators.loans import as_date


def repayment_vintages(base: DataFrame, payments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per funding month and payment period: loans due, loans that missed it, and loans that missed any so far.

    ``payments`` before the day ``as_of`` count.  A loan misses a period if it
    has payments in it and none of them cleared, so a returned debit that
    clears when presented again is not missed.
    """
    loans = base.select("loan_id", F.trunc("funding_date", "month").alias("vintage"))
    sizes = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"))
    before = F.col("payment_date") < F.lit(as_date(as_of).isoformat()).cast("timestamp_ntz")
    due = (
        payments.where(before & F.col("period").isNotNull())
        .groupBy("loan_id", "period").agg((F.count_if(F.col("return_code").isNull()) == 0).alias("missed"))
        .join(loans, "loan_id")
    )
    # A loan counts among those that ever missed from its first missed period on.
    first = Window.partitionBy("loan_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    marked = due.withColumn("first_miss", F.col("missed") & ~F.coalesce(F.bool_or("missed").over(first), F.lit(False)))
    periods = marked.groupBy("vintage", "period").agg(
        F.count(F.lit(1)).alias("due_loans"), F.count_if("missed").alias("missed_loans"),
        F.count_if("first_miss").alias("first_misses"))
    # One row per vintage and period is left here.
    so_far = Window.partitionBy("vintage").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return periods.withColumn("ever_missed_loans", F.sum("first_misses").over(so_far)).join(sizes, "vintage").select(
        "vintage", "period", "loans", "due_loans", "missed_loans", "ever_missed_loans",
        (F.col("ever_missed_loans") / F.col("loans")).alias("ever_missed_rate"))
