"""What was on record at a point in time.

``totals_as_of`` answers, for many keys and times at once, what the events of
a key add up to until then.  Each key's time line is cut into days.  Whole days
are summed first, and only the events of the asked day itself are put in
order, so a key with very many events is spread over as many tasks as it has
days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators.loans import inquiry_rows, store_responses

# Days from funding until it is known whether the first payment was missed.
OUTCOME_DAYS = 21


def totals_as_of(asked: DataFrame, events: DataFrame, inclusive: bool, sums: tuple[str, ...] = (),
                 highest: tuple[str, ...] = ()) -> DataFrame:
    """``(id, *sums, *highest)``: totals of the events of each asked row's key up to its time.

    ``asked`` has ``(id, key, at)`` with unique ids, ``events`` has ``(key,
    at)`` and the named columns.  Events at the very time asked for count only
    if ``inclusive``.  A key without events, or a NULL key, gives sums of 0
    and NULL for ``highest``.
    """
    columns = (*sums, *highest)
    kinds = {c: events.schema[c].dataType for c in columns}
    # Among equal times, what comes first is counted.
    rows = events.where(F.col("key").isNotNull()).select(
        "key", "at", F.lit(not inclusive).alias("later"), F.lit(None).cast(asked.schema["id"].dataType).alias("id"), *columns
    ).unionByName(asked.where(F.col("key").isNotNull()).select(
        "key", "at", F.lit(inclusive).alias("later"), "id", *[F.lit(None).cast(kinds[c]).alias(c) for c in columns]
    )).withColumn("day", F.col("at").cast("date"))

    def total(c: str) -> Column:
        return F.sum(c) if c in sums else F.max(c)

    so_far = Window.partitionBy("key", "day").orderBy("at", "later").rowsBetween(Window.unboundedPreceding, 0)
    today = rows.select("id", "key", "day", *[total(c).over(so_far).alias(c) for c in columns]).where(F.col("id").isNotNull())
    days_before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("key", "day").agg(*[total(c).alias(c) for c in columns]).select(
        "key", "day", *[total(c).over(days_before).alias(f"{c}_before") for c in columns])
    found = today.join(before, ["key", "day"]).select(
        "id", *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in sums],
        *[F.greatest(c, f"{c}_before").alias(c) for c in highest])
    return asked.select("id").join(found, "id", "left").select(
        "id", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums], *highest)


def _asked(base: DataFrame, key: Column | str) -> DataFrame:
    return base.select(F.col("loan_id").alias("id"), (F.col(key) if isinstance(key, str) else key).alias("key"),
                       F.col("funding_date").alias("at"))


def bureau_at_funding(base: DataFrame, bureau_responses: DataFrame) -> DataFrame:
    """``(id, response)``: the applicant's latest bureau response by the time each loan was funded."""
    responses = store_responses(bureau_responses).select(
        F.col("applicant_id").alias("key"), F.col("created_at").alias("at"), F.struct("response_id", "risk_score").alias("response"))
    return totals_as_of(_asked(base, "applicant_id"), responses, True, highest=("response",))


def loan_history_at_funding(base: DataFrame, loans: DataFrame, bureau_responses: DataFrame, inquiries: DataFrame) -> DataFrame:
    """What was known about each base loan's borrower when it was funded.

    The bureau response is the latest one by then; counts cover inquiries by
    then, the customer's earlier loans, and those of them known to have
    defaulted on their first payment.
    """

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    calls = inquiry_rows(inquiries, more=("requested_at",)).select(
        F.col("ssn_key").alias("key"), F.col("requested_at").alias("at"), one.alias("inquiries"))
    funded = loans.select(F.col("customer_id").alias("key"), F.col("funding_date").alias("at"),
                          one.alias("earlier_loans"), none.alias("earlier_defaults"))
    known = loans.where(F.col("is_fpd") == 1).select(
        F.col("customer_id").alias("key"), (F.col("funding_date") + F.expr(f"INTERVAL {OUTCOME_DAYS} DAYS")).alias("at"),
        none.alias("earlier_loans"), one.alias("earlier_defaults"))
    return (
        bureau_at_funding(base, bureau_responses)
        .join(totals_as_of(_asked(base, F.rtrim("ssn")), calls, True, sums=("inquiries",)), "id")
        .join(totals_as_of(_asked(base, "customer_id"), funded.unionByName(known), False, sums=("earlier_loans", "earlier_defaults")), "id")
        .select(F.col("id").alias("loan_id"), "response.response_id", "response.risk_score",
                "inquiries", "earlier_loans", "earlier_defaults")
    )
