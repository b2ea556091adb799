"""Loan-level operators of the feature extraction.

Base loans are the eligible loans that have an applicant.  Each function here
attaches one source to them: one-row-per-loan lookups keep the row count,
fan-out sources (first payments, leads, snapshots, e-mails, inquiries) give
one row per matching source row and one NULL row when nothing matches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.functions.json import json_scalar
from loanwise.functions.numbers import payment_to_income, positive_flag, year_span
from loanwise.functions.text import email_domain, folded, normalize_ssn, strip_placeholder, text_in, text_is
from loanwise.operators.customers import employment_picks
from loanwise.operators.joins import band_join, left_join_hot_keys, pick_highest

# Return codes of a first-period debit that are not fatal.
BENIGN_RETURN_CODES = ("R01", "R99", "R09")
# Days from lead date to funding date for a lead to belong to a loan.
LEAD_BAND = (-5, 15)
# Bureau store whose replies carry the risk score.
BUREAU_STORE = "0001"
# Outside data service whose inquiry log is matched by ssn.
INQUIRY_SERVICE = 30
# Where the requested ssn sits in an inquiry's request body.
INQUIRY_SSN_PATH = "$.DynamicRequestObject.ssn"

LOAN_COLUMNS = (
    "loan_id", "customer_id", "applicant_id", "funded_amount", "funding_date", "is_cycled", "is_fpd",
    "is_zpd", "loan_type", "loan_status", "source", "advertisement", "affiliate", "principal_paid",
    "payments_amount",
)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_window(day: dt.date, column: str) -> Column:
    """``column`` (timestamp_ntz) falls on calendar ``day``, as a range the scan can push down."""
    start = F.lit(day.isoformat()).cast("timestamp_ntz")
    end = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (F.col(column) >= start) & (F.col(column) < end)


def eligible_loans(loans: DataFrame) -> DataFrame:
    """New loans that were not cancelled; a NULL type or status drops the loan."""
    return loans.where(text_is("loan_type", "New Loan") & ~text_is("loan_status", "Cancelled"))


def base_loans(loans: DataFrame, applicants: DataFrame, customers: DataFrame) -> DataFrame:
    """Eligible loans with an applicant, with applicant and customer lookups.

    Carries every loan column plus migration_type ('NL' when NULL), app_status,
    the dash-free ssn, pay_frequency, dob, the customer's e-mail list and
    ``has_customer``.
    """
    apps = applicants.select(
        "applicant_id",
        F.coalesce(F.col("migration_type"), F.lit("NL")).alias("migration_type"),
        "app_status",
        normalize_ssn("ssn").alias("ssn"),
    )
    custs = customers.select(
        "customer_id", "pay_frequency", "dob", "emails", F.lit(True).alias("_has_customer")
    )
    return (
        eligible_loans(loans)
        .join(apps, "applicant_id", "inner")
        .join(custs, "customer_id", "left")
        .withColumn("has_customer", F.coalesce(F.col("_has_customer"), F.lit(False)))
        .drop("_has_customer")
    )


def applicant_loans(base: DataFrame) -> DataFrame:
    """The contract view of base loans: keys, applicant lookups and customer lookups."""
    return base.select(
        "loan_id", "customer_id", "applicant_id", "migration_type", "app_status", "ssn",
        "pay_frequency", "dob", "has_customer",
    )


def is_fatal_return(code: Column | str, benign=BENIGN_RETURN_CODES) -> Column:
    """A returned debit that is not benign; NULL (cleared) is not fatal, '' is."""
    code = F.col(code) if isinstance(code, str) else code
    return code.isNotNull() & ~text_in(code, benign)


def first_payment_rows(payments: DataFrame) -> DataFrame:
    """Period-1 payment rows (NULL period does not match), repeats kept."""
    return payments.where(F.col("period") == 1).select(
        "loan_id", "payment_id", "scheduled_payment", "return_code"
    )


def fatal_counts(payments: DataFrame) -> DataFrame:
    """Fatal first-period returns per loan_id, counting repeated rows each time."""
    return (
        payments.where((F.col("period") == 1) & is_fatal_return("return_code"))
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("fatal_returns"))
    )


def fatal_first_returns(base: DataFrame, payments: DataFrame) -> DataFrame:
    """Per base loan: fatal first-period returns and the 0/1 ``is_fatal`` flag."""
    counted = base.select("loan_id").join(fatal_counts(payments), "loan_id", "left")
    n = F.coalesce(F.col("fatal_returns"), F.lit(0)).cast("bigint")
    return counted.select("loan_id", n.alias("fatal_returns"), positive_flag(n).alias("is_fatal"))


def first_payments(base: DataFrame, payments: DataFrame) -> DataFrame:
    """Every period-1 payment row of each base loan; one NULL row when there is none."""
    return base.select("loan_id").join(first_payment_rows(payments), "loan_id", "left")


def lead_rows(leads: DataFrame) -> DataFrame:
    return leads.select("applicant_id", "lead_id", "lead_date", "bank_behavior_score", "credit_risk_score")


def loan_lead_matches(base: DataFrame, leads: DataFrame, band=LEAD_BAND) -> DataFrame:
    """Leads of the loan's applicant dated within the band around funding; NULL row if none."""
    joined = band_join(
        base.select("loan_id", "applicant_id", "funding_date"), lead_rows(leads),
        "applicant_id", "funding_date", "lead_date", *band,
    )
    return joined.select("loan_id", "lead_id", "lead_date", "bank_behavior_score", "credit_risk_score")


def _snapshot_columns() -> list[Column]:
    """The snapshot columns under their feature-table names."""
    return [
        F.col("snapshot_date"),
        F.col("current_period"),
        F.col("days_since_due"),
        F.col("current_period").alias("snapshot_current_period"),
        F.col("last_balance").alias("snapshot_balance"),
        F.col("loan_status").alias("snapshot_status"),
    ]


def snapshot_rows(snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Snapshot rows dated the day before ``as_of``, in feature-table column names."""
    day = as_date(as_of) - dt.timedelta(days=1)
    return snapshots.where(day_window(day, "snapshot_date")).select("customer_id", *_snapshot_columns())


def snapshots_by_day(snapshots: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Per customer, a map from each of ``days`` to its ``snapshot_rows``; days without any are missing."""
    as_of = F.date_add(F.col("snapshot_date").cast("date"), 1)
    listed = (
        snapshots.where(as_of.isin(list(days)))
        .groupBy("customer_id", as_of.alias("as_of"))
        .agg(F.collect_list(F.struct(*_snapshot_columns())).alias("rows"))
    )
    return listed.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("as_of", "rows"))).alias("snapshots"))


SNAPSHOT_COLUMNS = (
    "snapshot_date", "current_period", "days_since_due", "is_late", "snapshot_current_period",
    "snapshot_balance", "snapshot_status",
)


def delinquency_snapshot(base: DataFrame, snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Yesterday's snapshot rows of the loan's customer, with ``is_late``; NULL row if none."""
    joined = base.select("loan_id", "customer_id").join(snapshot_rows(snapshots, as_of), "customer_id", "left")
    return joined.withColumn("is_late", positive_flag("days_since_due")).select("loan_id", *SNAPSHOT_COLUMNS)


def store_responses(bureau_responses: DataFrame, store: str = BUREAU_STORE) -> DataFrame:
    return bureau_responses.where(F.col("store_id").startswith(store) & text_is("store_id", store))


def bureau_picks(bureau_responses: DataFrame, store: str = BUREAU_STORE) -> DataFrame:
    """Per applicant, the highest-id response from ``store`` (its score may be NULL)."""
    return pick_highest(store_responses(bureau_responses, store), "applicant_id", "response_id", ("risk_score",))


def latest_bureau_scores(base: DataFrame, bureau_responses: DataFrame) -> DataFrame:
    """Per base loan, response_id and risk_score of the applicant's latest store-0001 reply."""
    return (
        base.select("loan_id", "applicant_id")
        .join(bureau_picks(bureau_responses), "applicant_id", "left")
        .select("loan_id", "response_id", "risk_score")
    )


def loan_emails(base: DataFrame) -> DataFrame:
    """One row per e-mail of the loan's customer (repeats kept); one NULL row if none."""
    exploded = base.select("loan_id", F.explode_outer("emails").alias("email_address"))
    return exploded.withColumn("email_domain", email_domain("email_address"))


def inquiry_rows(inquiries: DataFrame, service: int = INQUIRY_SERVICE, more: Sequence[str] = ()) -> DataFrame:
    """Inquiries of ``service`` keyed by the requested ssn (trailing spaces removed), with ``more`` columns."""
    return (
        inquiries.where(F.col("service_id") == service)
        .select(
            F.rtrim(json_scalar("request_json", INQUIRY_SSN_PATH)).alias("ssn_key"),
            "inquiry_id",
            strip_placeholder("response_detail").alias("inquiry_response"),
            *more,
        )
        .where(F.col("ssn_key").isNotNull())
    )


def inquiry_matches(base: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Service-30 inquiries whose requested ssn equals the loan's ssn; NULL row if none.

    The log is the largest table and a QA ssn holds a large share of it, so
    the join is skew-safe (see ``left_join_hot_keys``).
    """
    loans = base.select("loan_id", F.rtrim("ssn").alias("ssn_key"))
    joined = left_join_hot_keys(loans, inquiry_rows(inquiries), "ssn_key")
    return joined.select("loan_id", "inquiry_id", "inquiry_response")


def customer_ages(base: DataFrame) -> DataFrame:
    """Calendar years between birth date and funding date per base loan."""
    return base.select("loan_id", "dob", "funding_date", year_span("dob", "funding_date").alias("customer_age"))


def customer_employment(base: DataFrame, employments: DataFrame) -> DataFrame:
    """Base loans with the chosen employment of their customer (NULL without a customer row)."""
    picked = employment_picks(employments)
    joined = base.join(picked, "customer_id", "left")
    guarded = {c: F.when(F.col("has_customer"), F.col(c)) for c in picked.columns if c != "customer_id"}
    guarded["employment_class"] = F.coalesce(F.when(F.col("has_customer"), F.col("employment_class")), F.lit(4))
    return joined.withColumns(guarded)


def payment_to_income_rows(base: DataFrame, payments: DataFrame, employments: DataFrame) -> DataFrame:
    """Per base-loan first-payment row: payment, monthly salary, pay frequency and pti."""
    loans = customer_employment(base.select("loan_id", "customer_id", "pay_frequency", "has_customer"), employments)
    rows = loans.join(first_payment_rows(payments), "loan_id", "left")
    return rows.select(
        "loan_id", "scheduled_payment", "salary", "pay_frequency",
        payment_to_income("scheduled_payment", "salary", "pay_frequency").alias("pti"),
    )
