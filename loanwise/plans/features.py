"""The wide loan feature table and the per-loan model inputs derived from it.

``loan_features`` is one lazy plan.  Lookups that give a loan one row (the
applicant, the customer's picks, its fatal returns) are joined first, while a
loan still is one row.  Joins that multiply rows follow, and the inquiries come
last, because a QA ssn can make that fan-out large and it should not be
shuffled again.  E-mails are exploded from the customer row, which needs no
join at all.

``loan_model_inputs`` computes the same per-loan row without building the
fan-out product: the smallest e-mail domain is an array minimum over the
customer's list, and the smallest payment-to-income ratio is linear in the
payment, so it is reached at the smallest or the largest first payment, two
map-side aggregates per loan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.numbers import months_or_zero, payment_to_income, positive_flag, year_span
from loanwise.functions.text import email_domain, normalize_ssn
from loanwise.operators.customers import address_picks, bank_picks, employment_picks
from loanwise.operators.joins import band_join, left_join_hot_keys
from loanwise.operators.loans import (
    LEAD_BAND, SNAPSHOT_COLUMNS, bureau_picks, eligible_loans, fatal_counts, first_payment_rows, inquiry_rows,
    lead_rows, snapshot_rows, snapshots_by_day,
)

FEATURE_COLUMNS = (
    "loan_id", "customer_id", "applicant_id", "funded_amount", "funding_date", "migration_type",
    "is_cycled", "is_fpd", "is_zpd", "loan_type", "source", "advertisement", "affiliate", "app_status",
    "ssn", "snapshot_date", "current_period", "days_since_due", "is_late", "snapshot_current_period",
    "pay_frequency", "dob", "email_address", "salary", "employer_name", "work_department", "job_years",
    "job_months", "residence_type", "state", "account_years", "account_months", "bank_name",
    "risk_score", "principal_paid", "payments_amount", "snapshot_balance", "snapshot_status",
    "is_fatal", "scheduled_payment", "return_code", "lead_date", "bank_behavior_score",
    "credit_risk_score", "inquiry_response", "email_domain", "customer_age", "employment_class",
    "account_age_months", "pti", "job_tenure_months",
)

# The eleven model inputs, in model order.
MODEL_FEATURES = (
    "customer_age", "bank_name", "salary", "email_domain", "job_tenure_months", "pay_frequency",
    "funded_amount", "account_age_months", "state", "affiliate", "pti",
)
NUMERIC_FEATURES = ("customer_age", "salary", "job_tenure_months", "funded_amount", "account_age_months", "pti")
TEXT_FEATURES = ("bank_name", "email_domain", "pay_frequency", "state", "affiliate")


def _applicant_stage(t: dict[str, DataFrame]) -> DataFrame:
    apps = t["applicants"].select(
        "applicant_id",
        F.coalesce(F.col("migration_type"), F.lit("NL")).alias("migration_type"),
        "app_status",
        normalize_ssn("ssn").alias("ssn"),
    )
    return (
        eligible_loans(t["loans"])
        .join(apps, "applicant_id", "inner")
        .join(bureau_picks(t["bureau_responses"]).drop("response_id"), "applicant_id", "left")
    )


def customer_lookup(custs: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """One row per customers row: ``custs`` columns and the three picks, all keyed by customer_id.

    The picks hang off the customers row, so a loan whose customers row is
    missing gets no pick either.
    """
    picks = (
        employment_picks(t["employments"]).drop("employer_id"),
        address_picks(t["addresses"]).drop("address_id"),
        bank_picks(t["bank_accounts"]).drop("bank_account_id"),
    )
    joined = custs
    for pick in picks:
        joined = joined.join(pick, "customer_id", "left")
    return joined


def _with_customer(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a customer lookup and derive the columns that have a value even without a pick."""
    joined = df.join(lookup, "customer_id", "left")
    return joined.withColumns({
        "employment_class": F.coalesce(F.col("employment_class"), F.lit(4)),
        "account_age_months": months_or_zero(F.col("account_years"), F.col("account_months")),
    }).drop("_has_customer")


def _customer_stage(df: DataFrame, custs: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    return _with_customer(df, customer_lookup(custs, t))


def _feature_rows(t: dict[str, DataFrame], snapshots: DataFrame) -> DataFrame:
    """Every combination of a loan's fan-out rows, with the columns of ``snapshots``, joined by customer_id."""
    df = _applicant_stage(t)
    custs = t["customers"].select("customer_id", "pay_frequency", "dob", "emails", F.lit(True).alias("_has_customer"))
    df = _customer_stage(df, custs, t)
    df = df.join(fatal_counts(t["payments"]), "loan_id", "left")
    df = df.join(first_payment_rows(t["payments"]).drop("payment_id"), "loan_id", "left")
    df = df.join(snapshots, "customer_id", "left")
    df = band_join(df, lead_rows(t["leads"]), "applicant_id", "funding_date", "lead_date", *LEAD_BAND,
                   left_keys=t["loans"])
    df = df.withColumns({
        "is_fatal": positive_flag("fatal_returns"),
        "pti": payment_to_income("scheduled_payment", "salary", "pay_frequency"),
        "customer_age": year_span("dob", "funding_date"),
        "ssn_key": F.rtrim("ssn"),
    })
    ssn_keys = t["applicants"].select(F.rtrim(normalize_ssn("ssn")).alias("ssn_key"))
    df = left_join_hot_keys(df, inquiry_rows(t["inquiries"]).drop("inquiry_id"), "ssn_key", ssn_keys)
    df = df.withColumn("email_address", F.explode_outer("emails"))
    return df.withColumn("email_domain", email_domain("email_address"))


def loan_features(tables: dict[str, DataFrame], as_of: str | dt.date) -> DataFrame:
    """Every combination of a base loan's e-mail, lead, first-payment, snapshot and inquiry rows.

    Each fan-out source contributes one NULL row when nothing matches, so a
    loan's row count is the product of its per-source counts.
    """
    rows = _feature_rows(tables, snapshot_rows(tables["snapshots"], as_of))
    return rows.withColumn("is_late", positive_flag("days_since_due")).select(*FEATURE_COLUMNS)


def undated_features(tables: dict[str, DataFrame], days: Sequence[dt.date]) -> DataFrame:
    """The feature table without the snapshot columns, the only ones that depend on a date.

    In their place, ``snapshots`` maps each of ``days`` to the snapshots that
    the loan's customer has for it.  They are attached while a loan is still
    about one row, so that no day has to shuffle the wide table.
    """
    rows = _feature_rows(tables, snapshots_by_day(tables["snapshots"], days))
    return rows.select(*[c for c in FEATURE_COLUMNS if c not in SNAPSHOT_COLUMNS], "snapshots")


def features_of_day(undated: DataFrame, as_of: dt.date) -> DataFrame:
    """``loan_features`` of ``as_of``, one of the days given to ``undated_features``."""
    rows = undated.select("*", F.inline_outer(F.col("snapshots")[F.lit(as_of)]))
    return rows.withColumn("is_late", positive_flag("days_since_due")).select(*FEATURE_COLUMNS)


def _count_or_one(c) -> F.Column:
    return F.greatest(F.coalesce(c, F.lit(0)), F.lit(1)).cast("bigint")


def loan_row_multiplicity(tables: dict[str, DataFrame], as_of: str | dt.date) -> DataFrame:
    """Per base loan, rows contributed by each fan-out source and their product.

    Counts come from per-key aggregates joined one row per key, so a hot key
    (the QA ssn) is counted map-side and never expands.
    """
    t = tables
    base = (
        eligible_loans(t["loans"])
        .join(t["applicants"].select("applicant_id", normalize_ssn("ssn").alias("ssn")), "applicant_id", "inner")
        .join(t["customers"].select("customer_id", "emails"), "customer_id", "left")
    )
    leads = band_join(
        base.select("loan_id", "applicant_id", "funding_date"), lead_rows(t["leads"]),
        "applicant_id", "funding_date", "lead_date", *LEAD_BAND,
    ).groupBy("loan_id").agg(F.count("lead_id").alias("n_leads"))
    pays = first_payment_rows(t["payments"]).groupBy("loan_id").agg(F.count(F.lit(1)).alias("n_first_payments"))
    snaps = snapshot_rows(t["snapshots"], as_of).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_snapshots"))
    inqs = inquiry_rows(t["inquiries"]).groupBy("ssn_key").agg(F.count(F.lit(1)).alias("n_inquiries"))
    out = (
        base.withColumn("ssn_key", F.rtrim("ssn"))
        .join(snaps, "customer_id", "left")
        .join(inqs, "ssn_key", "left")
        .join(pays, "loan_id", "left")
        .join(leads, "loan_id", "left")
        .select(
            "loan_id",
            _count_or_one(F.size("emails")).alias("n_emails"),
            _count_or_one(F.col("n_leads")).alias("n_leads"),
            _count_or_one(F.col("n_first_payments")).alias("n_first_payments"),
            _count_or_one(F.col("n_snapshots")).alias("n_snapshots"),
            _count_or_one(F.col("n_inquiries")).alias("n_inquiries"),
        )
    )
    product = F.col("n_emails") * F.col("n_leads") * F.col("n_first_payments") * F.col("n_snapshots") * F.col("n_inquiries")
    return out.withColumn("feature_rows", product.cast("bigint"))


MODEL_INPUT_COLUMNS = ("loan_id", "customer_id", "is_fpd", *MODEL_FEATURES)


def model_input_lookups(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The lookup side of the model inputs: applicant ids, a per-customer lookup, per-loan payment bounds."""
    t = tables
    custs = t["customers"].select(
        "customer_id", "pay_frequency", "dob",
        F.array_min(F.transform(F.coalesce("emails", F.array()), email_domain)).alias("email_domain"),
        F.lit(True).alias("_has_customer"),
    )
    pays = first_payment_rows(t["payments"]).groupBy("loan_id").agg(
        F.min("scheduled_payment").alias("_min_payment"), F.max("scheduled_payment").alias("_max_payment")
    )
    return {
        "applicants": t["applicants"].select("applicant_id"),
        "customers": customer_lookup(custs, t),
        "payments": pays,
    }


def model_inputs_for(loans: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Model rows of the base loans among ``loans``, given ``model_input_lookups``."""
    df = eligible_loans(loans).select(
        "loan_id", "customer_id", "applicant_id", "is_fpd", "funded_amount", "funding_date", "affiliate"
    ).join(lookups["applicants"], "applicant_id", "inner")
    df = _with_customer(df, lookups["customers"])
    df = df.join(lookups["payments"], "loan_id", "left")
    pti = F.least(
        payment_to_income("_min_payment", "salary", "pay_frequency"),
        payment_to_income("_max_payment", "salary", "pay_frequency"),
    )
    return df.select(
        "loan_id", "customer_id", "is_fpd",
        year_span("dob", "funding_date").cast("double").alias("customer_age"),
        "bank_name",
        F.col("salary").cast("double").alias("salary"),
        "email_domain",
        F.col("job_tenure_months").cast("double").alias("job_tenure_months"),
        "pay_frequency",
        F.col("funded_amount").cast("double").alias("funded_amount"),
        F.col("account_age_months").cast("double").alias("account_age_months"),
        "state", "affiliate", pti.alias("pti"),
    )


def loan_model_inputs(tables: dict[str, DataFrame]) -> DataFrame:
    """One repeatable row per base loan with the eleven raw model inputs and the label.

    Equals reducing ``loan_features`` to the row with the smallest e-mail
    domain, then the smallest pti (NULLs last), without building that table.
    """
    return model_inputs_for(tables["loans"], model_input_lookups(tables))


def model_inputs_from_features(features: DataFrame) -> DataFrame:
    """The literal reduction of the feature table to one row per loan (for checking)."""
    w = Window.partitionBy("loan_id").orderBy(F.col("email_domain").asc_nulls_last(), F.col("pti").asc_nulls_last())
    picked = features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return picked.select(
        "loan_id", "customer_id", "is_fpd",
        *[F.col(c).cast("double").alias(c) if c in NUMERIC_FEATURES else F.col(c) for c in MODEL_FEATURES],
    )


def loan_training_rows(model_inputs: DataFrame) -> DataFrame:
    """Model rows whose first-payment-default outcome is known."""
    return model_inputs.where(F.col("is_fpd").isNotNull())


def fatal_rate_by_affiliate(base: DataFrame, fatal: DataFrame) -> DataFrame:
    """Share of base loans with a fatal first-payment return, per affiliate as stored."""
    return (
        base.select("loan_id", "affiliate")
        .join(fatal.select("loan_id", "is_fatal"), "loan_id", "inner")
        .groupBy("affiliate")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("is_fatal").cast("bigint").alias("fatal_loans"))
        .withColumn("fatal_share", F.col("fatal_loans") / F.col("loans"))
    )
