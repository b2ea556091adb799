"""Customer-level lookups: one active employment, address and bank account per customer.

Each pick takes the enabled link with the highest id (all fields from that
one row) and is keyed by ``customer_id``, so the loan-level joins that use
them share one hash partitioning on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.functions.numbers import months_or_zero, months_strict
from loanwise.functions.text import canonical_bank, employment_class
from loanwise.operators.joins import pick_highest

EMPLOYMENT_COLUMNS = ("salary", "job_years", "job_months", "employer_name", "work_department")
ADDRESS_COLUMNS = ("state", "residence_type")
BANK_COLUMNS = ("bank_name", "account_years", "account_months")


def enabled(df: DataFrame) -> DataFrame:
    """Rows whose ``is_enabled`` is 1 (0 and NULL are not enabled)."""
    return df.where(F.col("is_enabled") == 1)


def employment_classes(employments: DataFrame) -> DataFrame:
    """Income class of every employment record."""
    return employments.select(
        "employer_id", "customer_id", "employer_name", "work_department",
        employment_class("employer_name", "work_department").alias("employment_class"),
    )


def employment_picks(employments: DataFrame) -> DataFrame:
    """The enabled employment with the highest ``employer_id`` per customer_id, with derived columns."""
    picked = pick_highest(enabled(employments), "customer_id", "employer_id", EMPLOYMENT_COLUMNS)
    return with_employment_columns(picked)


def with_employment_columns(df: DataFrame) -> DataFrame:
    """Add ``employment_class`` (4 when no employment) and ``job_tenure_months``."""
    return df.withColumns({
        "employment_class": employment_class("employer_name", "work_department"),
        "job_tenure_months": months_strict("job_years", "job_months"),
    })


def address_picks(addresses: DataFrame) -> DataFrame:
    """The enabled address with the highest ``address_id`` per customer_id."""
    return pick_highest(enabled(addresses), "customer_id", "address_id", ADDRESS_COLUMNS)


def bank_picks(bank_accounts: DataFrame) -> DataFrame:
    """The enabled bank account with the highest ``bank_account_id`` per customer_id."""
    return pick_highest(enabled(bank_accounts), "customer_id", "bank_account_id", BANK_COLUMNS)


def with_bank_columns(df: DataFrame) -> DataFrame:
    """Add ``account_age_months`` (0 when there is no account)."""
    return df.withColumn("account_age_months", months_or_zero("account_years", "account_months"))


def active_employers(customers: DataFrame, employments: DataFrame) -> DataFrame:
    """One row per customer with its chosen enabled employment, income class and tenure."""
    picked = pick_highest(enabled(employments), "customer_id", "employer_id", EMPLOYMENT_COLUMNS)
    return with_employment_columns(customers.select("customer_id").join(picked, "customer_id", "left"))


def active_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer with its chosen enabled address."""
    return customers.select("customer_id").join(address_picks(addresses), "customer_id", "left")


def active_bank_accounts(customers: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """One row per customer with its chosen enabled bank account and account age."""
    return with_bank_columns(customers.select("customer_id").join(bank_picks(bank_accounts), "customer_id", "left"))


def canonical_bank_names(bank_accounts: DataFrame) -> DataFrame:
    """Upper-cased and canonical bank name of every bank account."""
    return bank_accounts.select(
        "bank_account_id", "bank_name",
        F.upper("bank_name").alias("upper_name"),
        canonical_bank("bank_name").alias("canonical_name"),
    )
