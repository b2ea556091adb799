"""Scalar rules on small hand-made rows, including odd values (NULL, '', padding, case)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from loanwise.functions.numbers import (
    finite_number, months_or_zero, months_strict, payment_to_income, positive_flag, year_span,
)
from loanwise.functions.text import canonical_bank, email_domain, employment_class, normalize_ssn, strip_placeholder
from loanwise.operators.loans import eligible_loans, is_fatal_return


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_email_domain(spark):
    rows = one_col(spark, ["a@x.com  ", "nope", "a@b@c", "a@", "", None, " p@Ünï.test"]).select(email_domain("v")).collect()
    assert [r[0] for r in rows] == ["x.com", "nope", "b@c", "", "", None, "Ünï.test"]


def test_customer_age_counts_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.datetime(2021, 1, 1)), (None, dt.datetime(2021, 1, 1))], "d date, f timestamp_ntz")
    assert [r[0] for r in df.select(year_span("d", "f")).collect()] == [21, None]


@pytest.mark.parametrize("employer, department, expected", [
    ("SSI benefits", None, 1), ("Messi", None, 1), ("retired, self", None, 1), ("Unemployed", None, 2),
    ("n/a", None, 2), ("", None, 2), ("NA  ", None, 2), ("Self", None, 3), ("Acme", None, 4), (None, None, 4),
    ("Acme", "Diabetes care", 1), ("Acme", "Disability", 4), ("Acme", "Retired", 1), ("Acme", "Semi-retired", 4),
    (" social", None, 4), (" ssi", None, 1), (None, "Social work", 1),
])
def test_employment_class(spark, employer, department, expected):
    df = spark.createDataFrame([(employer, department)], "e string, w string")
    assert df.select(employment_class("e", "w")).first()[0] == expected


def test_month_sums(spark):
    df = spark.createDataFrame([(2, 3), (None, 3), (None, None)], "y int, m int")
    assert [r[0] for r in df.select(months_or_zero("y", "m")).collect()] == [27, 3, 0]
    assert [r[0] for r in df.select(months_strict("y", "m")).collect()] == [27, None, None]


@pytest.mark.parametrize("frequency, salary, expected", [
    ("Biweekly", 2600, 0.1), ("Weekly", 2600, 0.2), ("Monthly", 2600, 0.046154), ("Twice a month", 2600, 0.092308),
    ("biweekly ", 2600, 0.1), ("Daily", 2600, None), ("Bi-Weekly", 2600, None), (None, 0, 120.0), ("Weekly", None, None),
])
def test_payment_to_income(spark, frequency, salary, expected):
    df = spark.createDataFrame([(Decimal("120.00"), None if salary is None else Decimal(salary), frequency)],
                               "p decimal(18,2), s decimal(18,2), f string")
    got = df.select(payment_to_income("p", "s", "f")).first()[0]
    assert (got is None and expected is None) or abs(got - expected) < 1e-6


def test_ssn_and_placeholder(spark):
    assert one_col(spark, ["900-00-0001", " 9-1 "]).select(normalize_ssn("v")).collect() == [("900000001",), (" 91 ",)]
    got = one_col(spark, ["x{ADDRESS}y", "{address}z{Address}", None]).select(strip_placeholder("v")).collect()
    assert [r[0] for r in got] == ["xy", "z", None]


def test_canonical_bank(spark):
    names = ["jpmorgan chase", "Citizens Bank", "PNC purchase", "BankofAmerica", "wellsfargo", None, "", "Wells Fargo NA", "woodforest"]
    got = [r[0] for r in one_col(spark, names).select(canonical_bank("v")).collect()]
    assert got == ["CHASE", "CITI", "CHASE", "BANK OF AMERICA", "WELLSFARGO", None, "", "WELLS FARGO", "WOODFOREST NATIONAL BANK"]


def test_fatal_returns_and_late_flag(spark):
    codes = ["R02", "", "R01", "R09", "R99", None, "r01", "R01 ", "R16"]
    got = [r[0] for r in one_col(spark, codes).select(is_fatal_return("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, True]
    days = spark.createDataFrame([(3,), (0,), (-2,), (None,)], "d int")
    assert [r[0] for r in days.select(positive_flag("d")).collect()] == [1, 0, 0, 0]


def test_eligible_loans(spark):
    rows = [("New Loan", "Active"), ("New Loan", "Cancelled"), ("New Loan", "cancelled "), ("New Loan", None),
            ("new loan ", "Paid Off"), (" New Loan", "Active"), ("Renewal", "Active"), (None, "Active")]
    df = spark.createDataFrame(rows, "loan_type string, loan_status string")
    assert sorted(eligible_loans(df).collect()) == sorted([("New Loan", "Active"), ("new loan ", "Paid Off")])


def test_finite_number(spark):
    texts = ["34", "0.0633", "1e-2", "-5", "n/a", "NaN", "Infinity", "1d", "", None, "1e400", " 34", ".5", "34\n"]
    got = [r[0] for r in one_col(spark, texts).select(finite_number("v")).collect()]
    assert got == [34.0, 0.0633, 0.01, -5.0, None, None, None, None, None, None, None, None, 0.5, None]


def test_rules_stay_native(spark):
    df = one_col(spark, ["a@b"]).select(email_domain("v"), canonical_bank("v"), employment_class("v", "v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None
