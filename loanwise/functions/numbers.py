"""Numeric rules of the feature query and of request typing, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanwise.functions.text import folded

# Pay periods per year by pay frequency (salary is monthly, so 12 per year).
PERIODS_PER_YEAR: dict[str, int] = {"biweekly": 26, "weekly": 52, "monthly": 12, "twice a month": 24}

# A finite decimal number, optionally signed, with an optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_span(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end`` (year(end) - year(start))."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def months_or_zero(years: Column | str, months: Column | str) -> Column:
    """``12 * years + months`` with a NULL part counted as 0, so never NULL."""
    return (F.coalesce(_col(years), F.lit(0)) * 12 + F.coalesce(_col(months), F.lit(0))).cast("int")


def months_strict(years: Column | str, months: Column | str) -> Column:
    """``12 * years + months``; NULL when either part is NULL."""
    return (_col(years) * 12 + _col(months)).cast("int")


def positive_flag(c: Column | str) -> Column:
    """1 when ``c > 0``, else 0 (NULL included)."""
    return F.when(_col(c) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def payment_to_income(payment: Column | str, salary: Column | str, frequency: Column | str) -> Column:
    """Payment as a share of pay per pay period, in double.

    Salary 0 gives the payment itself; a NULL salary, a NULL payment or a pay
    frequency other than the four known ones (compared ignoring case and
    trailing spaces) gives NULL.
    """
    p = _col(payment).cast("double")
    s = _col(salary).cast("double")
    f = folded(frequency)
    expr = F.when(s == 0, p)
    for name, periods in PERIODS_PER_YEAR.items():
        per_period = s * F.lit(12.0) / F.lit(float(periods)) if periods != 12 else s
        expr = expr.when(f == name, F.try_divide(p, per_period))
    return expr


def finite_number(text: Column | str) -> Column:
    """Parse text as a finite decimal number; anything else (``n/a``, NaN, inf, ``1d``) is NULL."""
    t = _col(text)
    value = F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL so that it counts as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
