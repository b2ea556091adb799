"""Text rules of the feature query, as native Column expressions.

Comparisons against codes ignore letter case and trailing spaces (leading
spaces count), matching a case-insensitive, trailing-space-insensitive
database collation.  Everything here stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered substring rules that map spellings of large banks to one name,
# applied to the upper-cased bank name; the first rule whose text occurs wins.
BANK_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("CHAS",), "CHASE"),
    (("BANK OF AMERICA", "BANKOFAMERICA", "BANKOF AMERICA"), "BANK OF AMERICA"),
    (("WELLS FARGO",), "WELLS FARGO"),
    (("PNC",), "PNC"),
    (("WACHOVIA",), "WACHOVIA"),
    (("WOODFOREST",), "WOODFOREST NATIONAL BANK"),
    (("CITI",), "CITI"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """Lower case with trailing spaces removed: the form used for code comparisons."""
    return F.lower(F.rtrim(_col(c)))


def text_is(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces; NULL when ``c`` is NULL."""
    return folded(c) == F.lit(value.lower().rstrip(" "))


def text_in(c: Column | str, values: Sequence[str]) -> Column:
    """``c`` is one of ``values`` ignoring case and trailing spaces; NULL when ``c`` is NULL."""
    return folded(c).isin([v.lower().rstrip(" ") for v in values])


def normalize_ssn(ssn: Column | str) -> Column:
    """Remove every ``-`` and nothing else (spaces stay)."""
    return F.replace(_col(ssn), F.lit("-"), F.lit(""))


def strip_placeholder(text: Column | str, placeholder: str = "{ADDRESS}") -> Column:
    """Remove every occurrence of ``placeholder`` in any letter case."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in placeholder)
    return F.regexp_replace(_col(text), F.lit("(?i)" + escaped), F.lit(""))


def email_domain(email: Column | str) -> Column:
    """Text after the first ``@`` of the right-trimmed address; the whole text without ``@``."""
    trimmed = F.rtrim(_col(email))
    return F.substr(trimmed, F.instr(trimmed, "@") + F.lit(1))


def canonical_bank(name: Column | str, rules=BANK_RULES) -> Column:
    """Upper-case ``name`` and apply the first matching substring rule; NULL stays NULL."""
    upper = F.upper(_col(name))
    expr = None
    for needles, target in rules:
        cond = None
        for needle in needles:
            hit = upper.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(upper)


def employment_class(employer: Column | str, department: Column | str) -> Column:
    """Income class of an employment: 1 benefits or retired, 2 no income, 3 self-employed, 4 other.

    Employer and department are compared without trailing spaces and ignoring
    case; the first matching class wins and a NULL text never matches.
    """
    e = folded(employer)
    w = folded(department)
    benefits = (
        e.startswith("ssi") | e.endswith("ssi") | e.startswith("social") | e.contains("disab")
        | e.contains("retire")
        | w.startswith("ssi") | w.startswith("social") | w.contains("diab") | w.startswith("retire")
    )
    no_income = e.contains("no income") | e.contains("unemploy") | e.isin("", "na", "n/a")
    self_employed = e.contains("self")
    return (
        F.when(benefits, F.lit(1))
        .when(no_income, F.lit(2))
        .when(self_employed, F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )
