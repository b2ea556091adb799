"""Suggested names against a comparison of all pairs."""

import random

from loanwise.operators.misspellings import misspelt_names
from loanwise.plans import jobs


def _one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        touched = [c for i in differ for c in (a[i], b[i])]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and touched[:2] == touched[:1:-1]
        fits = len(differ) == 1 or swapped
    else:
        short, long = sorted((a, b), key=len)
        at = next((i for i in range(len(long)) if long[:i] + long[i + 1:] == short), None)
        fits, touched = at is not None, [] if at is None else [long[at]]
    return fits and not set(touched) & set("0123456789")


def _suggested(names):
    counts = {n: names.count(n) for n in set(names) if n}
    found = []
    for a, n in counts.items():
        better = sorted((-m, b.encode(), b) for b, m in counts.items() if m > n and _one_slip(a, b))
        if better:
            found.append((a, n, better[0][2], -better[0][0]))
    return sorted(found)


def _found(df):
    return sorted(map(tuple, df.collect()))


def test_suggestions_match_all_pairs(spark):
    r = random.Random(7)
    # Made-up short names over few characters, so that many are one slip apart.
    names = ["".join(r.choices("AB 1é😀", k=r.randint(0, 5))) for _ in range(1500)] + [None, "", "AAAAAA", "X" * 3000]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    wanted = _suggested(names)
    assert len(wanted) > 100
    assert _found(misspelt_names(rows, "name")) == wanted
    assert misspelt_names(rows.limit(0), "name").count() == 0


def test_bank_names_match_all_pairs(spark, sf001, odd_dir):
    for location in (sf001, odd_dir):
        names = [r.canonical_name for r in jobs.canonical_bank_names_job(spark, location).collect()]
        assert _found(jobs.misspelt_bank_names_job(spark, location)) == _suggested(names)
