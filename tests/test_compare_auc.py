"""The comparison of two scores against the plain formula over all pairs."""

import random
from statistics import variance

import pytest

from loanwise.operators.metrics import compare_auc
from loanwise.plans import jobs

COLUMNS = "y int, a double, b double"


def _plain(rows):
    rows = [r for r in rows if None not in r]
    positives, negatives = ([r[1:] for r in rows if r[0] == y] for y in (1, 0))

    def above(p, n):
        return (p > n) + (p == n) / 2

    def share(row, others, score, sign):
        return sum(above(sign * row[score], sign * o[score]) for o in others) / len(others)

    first, second = (sum(share(p, negatives, s, 1) for p in positives) / len(positives) for s in (0, 1))
    error = sum(
        variance([share(r, others, 0, sign) - share(r, others, 1, sign) for r in own]) / len(own)
        for own, others, sign in ((positives, negatives, 1), (negatives, positives, -1))) ** 0.5
    return len(rows), len(positives), first, second, first - second, error, first - second > 1.96 * error


@pytest.mark.parametrize("per_bucket", [5, 50_000])
def test_comparison_matches_all_pairs(spark, scratch, per_bucket):
    r = random.Random(3)
    rows = []
    for _ in range(300):
        y = r.choice([0, 0, 1, None])
        rows.append((y, round(r.gauss(y or 0, 1), 1), r.choice([None, 0.0, 1.0, float(r.randint(0, 9))])))
    found = tuple(compare_auc(spark.createDataFrame(rows, COLUMNS), "y", "a", "b", per_bucket).first())
    assert found == pytest.approx(_plain(rows), abs=1e-12)


def test_comparison_without_enough_rows(spark):
    def compared(rows):
        return tuple(compare_auc(spark.createDataFrame(rows, COLUMNS), "y", "a", "b").first())

    assert compared([]) == (0, 0, *[None] * 5)
    assert compared([(1, 1.0, 2.0)]) == (1, 1, *[None] * 5)
    assert compared([(1, 1.0, 2.0), (0, 0.0, 2.0)]) == (2, 1, 1.0, 0.5, 0.5, None, None)


def test_model_is_compared_on_its_test_loans(spark, sf001, scratch):
    train = jobs._model_rows(spark, sf001)[1]
    jobs.shared_dir(spark)
    summary = jobs.tn.train_fpd_model(train, scratch).first()
    scored = jobs.tn.test_scores(train, scratch)
    assert scored.count() == summary.test_rows
    assert jobs.me.roc_auc(scored).first().auc == pytest.approx(summary.test_auc)
    found = jobs.model_versus_vendor_scores_job(spark, sf001, scratch).collect()
    assert [r.vendor_score for r in found] == list(jobs.mo.VENDOR_SCORES)
    assert all(0 < r.loans <= summary.test_rows and r.standard_error > 0 for r in found)
