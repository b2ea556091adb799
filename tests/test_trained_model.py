"""Jobs that use a saved model, and drift of its inputs, against plain versions."""

import json
import math
import os

import pytest

from loanwise.plans import jobs
from loanwise.plans.features import MODEL_FEATURES, NUMERIC_FEATURES
from loanwise.sources.tables import read_table
from loanwise.streaming import scoring as st


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    jobs.tn.fit_gbt_model(jobs.loan_training_rows_job(spark, location), folder)
    return folder


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_a_restarted_loan_stream_equals_batch_scores(spark, sf001, saved, scratch):
    source = os.path.join(scratch, "src")
    os.makedirs(source)
    for name in st.LOAN_LOOKUPS:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    first, second = read_table(spark, sf001, "loans").randomSplit([0.5, 0.5], seed=1)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for part in (first, second):
        part.repartition(2).write.mode("append").parquet(os.path.join(source, "loans.parquet"))
        result = st.run_until_caught_up(st.trained_loan_stream(spark, source, saved, 1), out, checkpoint)
    batch = jobs.score_batch_job(spark, sf001, saved)
    assert result.columns == batch.columns
    assert _rows(result) == _rows(batch)


def _index(training, scoring, bin_of):
    bins = {bin_of(v) for v in training + scoring}
    total = 0
    for b in bins:
        t, s = (max(sum(bin_of(v) == b for v in side) / len(side), 0.0001) for side in (training, scoring))
        total += (s - t) * math.log(s / t)
    return total


def test_drift_matches_a_plain_index(spark, odd_dir, sf001):
    for location in (odd_dir, sf001):
        rows = jobs.clean_model_inputs_job(spark, location).join(
            jobs.loan_model_inputs_job(spark, location).select("loan_id", "is_fpd"), "loan_id").collect()
        levels = {(r.feature, r.level) for r in jobs.fit_frequent_levels_job(spark, location).collect()}
        found = {r.feature: r for r in jobs.feature_stability_job(spark, location).collect()}
        assert set(found) == set(MODEL_FEATURES)
        for c in MODEL_FEATURES:
            training = [r[c] for r in rows if r.is_fpd is not None]
            scoring = [r[c] for r in rows if r.is_fpd is None]
            if c in NUMERIC_FEATURES:
                known = sorted(v for v in training if v is not None and not math.isnan(v))
                edges = [known[-(-j * len(known) // 10) - 1] for j in range(1, 10)]
                def bin_of(v): return None if v is None or math.isnan(v) else sum(e < v for e in edges)
            else:
                def bin_of(v): return v if v is None or (c, v) in levels else ("other",)
            assert (found[c].training_rows, found[c].scoring_rows) == (len(training), len(scoring))
            wanted = _index(training, scoring, bin_of) if training and scoring else None
            assert found[c].psi == pytest.approx(wanted, abs=1e-9)
            assert found[c].drifted == (None if wanted is None else wanted > 0.25)
