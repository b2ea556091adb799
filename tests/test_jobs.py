"""What callers can choose: the as-of date, output folders and saved models."""

import os

from loanwise.plans import jobs


def test_feature_table_is_written_for_its_date(spark, sf001, scratch):
    earlier = jobs.loan_features_job(spark, sf001, "2021-12-20", scratch)
    written = spark.read.parquet(os.path.join(scratch, "as_of=2021-12-20"))
    assert written.columns == earlier.columns
    assert written.count() == earlier.count() > 0
    days = {r[0] for r in written.selectExpr("to_date(snapshot_date)").distinct().collect() if r[0]}
    assert [str(d) for d in days] == ["2021-12-19"]


def test_saved_model_scores_without_training(spark, sf001, scratch, monkeypatch):
    rows, train = jobs._model_rows(spark, sf001)
    jobs.shared_dir(spark)
    jobs.tn.train_fpd_model(train, scratch)
    monkeypatch.setattr(jobs.tn, "train_fpd_model", None)
    first, again = (jobs.score_batch_job(spark, sf001, scratch).select("loan_id", "score").collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    assert len(first) == rows.count()
