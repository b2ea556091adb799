"""Feature tables and models of past dates."""

import datetime as dt

from pyspark.sql import functions as F

from loanwise.operators.loans import snapshots_by_day
from loanwise.plans import backfill, features, jobs, training
from loanwise.session import stored as stored_table
from oracle import bag_diff, rows_of_spark

DAYS = [dt.date(2021, 12, 20), dt.date(2022, 1, 1)]


def test_a_day_run_again_changes_nothing(spark, sf001, scratch):
    tables = jobs._tables(spark, sf001, *jobs.FEATURE_TABLES)
    assert set(DAYS) <= set(backfill.days_to_fill(tables["snapshots"]))
    first = rows_of_spark(backfill.backfill_loan_features(tables, scratch, DAYS))
    stored = {day: rows_of_spark(spark.read.parquet(f"{scratch}/as_of={day}")) for day in DAYS}
    again = rows_of_spark(backfill.backfill_loan_features(tables, scratch, DAYS[:1]))
    assert again == [r for r in first if r[0] == DAYS[0].isoformat()]
    for day in DAYS:
        rows = rows_of_spark(spark.read.parquet(f"{scratch}/as_of={day}"))
        wanted = features.loan_features(tables, day)
        assert spark.read.parquet(f"{scratch}/as_of={day}").columns == wanted.columns
        assert bag_diff(rows, stored[day]) == bag_diff(rows, rows_of_spark(wanted)) == ({}, {})
        row = next(r for r in first if r[0] == day.isoformat())
        loans, matched, late = (len({r[0] for r in rows if test(r)}) for test in (
            lambda r: True, lambda r: r[wanted.columns.index("snapshot_date")], lambda r: r[wanted.columns.index("is_late")] == 1))
        assert row[1:] == (len(rows), loans, matched, late)
    assert backfill.backfill_loan_features(tables, scratch, []).count() == 0


def test_a_day_picks_its_snapshots_without_a_shuffle(spark, sf001):
    tables = jobs._tables(spark, sf001, *jobs.FEATURE_TABLES)
    undated = stored_table(features.undated_features(tables, DAYS), "undated")
    plan = features.features_of_day(undated, DAYS[0])._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan
    assert "Exchange" not in plan
    assert "Join" not in plan


def test_snapshots_are_listed_for_the_day_after_them(spark):
    noon, last = dt.datetime(2021, 12, 19, 12), dt.datetime(2021, 12, 31, 23, 59, 59)
    rows = [(1, noon, 5), (1, noon, 5), (1, last, None), (2, dt.datetime(2021, 12, 20), 7), (None, last, 8)]
    snapshots = spark.createDataFrame(rows, "customer_id long, snapshot_date timestamp_ntz, days_since_due int").select(
        "*", *[F.lit(None).cast("int").alias(c) for c in ("current_period", "last_balance", "loan_status")])
    found = {r.customer_id: {day: [(x.snapshot_date, x.days_since_due) for x in listed] for day, listed in r.snapshots.items()}
             for r in snapshots_by_day(snapshots, DAYS).collect()}
    assert found == {1: {DAYS[0]: [(noon, 5)] * 2, DAYS[1]: [(last, None)]}, None: {DAYS[1]: [(last, 8)]}}


def test_a_month_is_trained_on_outcomes_known_before_it(spark, scratch, monkeypatch):
    day = dt.datetime(2021, 1, 1)
    rows = [(i, i % 2 if i < 210 else 0, day + dt.timedelta(days=i)) for i in range(240)]
    trained = {}

    def fit(train, folder, label):
        trained[folder[-10:]] = sorted(r.loan_id for r in train.collect())

    monkeypatch.setattr(training, "fit_gbt_model", fit)
    monkeypatch.setattr(training, "load_artifacts", lambda *_: (None, None))
    monkeypatch.setattr(training.pp, "preprocess_features", lambda tested, *_: tested)
    monkeypatch.setattr(training, "score_tree_ensemble", lambda tested, *_, keep: tested.withColumn("p1", F.lit(0.5)))
    table = spark.createDataFrame(rows, "loan_id long, is_fpd int, funding_date timestamp_ntz")
    found = training.backtest_fpd_model(table, scratch).orderBy("test_month").collect()
    assert [str(r.test_month) for r in found] == [f"2021-0{m}-01" for m in (4, 5, 6, 7, 8)]
    for r in found:
        known = [i for i, _, funded in rows if funded.date() < r.test_month - dt.timedelta(days=21)]
        tested = [y for _, y, funded in rows if funded.date().replace(day=1) == r.test_month]
        assert (r.train_rows, r.test_rows, r.test_positives) == (len(known), len(tested), sum(tested))
        assert r.test_auc == (0.5 if sum(tested) else None)
        assert trained.get(str(r.test_month)) == (known if sum(tested) else None)
