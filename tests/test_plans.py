"""Physical-plan checks: no nested-loop or Cartesian joins, pushed-down filters, no UDF in preprocessing."""

from loanwise.operators import preprocess as pp
from loanwise.operators import scoring as sc
from loanwise.plans import jobs
from loanwise.plans.features import loan_features


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_uses_equi_joins_only(spark, sf001):
    text = plan(jobs.loan_features_job(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_side_filters_reach_the_scan(spark, sf001):
    text = jobs.delinquency_snapshot_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_date), GreaterThanOrEqual(snapshot_date" in text
    text = plan(jobs.latest_bureau_scores_job(spark, sf001))
    assert "StringStartsWith(store_id,0001)" in text
    text = plan(jobs.first_payments_job(spark, sf001))
    assert "EqualTo(period,1)" in text


def test_preprocessing_is_one_narrow_native_projection(spark, sf001):
    rows = jobs.loan_model_inputs_job(spark, sf001)
    base = plan(rows)
    text = plan(pp.preprocess_features(rows, sc.STAND_IN_ARTIFACTS))
    assert text.count("Exchange") <= base.count("Exchange")
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_request_scoring_does_not_shuffle(spark, sf001):
    text = plan(jobs.score_requests_job(spark, sf001))
    assert "Exchange" not in text and "Generate" not in text


def test_feature_table_reads_each_fan_out_source_once(spark, sf001):
    import re

    tables = jobs._tables(spark, sf001, *jobs.FEATURE_TABLES)
    text = loan_features(tables, jobs.AS_OF)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?Location: [^\[\n]*\[[^\]]*/(\w+)\.parquet\]", text)
    widths: dict[str, list[int]] = {}
    for cols, name in scans:
        widths.setdefault(name, []).append(len(cols.split(",")))
    for name in ("snapshots", "customers"):
        assert len(widths[name]) == 1, (name, widths[name])
    # Payments are read once as rows and once for the fatal count of each loan.
    assert len(widths["payments"]) == 2, widths["payments"]
    # Loans and leads also feed the band join's key-and-day pass, which reads two columns.
    for name in ("loans", "leads"):
        full = [w for w in widths[name] if w > 2]
        assert len(full) == 1 and len(widths[name]) <= 2, (name, widths[name])


def test_hot_key_left_join_lets_adaptive_execution_split_the_hot_key(spark):
    from pyspark.sql import functions as F

    from loanwise.operators.joins import left_join_hot_keys

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up rows: one key holds a third of the right side, with payloads that do not compress.
        def key(c):
            return F.when(c % 3 == 0, F.lit("hot")).otherwise(c.cast("string"))
        left = spark.range(3000).select(key(F.col("id")).alias("k"), F.col("id").alias("a"))
        right = spark.range(60000).select(key(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("b"))
        joined = left_join_hot_keys(left, right, "k").groupBy().agg(
            F.count(F.lit(1)).alias("n"), F.count("b").alias("matched")
        )
        row = joined.collect()[0]
        hot_left, hot_right = len(range(0, 3000, 3)), len(range(0, 60000, 3))
        cold_matches = sum(1 for i in range(3000) if i % 3)
        assert row["matched"] == hot_left * hot_right + cold_matches
        assert row["n"] == row["matched"] + (3000 - hot_left - cold_matches)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
