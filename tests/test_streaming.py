"""Streams equal their batch results and survive a stop and restart without loss or repeats."""

import os

from loanwise.plans import jobs
from loanwise.sources.tables import read_table
from loanwise.streaming import scoring as st


def test_request_stream_restarts_without_loss_or_repeats(spark, sf001, scratch):
    source = os.path.join(scratch, "src")
    requests = read_table(spark, sf001, "score_requests")
    first, second = requests.randomSplit([0.5, 0.5], seed=1)
    first.repartition(3).write.parquet(os.path.join(source, "score_requests.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    st.run_until_caught_up(st.request_stream(spark, source, max_files_per_trigger=1), out, ck)
    second.repartition(2).write.mode("append").parquet(os.path.join(source, "score_requests.parquet"))
    st.run_until_caught_up(st.request_stream(spark, source, max_files_per_trigger=1), out, ck)
    result = st.run_until_caught_up(st.request_stream(spark, source), out, ck)
    batch = jobs.score_requests_job(spark, sf001)
    assert result.count() == batch.count() == result.select("request_id").distinct().count()
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))


def test_loan_stream_equals_batch_stand_in_scores(spark, sf001):
    stream = jobs.score_loan_stream_job(spark, sf001)
    batch = jobs.score_golden_model_job(spark, sf001)
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))
