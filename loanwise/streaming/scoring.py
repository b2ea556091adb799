"""Structured Streaming scorers for requests and newly funded loans.

Both are stateless: every request or loan is scored on its own, so there is
no watermark, window or state store, and late or out-of-order rows are
scored like any other.  Artifacts are plain literals in the plan, so they are
loaded once when the query starts.  Results go to a Parquet file sink with a
checkpoint: the sink's commit log makes each micro-batch land exactly once,
so a stopped and restarted query neither loses nor repeats rows.

The loan scorer is a stream-static plan: the streaming loans are joined to
lookups built from the other tables (applicant ids, one row per customer with
its picks, per-loan payment bounds), which Structured Streaming supports for
inner and left outer joins with the stream on the left.  A static side is
re-evaluated in every micro-batch, so the lookups are checkpointed to the
shared folder once when the query is defined; each batch then reads the
written lookups instead of re-aggregating payments and picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanwise.operators.preprocess import Artifacts
from loanwise.operators.scoring import STAND_IN_ARTIFACTS, STAND_IN_MODEL, score_batch, score_golden_model
from loanwise.operators.trees import TreeModel
from loanwise.plans.features import model_input_lookups, model_inputs_for
from loanwise.plans.requests import score_requests
from loanwise.session import shared_dir
from loanwise.sources.artifacts import load_artifacts
from loanwise.sources.tables import read_tables, stream_table

LOAN_LOOKUPS = ("applicants", "customers", "employments", "addresses", "bank_accounts", "payments")


def request_stream(spark: SparkSession, location: str, artifacts: Artifacts = STAND_IN_ARTIFACTS,
                   model: TreeModel = STAND_IN_MODEL, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame of scored requests."""
    return score_requests(stream_table(spark, location, "score_requests", max_files_per_trigger), artifacts, model)


def model_input_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming model inputs of arriving base loans."""
    shared_dir(spark)
    lookups = {name: df.checkpoint() for name, df in model_input_lookups(read_tables(spark, location, LOAN_LOOKUPS)).items()}
    return model_inputs_for(stream_table(spark, location, "loans", max_files_per_trigger), lookups)


def loan_stream(spark: SparkSession, location: str, artifacts: Artifacts = STAND_IN_ARTIFACTS,
                model: TreeModel = STAND_IN_MODEL, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame of scored base loans."""
    return score_golden_model(model_input_stream(spark, location, max_files_per_trigger), artifacts, model)


def trained_loan_stream(spark: SparkSession, location: str, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming counterpart of batch scoring with the model saved in ``folder``."""
    artifacts, model = load_artifacts(spark, folder)
    return score_batch(model_input_stream(spark, location, max_files_per_trigger), artifacts, model)


def start(scored: DataFrame, output: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Write ``scored`` to a Parquet table at ``output`` with its checkpoint."""
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start(output)


def run_until_caught_up(scored: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Consume everything available now, then return the result table."""
    query = start(scored, output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return scored.sparkSession.read.parquet(output)
