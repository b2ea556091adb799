"""Scoring raw request payloads and rendering responses.

Each request row is scored on its own: records are decoded into an array and
every preprocessing step and the tree model are applied per element with
``transform``.  The job is a single narrow projection, so it runs unchanged
on a batch table or a stream, keeps record order without a sort, and never
shuffles requests.  Only the trees of a large model leave the JVM: they are
evaluated for a whole batch of requests at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators.preprocess import Artifacts, encoded, encoded_name
from loanwise.operators.scoring import STAND_IN_ARTIFACTS, STAND_IN_MODEL
from loanwise.operators.trees import EXPRESSION_NODE_LIMIT, TreeModel, list_margins, margin_expression
from loanwise.plans.features import MODEL_FEATURES
from loanwise.sources.requests import decoded_requests, typed_inputs


def score_requests(requests: DataFrame, artifacts: Artifacts = STAND_IN_ARTIFACTS,
                   model: TreeModel = STAND_IN_MODEL) -> DataFrame:
    """request_id, probabilities ([p0, p1] per record), scores (1000 * p0) and error."""
    decoded = decoded_requests(requests)

    def inputs(r):
        x = encoded(typed_inputs({c: r[c] for c in MODEL_FEATURES}), artifacts)
        return {encoded_name(c): x[c] for c in MODEL_FEATURES}

    if len(model.nodes) <= EXPRESSION_NODE_LIMIT:
        margins = F.transform("records", lambda r: margin_expression(model, inputs(r)))
    else:
        margins = list_margins(model, F.transform("records", lambda r: F.array(*[inputs(r)[f] for f in model.features])))
    p1 = decoded.select("request_id", margins.alias("_m"), "error").select(
        "request_id", F.transform("_m", lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(-m))).alias("_p1"), "error")
    return p1.select(
        "request_id",
        F.transform("_p1", lambda p: F.array(F.lit(1.0) - p, p)).alias("probabilities"),
        F.transform("_p1", lambda p: F.lit(1000.0) * (F.lit(1.0) - p)).alias("scores"),
        "error",
    )


def format_score_responses(scored: DataFrame) -> DataFrame:
    """JSON response body ``[[[p0, p1], ...], [score, ...]]`` per request without error."""
    body = F.concat(F.lit("["), F.to_json("probabilities"), F.lit(","), F.to_json("scores"), F.lit("]"))
    return scored.where(F.col("error").isNull()).select("request_id", body.alias("response"))
