"""Scoring model rows: encoded features, class probabilities, a 0-1000 score, a class.

``score = 1000 * p0`` (unrounded), so a high score means low default risk;
``predicted`` is 1 when ``p1 > 0.5``.  The model runs once per row and the
class and score are derived from that one probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators.attribution import effect_list
from loanwise.operators.preprocess import Artifacts, encoded, encoded_name, input_columns
from loanwise.operators.trees import EXPRESSION_NODE_LIMIT, TreeModel, list_margins, margin, probability_columns
from loanwise.plans.features import MODEL_FEATURES
from loanwise.sources.applications import application_inputs

# A small fixed stand-in model whose outputs can be checked by hand: bank name
# and payment-to-income ratio are the only inputs that matter.
STAND_IN_ARTIFACTS = Artifacts(
    fills={"bank_name": "CHASE", "pti": 0.125},
    levels={"bank_name": ("CHASE", "CITI")},
    modes={"bank_name": "CHASE"},
    encodings={"bank_name": {"CHASE": 0.125, "CITI": 0.25}},
)
STAND_IN_MODEL = TreeModel(
    nodes=(
        (0, 0, "pti_x", 0.25, 1, 2, 1, None),
        (0, 1, None, None, None, None, None, -1.0),
        (0, 2, None, None, None, None, None, 0.5),
        (1, 0, "bank_name_x", 0.1875, 1, 2, 2, None),
        (1, 1, None, None, None, None, None, -0.5),
        (1, 2, None, None, None, None, None, 0.25),
    ),
    base_margin=0.0,
)

# A hand-written stand-in ensemble over several encoded inputs, with missing
# values routed left in some splits and right in others.
STAND_IN_ENSEMBLE = TreeModel(
    nodes=(
        (0, 0, "pti_x", 0.15, 1, 2, 2, None),
        (0, 1, "salary_x", 3000.0, 3, 4, 3, None),
        (0, 2, None, None, None, None, None, 0.4),
        (0, 3, None, None, None, None, None, 0.1),
        (0, 4, None, None, None, None, None, -0.3),
        (1, 0, "state_x", 0.2, 1, 2, 1, None),
        (1, 1, None, None, None, None, None, -0.2),
        (1, 2, "customer_age_x", 30.0, 3, 4, 4, None),
        (1, 3, None, None, None, None, None, 0.35),
        (1, 4, None, None, None, None, None, 0.05),
        (2, 0, "affiliate_x", 0.25, 1, 2, 2, None),
        (2, 1, None, None, None, None, None, -0.15),
        (2, 2, None, None, None, None, None, 0.2),
    ),
    base_margin=-1.2,
)


def encoded_inputs(x, artifacts: Artifacts) -> dict:
    """Encoded inputs keyed by ``<feature>_x``."""
    enc = encoded(x, artifacts)
    return {encoded_name(c): enc[c] for c in MODEL_FEATURES}


def score_golden_model(model_inputs: DataFrame, artifacts: Artifacts = STAND_IN_ARTIFACTS,
                       model: TreeModel = STAND_IN_MODEL) -> DataFrame:
    """Score every model row with the stand-in model."""
    x = encoded_inputs(input_columns(), artifacts)
    step = model_inputs.select("loan_id", "is_fpd", x["bank_name_x"].alias("bank_name_x"), x["pti_x"].alias("pti_x"))
    scored = step.withColumn("_margin", margin(model, {**x, "bank_name_x": F.col("bank_name_x"), "pti_x": F.col("pti_x")}))
    probs = probability_columns(F.col("_margin"))
    return scored.select("loan_id", "is_fpd", "bank_name_x", "pti_x", *[probs[c].alias(c) for c in ("p0", "p1", "score", "predicted")])


def score_batch(df: DataFrame, artifacts: Artifacts, model: TreeModel, node_limit: int = EXPRESSION_NODE_LIMIT) -> DataFrame:
    """Input rows unchanged plus ``<feature>_x``, ``probability`` [p0, p1], ``score`` and ``predicted``.

    ``df`` is any table of caller records holding the eleven model inputs;
    extra columns pass through.
    """
    x = encoded_inputs(application_inputs(df), artifacts)
    with_x = df.withColumns(x)
    scored = with_x.withColumn("_margin", margin(model, {c: F.col(c) for c in x}, node_limit))
    probs = probability_columns(F.col("_margin"))
    return scored.select(
        *df.columns, *x,
        F.array(probs["p0"], probs["p1"]).alias("probability"),
        probs["score"].alias("score"),
        probs["predicted"].alias("predicted"),
    )


def explain_scores(model_inputs: DataFrame, artifacts: Artifacts, model: TreeModel) -> DataFrame:
    """``(loan_id, p1, reasons, effects)``: the inputs that raise each loan's default probability.

    An input's effect is how far ``p1`` falls when that input alone is
    missing.  Inputs with an effect above 0 are listed, largest first, ties in
    model order.  An input that is missing already has no effect.
    """
    x = encoded_inputs(input_columns(), artifacts)
    missing = encoded_inputs({c: F.lit(None) for c in MODEL_FEATURES}, artifacts)
    used = [c for c in MODEL_FEATURES if encoded_name(c) in model.features]
    variants = [x, *[{**x, encoded_name(c): missing[encoded_name(c)]} for c in used]]
    rows = F.array(*[F.array(*[v[f] for f in model.features]) for v in variants])
    scored = model_inputs.select("loan_id", list_margins(model, rows).alias("_m")).select(
        "loan_id", F.transform("_m", lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(-m))).alias("_p"))
    effects = F.array(*[
        F.struct((F.col("_p")[0] - F.col("_p")[i + 1]).alias("effect"), F.lit(-i).alias("place"), F.lit(c).alias("input"))
        for i, c in enumerate(used)])
    listed = scored.select(
        "loan_id", F.col("_p")[0].alias("p1"),
        F.sort_array(F.filter(effects, lambda e: e["effect"] > 0), asc=False).alias("_listed"))
    return listed.select("loan_id", "p1", F.col("_listed.input").alias("reasons"), F.col("_listed.effect").alias("effects"))


def risk_drivers_by_month(model_inputs: DataFrame, artifacts: Artifacts, model: TreeModel) -> DataFrame:
    """Per funding month and model input: how far the input moves the margin of the month's loans on average.

    ``model_inputs`` also has ``funding_date``.  Effects are Shapley values
    against a loan whose inputs are all missing, so a month's effects add up
    to its mean margin minus that loan's.
    """
    x = encoded_inputs(input_columns(), artifacts)
    nothing = encoded_inputs({c: F.lit(None) for c in MODEL_FEATURES}, artifacts)
    reference = model_inputs.sparkSession.range(1).select(*[c.cast("double").alias(n) for n, c in nothing.items()]).first()
    rows = model_inputs.select(F.trunc("funding_date", "month").alias("month"), *[c.alias(n) for n, c in x.items()])
    inputs = {n: F.col(n) for n in x}
    scored = rows.select("month", margin(model, inputs).alias("margin"),
                         effect_list(model, inputs, reference.asDict()).alias("effects"))
    used = {f: i for i, f in enumerate(model.features)}
    means = [F.avg(F.col("effects")[used[n]]) if n in used else F.lit(0.0) for n in map(encoded_name, MODEL_FEATURES)]
    months = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("loans"), F.avg("margin").alias("mean_margin"),
        F.array(*[F.struct(F.lit(c).alias("feature"), m.alias("mean_effect")) for c, m in zip(MODEL_FEATURES, means, strict=True)])
        .alias("drivers"))
    return months.select("month", "loans", "mean_margin", F.explode("drivers").alias("d")).select(
        "month", "d.feature", "loans", "mean_margin", "d.mean_effect")
