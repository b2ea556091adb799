"""Shapley values of model inputs against a walk through all orders."""

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from loanwise.operators import scoring as sc
from loanwise.operators.attribution import shapley_effects
from loanwise.operators.trees import TreeModel, _Packed
from loanwise.plans import jobs


def _random_model(r: np.random.Generator, features: list[str]) -> TreeModel:
    nodes = []
    for tree in range(6):
        for node in range(15):
            if node < 7:
                left, right = 2 * node + 1, 2 * node + 2
                nodes.append((tree, node, str(r.choice(features)), float(r.integers(0, 5)), left, right,
                              int(r.choice([left, right])), None))
            else:
                nodes.append((tree, node, *[None] * 5, float(r.normal())))
    return TreeModel((*nodes, (6, 0, *[None] * 5, 0.7)), 0.3)


def test_effects_match_all_orders():
    r = np.random.default_rng(5)
    features = ["a", "b", "c", "d"]
    model = _random_model(r, features)
    rows = r.integers(0, 5, (40, 4)).astype(float)
    rows[r.random(rows.shape) < 0.2] = np.nan
    reference = np.array([2.0, np.nan, 0.0, 4.0])
    packed = _Packed(model, features)
    wanted = np.zeros(rows.shape)
    orders = list(permutations(range(4)))
    for order in orders:
        mixed = np.tile(reference, (len(rows), 1))
        before = packed.margins(mixed)
        for f in order:
            mixed[:, f] = rows[:, f]
            after = packed.margins(mixed)
            wanted[:, f] += (after - before) / len(orders)
            before = after
    np.testing.assert_allclose(shapley_effects(model, features, rows, reference), wanted, atol=1e-12)


def test_effects_of_a_month_add_up_to_its_margin(spark, sf001):
    funded = spark.read.parquet(f"{sf001}/loans.parquet").select("loan_id", "funding_date")
    inputs = jobs.loan_model_inputs_job(spark, sf001).join(funded, "loan_id").cache()
    found = sc.risk_drivers_by_month(inputs, sc.STAND_IN_ARTIFACTS, sc.STAND_IN_ENSEMBLE)
    months = found.groupBy("month").agg(
        F.count("feature").alias("n"), F.max("loans").alias("loans"), (F.max("mean_margin") - F.sum("mean_effect")).alias("rest")).collect()
    assert {r.n for r in months} == {len(sc.MODEL_FEATURES)}
    assert sum(r.loans for r in months) == inputs.count()
    assert max(r.rest for r in months) - min(r.rest for r in months) < 1e-9
    assert sc.risk_drivers_by_month(inputs.limit(0), sc.STAND_IN_ARTIFACTS, sc.STAND_IN_ENSEMBLE).count() == 0
