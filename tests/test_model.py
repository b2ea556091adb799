"""Fits, preprocessing, tree scoring and metrics on small made-up rows and on the tables."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanwise.operators import fit as fi
from loanwise.operators import metrics as me
from loanwise.operators import preprocess as pp
from loanwise.operators import scoring as sc
from loanwise.operators import trees as tr
from loanwise.plans import jobs
from loanwise.plans.features import MODEL_FEATURES

GOLDEN = [  # bank_name, pti, label -> p1, score, predicted
    ("jpmorgan chase", 0.1, 0, 0.182426, 817.574, 0),
    ("Citizens Bank", 0.25, 1, 0.679179, 320.821, 1),
    ("Tiny CU", None, 1, 0.320821, 679.179, 0),
    (None, 0.9, 0, 0.5, 500.0, 0),
]


def golden_rows(spark):
    rows = []
    for i, (bank, pti, label, *_) in enumerate(GOLDEN):
        row = {c: None for c in MODEL_FEATURES}
        row.update(loan_id=i, customer_id=i, is_fpd=label, bank_name=bank, pti=pti)
        rows.append(row)
    schema = "loan_id bigint, customer_id bigint, is_fpd int, " + ", ".join(
        f"{c} {'string' if c in pp.TEXT_FEATURES else 'double'}" for c in MODEL_FEATURES)
    return spark.createDataFrame([tuple(r[c] for c in ["loan_id", "customer_id", "is_fpd", *MODEL_FEATURES]) for r in rows], schema)


def test_golden_scores_and_metrics(spark):
    scored = sc.score_golden_model(golden_rows(spark)).orderBy("loan_id").collect()
    for row, (_, _, _, p1, score, predicted) in zip(scored, GOLDEN):
        assert abs(row["p1"] - p1) < 1e-6 and abs(row["score"] - score) < 1e-3 and row["predicted"] == predicted
        assert abs(row["p0"] + row["p1"] - 1) < 1e-12
    df = sc.score_golden_model(golden_rows(spark))
    rates = me.classification_rates(df).first()
    assert (rates["tp"], rates["fp"], rates["fn"], rates["tn"]) == (1, 0, 1, 2)
    assert (rates["precision"], rates["recall"], rates["accuracy"]) == (1.0, 0.5, 0.75)
    assert me.roc_auc(df).first()["auc"] == pytest.approx(0.75)
    assert me.roc_auc_binned(df).first()["auc"] == pytest.approx(0.75)
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in me.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    total = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(3)
    labels = [rng.randint(0, 1) for _ in range(600)]
    scores = [round(rng.random() * (1 + y), 2) for y in labels]
    df = spark.createDataFrame(list(zip(labels, scores)), "is_fpd int, p1 double")
    exact = me.roc_auc(df, scores_per_bucket=10).first()
    assert exact["auc"] == pytest.approx(brute_auc(labels, scores), abs=1e-12)
    assert abs(me.roc_auc_binned(df).first()["auc"] - exact["auc"]) <= 0.005
    empty = spark.createDataFrame([(1, 0.3), (None, 0.2)], "is_fpd int, p1 double")
    assert me.roc_auc(empty).first()["auc"] is None


def test_binned_auc_is_close_where_one_class_is_rare(spark):
    rows = [(0, 0.5)] * 50_000 + [(0, 0.5 + i / 1e5) for i in range(49_950)] + [(1, 0.5 + i / 1e9) for i in range(1, 51)]
    df = spark.createDataFrame(rows, "is_fpd int, p1 double")
    assert abs(me.roc_auc_binned(df).first()["auc"] - me.roc_auc(df).first()["auc"]) <= 0.005


def test_ranks_outside_their_bracket_are_searched_again(spark):
    df = spark.createDataFrame([(float(i % 500),) for i in range(2000)], "salary double")
    found = fi.values_at_ranks(df, ["salary"], [0.5], lambda n: [0, n // 2, n - 1])
    assert found == {"salary": {0: 0.0, 1000: 250.0, 1999: 499.0}}


def test_exact_median_and_modes(spark):
    rng = np.random.default_rng(5)
    values = [float(v) for v in rng.integers(0, 40, size=1001)] + [float("nan"), None]
    even = values[:-3] + [7.0]
    df = spark.createDataFrame([(v, w) for v, w in zip(values, even + [None, None])], "customer_age double, salary double")
    med = fi.exact_medians(df, ["customer_age", "salary"])
    assert med["customer_age"] == float(np.median([v for v in values if v is not None and not math.isnan(v)]))
    assert med["salary"] == float(np.median(even))
    approx = fi.approx_medians(df, ["customer_age"])["customer_age"]
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    below = sum(v < approx for v in clean)
    above = sum(v > approx for v in clean)
    assert below <= len(clean) / 2 + 0.01 * len(clean) and above <= len(clean) / 2 + 0.01 * len(clean)
    texts = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("",), (None,)], "state string")
    assert fi.modes(fi.value_counts(texts, ["state"])).first()["mode"] == "a"


def test_folding_and_encoding_rules(spark):
    arts = pp.Artifacts(levels={"state": ("CA", "TX")}, modes={"state": "TX"}, encodings={"state": {"CA": 0.5}})
    df = spark.createDataFrame([(s,) for s in ["CA", "ca", "TX", None, ""]], "state string")
    x = {"state": F.col("state"), **{c: F.lit(None).cast("string") for c in pp.TEXT_FEATURES if c != "state"}}
    rare = [r[0] for r in df.select(pp.fold_rare(x, arts.levels)["state"]).collect()]
    mode = [r[0] for r in df.select(pp.fold_to_mode(x, arts.levels, arts.modes)["state"]).collect()]
    enc = [r[0] for r in df.select(pp.target_encode(pp.fold_rare(x, arts.levels), arts.encodings)["state"]).collect()]
    assert rare == ["CA", "rare", "TX", "rare", "rare"]
    assert mode == ["CA", "TX", "TX", "TX", "TX"]
    assert enc == [0.5, None, None, None, None]


def random_model(seed, trees=25, depth=4, features=("a_x", "b_x", "c_x")):
    rng = random.Random(seed)
    nodes = []
    for t in range(trees):
        counter = [0]

        def grow(level):
            nid = counter[0]
            counter[0] += 1
            if level == depth or rng.random() < 0.2:
                nodes.append((t, nid, None, None, None, None, None, rng.uniform(-1, 1)))
                return nid
            slot = len(nodes)
            nodes.append(None)
            left, right = grow(level + 1), grow(level + 1)
            nodes[slot] = (t, nid, rng.choice(features), float(np.float32(rng.uniform(0, 1))), left, right,
                           rng.choice([left, right]), None)
            return nid
        grow(0)
    return tr.TreeModel(tuple(nodes), base_margin=0.3)


def test_expression_and_vectorised_tree_scoring_agree(spark):
    model = random_model(11)
    rng = random.Random(2)
    rows = [(i, *[None if rng.random() < 0.1 else (float("nan") if rng.random() < 0.05 else rng.random()) for _ in range(3)])
            for i in range(400)]
    rows.append((400, 0.5, 0.5, 0.5))
    df = spark.createDataFrame(rows, "loan_id bigint, a_x double, b_x double, c_x double")
    by_expr = {r["loan_id"]: r["margin"] for r in tr.score_tree_ensemble(df, model, node_limit=10**6).collect()}
    by_udf = {r["loan_id"]: r["margin"] for r in tr.score_tree_ensemble(df, model, node_limit=0).collect()}
    assert by_expr.keys() == by_udf.keys()
    assert all(abs(by_expr[k] - by_udf[k]) < 1e-9 for k in by_expr)


def test_node_table_round_trip(spark):
    model = random_model(4, trees=3)
    assert tr.TreeModel.from_frame(model.to_frame(spark)) == model


def test_score_batch_keeps_inputs(spark, sf001):
    rows = jobs.loan_model_inputs_job(spark, sf001)
    out = sc.score_batch(rows, sc.STAND_IN_ARTIFACTS, sc.STAND_IN_MODEL)
    golden = {r["loan_id"]: r["p1"] for r in sc.score_golden_model(rows).collect()}
    for r in out.limit(200).collect():
        assert abs(r["probability"][1] - golden[r["loan_id"]]) < 1e-12
        assert abs(sum(r["probability"]) - 1) < 1e-9 and r["score"] == pytest.approx(1000 * r["probability"][0])
    assert out.columns[: len(rows.columns)] == rows.columns


def test_exact_median_with_a_hot_value(spark):
    rng = np.random.default_rng(11)
    # A third of all rows share one value; the rest spread on both sides of it.
    values = [5.0] * 700 + [float(v) for v in rng.normal(5.0, 3.0, size=1400)]
    df = spark.createDataFrame([(v,) for v in values], "pti double")
    assert fi.exact_medians(df, ["pti"])["pti"] == float(np.median(values))
    shifted = values + [100.0]
    df = spark.createDataFrame([(v,) for v in shifted], "pti double")
    assert fi.exact_medians(df, ["pti"])["pti"] == float(np.median(shifted))


def test_score_bands_match_a_brute_force_count(spark):
    rows = [(1, 1000.0, 0.0), (0, 999.9, 0.0001), (None, 950.0, 0.05), (1, 0.0, 1.0), (0, 100.0, 0.9),
            (1, 99.99, 0.9001), (None, None, None), (0, 450.0, 0.55)]
    df = spark.createDataFrame(rows, "is_fpd int, score double, p1 double")
    got = {r["band_low"]: r for r in me.score_bands(df).collect()}
    assert sorted(got) == list(range(0, 1000, 100))
    for low, r in got.items():
        inside = [(y, p) for y, s, p in rows if s is not None and (low <= s < low + 100 or (low == 900 and s == 1000.0))]
        labelled = [y for y, _ in inside if y is not None]
        assert r["band_high"] == low + 100
        assert (r["loans"], r["labelled"], r["defaults"]) == (len(inside), len(labelled), sum(labelled))
        assert r["fpd_rate"] == (sum(labelled) / len(labelled) if labelled else None)
        want_p1 = sum(p for _, p in inside) / len(inside) if inside else None
        assert r["mean_p1"] == pytest.approx(want_p1) if inside else r["mean_p1"] is None
