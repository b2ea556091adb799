"""Request decoding and scoring against a brute-force decoder built on Python's json module."""

import json
import math

from pyspark.sql import functions as F

from loanwise.plans import jobs
from loanwise.plans.features import MODEL_FEATURES

BAD = object()


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (dict, list)):
        return BAD
    return json.dumps(v)


def brute_parse(payload):
    """Records as lists of eleven texts, or None for a payload that is an error."""
    try:
        # Numbers stay the text they are written as.
        doc = json.loads(payload, parse_float=str, parse_int=str)
    except (TypeError, ValueError):
        return None
    if isinstance(doc, list):
        if not all(isinstance(r, dict) for r in doc):
            return None
        return [[as_text(r.get(k)) for k in MODEL_FEATURES] for r in doc]
    if isinstance(doc, dict):
        if not all(v is None or isinstance(v, list) for v in doc.values()):
            return None
        lists = [doc.get(k) for k in MODEL_FEATURES]
        sizes = {len(v) for v in doc.values() if v is not None}
        if len(sizes) > 1:
            return None
        n = sizes.pop() if sizes else 0
        return [[None if v is None else as_text(v[i]) for v in lists] for i in range(n)]
    return None


def test_parse_matches_brute_force(spark, odd_dir):
    raw = {r["request_id"]: r["payload"] for r in jobs._requests(spark, odd_dir).collect()}
    parsed = jobs.parse_score_requests_job(spark, odd_dir).collect()
    errors = {r["request_id"] for r in parsed if r["error"] is not None}
    records = {}
    for r in parsed:
        if r["error"] is None:
            records.setdefault(r["request_id"], []).append((r["pos"], [r[c] for c in MODEL_FEATURES]))
    for rid, payload in raw.items():
        want = brute_parse(payload)
        if want is None:
            assert rid in errors, payload
            continue
        assert rid not in errors
        got = [v for _, v in sorted(records.get(rid, []))]
        assert [p for p, _ in sorted(records.get(rid, []))] == list(range(len(want)))
        for g, w in zip(got, want):
            for gv, wv in zip(g, w):
                if wv is BAD:
                    continue
                assert gv == wv, (payload, g, w)


# Made-up payloads: (text, pti of each record, or None for an error).
EXACT = [
    ('[{"pti": 0.0003}, {"pti": 0.10}, {"pti": 1e-2}, {"pti": 34.50}, {"pti": -5}]', ["0.0003", "0.10", "1e-2", "34.50", "-5"]),
    ('\n\t[{"pti": 7}]\n', ["7"]), ('[{"pti": NaN}, {"pti": "1 \\" 2"}, {"pti": 3}]', ["NaN", '1 " 2', "3"]),
    ('[{"pti":0.2}] garbage', None), ('[{"pti":1}][{"pti":2}]', None), ('[{"pti":1}],[{"pti":2}]', None),
    ("[{'pti':1}]", None), ('[{"pti":090}]', None), ('[{1:2}]', None), ('[{"pti":1.}]', None), ("", None), (None, None),
    ('{"other":[1,2]}', [None, None]), ('{"pti":[0.10,null],"other":null}', ["0.10", None]),
    ('{"pti":[0.1,0.2],"other":[1]}', None), ("[]", []), ("5", None), ('["a"]', None),
    ('[{"pti": 0.50, "other": "' + 'x1 \\"' * 200_000 + '"}]', ["0.50"]),
]


def test_request_scores_equal_per_record_batch_scores(spark, odd_dir):
    from loanwise.operators.scoring import score_golden_model

    scored = {r["request_id"]: r for r in jobs.score_requests_job(spark, odd_dir).collect()}
    typed = jobs.request_model_inputs_job(spark, odd_dir)
    as_loans = typed.select(
        (F.col("request_id") * 1000 + F.col("pos")).alias("loan_id"), F.lit(None).cast("int").alias("is_fpd"),
        *MODEL_FEATURES, "request_id", "pos",
    )
    batch = score_golden_model(as_loans).join(as_loans.select("loan_id", "request_id", "pos"), "loan_id")
    for r in batch.collect():
        request = scored[r["request_id"]]
        assert abs(request["probabilities"][r["pos"]][1] - r["p1"]) < 1e-12
        assert abs(request["scores"][r["pos"]] - r["score"]) < 1e-9
    for r in scored.values():
        if r["error"] is None:
            assert len(r["probabilities"]) == len(r["scores"])
            assert all(abs(a + b - 1) < 1e-12 for a, b in r["probabilities"])
        else:
            assert r["probabilities"] is None and r["scores"] is None


def test_responses_parse_to_probabilities_and_scores(spark, odd_dir):
    scored = {r["request_id"]: r for r in jobs.score_requests_job(spark, odd_dir).collect()}
    for r in jobs.format_score_responses_job(spark, odd_dir).collect():
        probabilities, scores = json.loads(r["response"])
        assert probabilities == [list(p) for p in scored[r["request_id"]]["probabilities"]]
        assert scores == list(scored[r["request_id"]]["scores"])
