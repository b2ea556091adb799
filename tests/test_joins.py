"""Join semantics on small made-up tables: drops, fan-outs, picks, bands and NULL rows."""

import datetime as dt

from loanwise.operators import customers as cu
from loanwise.operators import loans as lo
from loanwise.plans import features as fe
from builders import loan, money, table

TS = dt.datetime.fromisoformat


def base_of(spark, loans, applicants, customers):
    return lo.base_loans(table(spark, "loans", loans), table(spark, "applicants", applicants), table(spark, "customers", customers))


def test_applicant_required_customer_optional(spark):
    base = base_of(
        spark,
        [loan(1, 10, 100), loan(2, 20, 200), loan(3, 99, 100)],
        [dict(applicant_id=10, ssn="900-00-0001", migration_type=None), dict(applicant_id=20, ssn=None, migration_type="MX")],
        [dict(customer_id=100, pay_frequency="Weekly", emails=["a@x.com", "b@y.org"])],
    )
    rows = {r["loan_id"]: r for r in lo.applicant_loans(base).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["ssn"] == "900000001" and rows[1]["migration_type"] == "NL" and rows[1]["has_customer"]
    assert rows[2]["ssn"] is None and rows[2]["migration_type"] == "MX" and not rows[2]["has_customer"]
    emails = sorted((r["loan_id"], r["email_domain"]) for r in lo.loan_emails(base).collect())
    assert emails == [(1, "x.com"), (1, "y.org"), (2, None)]


def test_lead_band_is_inclusive_calendar_days(spark):
    base = base_of(spark, [loan(1, 10, 100, funded="2021-10-20 13:00:00")], [dict(applicant_id=10)], [])
    leads = table(spark, "leads", [
        dict(lead_id=1, applicant_id=10, lead_date=TS("2021-10-05 23:00:00")),
        dict(lead_id=2, applicant_id=10, lead_date=TS("2021-10-25 00:00:01")),
        dict(lead_id=3, applicant_id=10, lead_date=TS("2021-10-04 23:59:00")),
        dict(lead_id=4, applicant_id=10, lead_date=TS("2021-10-26 00:00:00")),
        dict(lead_id=5, applicant_id=None, lead_date=TS("2021-10-20 00:00:00")),
        dict(lead_id=1, applicant_id=10, lead_date=TS("2021-10-05 23:00:00")),
    ])
    got = sorted(r["lead_id"] for r in lo.loan_lead_matches(base, leads).collect())
    assert got == [1, 1, 2]


def test_first_payments_and_fatal_count(spark):
    base = base_of(spark, [loan(1, 10, 100), loan(2, 20, 100)], [dict(applicant_id=10), dict(applicant_id=20)], [])
    payments = table(spark, "payments", [
        dict(payment_id=1, loan_id=1, period=1, scheduled_payment=money(50), return_code="R01"),
        dict(payment_id=2, loan_id=1, period=1, scheduled_payment=money(50), return_code="R02"),
        dict(payment_id=3, loan_id=1, period=2, scheduled_payment=money(50), return_code="R02"),
        dict(payment_id=4, loan_id=1, period=None, scheduled_payment=money(50), return_code="R02"),
    ])
    fp = sorted((r["loan_id"], r["payment_id"]) for r in lo.first_payments(base, payments).collect())
    assert fp == [(1, 1), (1, 2), (2, None)]
    fatal = {r["loan_id"]: (r["fatal_returns"], r["is_fatal"]) for r in lo.fatal_first_returns(base, payments).collect()}
    assert fatal == {1: (1, 1), 2: (0, 0)}


def test_snapshot_only_yesterday_by_customer(spark):
    base = base_of(spark, [loan(1, 10, 100), loan(2, 20, 100), loan(3, 30, 300)],
                   [dict(applicant_id=10), dict(applicant_id=20), dict(applicant_id=30)], [])
    snaps = table(spark, "snapshots", [
        dict(customer_id=100, loan_id=1, snapshot_date=TS("2021-12-31 03:00:00"), days_since_due=4),
        dict(customer_id=100, loan_id=2, snapshot_date=TS("2021-12-31 03:00:00"), days_since_due=None),
        dict(customer_id=300, loan_id=3, snapshot_date=TS("2021-12-30 03:00:00"), days_since_due=9),
    ])
    got = sorted((r["loan_id"], r["is_late"], r["snapshot_date"] is None) for r in lo.delinquency_snapshot(base, snaps, "2022-01-01").collect())
    assert got == [(1, 0, False), (1, 1, False), (2, 0, False), (2, 1, False), (3, 0, True)]


def test_latest_bureau_response_keeps_null_score(spark):
    base = base_of(spark, [loan(1, 10, 100)], [dict(applicant_id=10)], [])
    bureau = table(spark, "bureau_responses", [
        dict(response_id=1, applicant_id=10, store_id="0001", risk_score=600),
        dict(response_id=2, applicant_id=10, store_id="0001 ", risk_score=None),
        dict(response_id=3, applicant_id=10, store_id="0002", risk_score=700),
        dict(response_id=4, applicant_id=10, store_id="1", risk_score=700),
    ])
    assert [tuple(r) for r in lo.latest_bureau_scores(base, bureau).collect()] == [(1, 2, None)]


def test_one_enabled_link_with_highest_id(spark):
    customers = table(spark, "customers", [dict(customer_id=100), dict(customer_id=200)])
    employments = table(spark, "employments", [
        dict(employer_id=1, customer_id=100, is_enabled=1, employer_name="Acme", job_years=2, job_months=3),
        dict(employer_id=2, customer_id=100, is_enabled=1, employer_name="Self", job_years=None, job_months=3),
        dict(employer_id=3, customer_id=100, is_enabled=0, employer_name="Retired"),
        dict(employer_id=4, customer_id=200, is_enabled=None, employer_name="Retired"),
    ])
    got = {r["customer_id"]: (r["employer_id"], r["employment_class"], r["job_tenure_months"])
           for r in cu.active_employers(customers, employments).collect()}
    assert got == {100: (2, 3, None), 200: (None, 4, None)}


def test_inquiries_match_on_dash_free_ssn(spark):
    base = base_of(spark, [loan(1, 10, 100), loan(2, 20, 100), loan(3, 30, 100)],
                   [dict(applicant_id=10, ssn="900-00-0001 "), dict(applicant_id=20, ssn=""), dict(applicant_id=30, ssn=None)], [])
    inq = table(spark, "inquiries", [
        dict(inquiry_id=1, service_id=30, request_json='{"DynamicRequestObject": {"ssn": "900000001"}}', response_detail="a{ADDRESS}"),
        dict(inquiry_id=2, service_id=30, request_json='{"DynamicRequestObject": {"ssn": 900000001}}', response_detail=None),
        dict(inquiry_id=3, service_id=10, request_json='{"DynamicRequestObject": {"ssn": "900000001"}}'),
        dict(inquiry_id=4, service_id=30, request_json='{"DynamicRequestObject": {"ssn": "900000001"'),
        dict(inquiry_id=5, service_id=30, request_json='{"DynamicRequestObject": {"ssn": ""}}'),
        dict(inquiry_id=6, service_id=30, request_json='{"DynamicRequestObject": {"ssn": null}}'),
    ])
    got = sorted(((r["loan_id"], r["inquiry_id"], r["inquiry_response"]) for r in lo.inquiry_matches(base, inq).collect()),
                 key=lambda t: (t[0], t[1] or 0))
    assert got == [(1, 1, "a"), (1, 2, None), (2, 5, None), (3, None, None)]


def test_feature_rows_are_the_product_of_fan_outs(spark):
    t = {
        "loans": table(spark, "loans", [loan(1, 10, 100)]),
        "applicants": table(spark, "applicants", [dict(applicant_id=10, ssn="900-00-0001")]),
        "customers": table(spark, "customers", [dict(customer_id=100, emails=["a@x.com", "b@y.com"], pay_frequency="Monthly")]),
        "employments": table(spark, "employments", [dict(employer_id=1, customer_id=100, is_enabled=1, salary=money(1000))]),
        "addresses": table(spark, "addresses", []),
        "bank_accounts": table(spark, "bank_accounts", []),
        "leads": table(spark, "leads", [dict(lead_id=i, applicant_id=10, lead_date=TS("2021-10-18 00:00:00")) for i in (1, 2)]),
        "payments": table(spark, "payments", [dict(payment_id=i, loan_id=1, period=1, scheduled_payment=money(100 * i), return_code=c)
                                              for i, c in ((1, "R01"), (2, "R02"))]),
        "snapshots": table(spark, "snapshots", []),
        "bureau_responses": table(spark, "bureau_responses", []),
        "inquiries": table(spark, "inquiries", []),
    }
    features = fe.loan_features(t, "2022-01-01")
    assert features.count() == 8
    assert {r["is_fatal"] for r in features.collect()} == {1}
    mult = fe.loan_row_multiplicity(t, "2022-01-01").first()
    assert (mult["n_emails"], mult["n_leads"], mult["n_first_payments"], mult["feature_rows"]) == (2, 2, 2, 8)
    inputs = fe.loan_model_inputs(t).first()
    brute = fe.model_inputs_from_features(features).first()
    assert inputs == brute and inputs["email_domain"] == "x.com" and abs(inputs["pti"] - 0.1) < 1e-12


def test_hot_key_left_join_equals_a_plain_left_join(spark):
    from collections import Counter

    from loanwise.operators.joins import left_join_hot_keys

    # Left: a hot key on both sides, NULL keys, a key only on the left, repeated rows.
    left_rows = [(i, "hot") for i in range(40)] + [(100, None), (101, None), (102, "solo"), (103, "b"), (103, "b")]
    right_rows = [("hot", j) for j in range(25)] + [("b", 1), ("b", 2), ("only_right", 3), (None, 4)]
    left = spark.createDataFrame(left_rows, "id int, k string")
    right = spark.createDataFrame(right_rows, "k string, v int")
    got = Counter(tuple(r) for r in left_join_hot_keys(left, right, "k").collect())
    want = Counter()
    for i, k in left_rows:
        hits = [v for rk, v in right_rows if k is not None and rk == k]
        for v in hits or [None]:
            want[(i, k, v)] += 1
    assert got == want
    assert left_join_hot_keys(left, right, "k").columns == ["id", "k", "v"]
    # A caller-supplied superset of the left keys gives the same rows.
    keys = spark.createDataFrame([("hot",), ("solo",), ("b",), ("never",), (None,)], "k string")
    assert Counter(tuple(r) for r in left_join_hot_keys(left, right, "k", keys).collect()) == want


def test_band_join_equals_a_brute_force_left_join(spark):
    from collections import Counter

    from loanwise.operators.joins import band_join

    day = dt.date.fromisoformat
    # Made-up rows: a hot key, a key with leads only outside the band, NULL time, NULL key, repeats.
    left_rows = [(i, "hot", day("2021-06-10")) for i in range(30)] + [
        (100, "far", day("2021-06-10")), (101, "none", day("2021-06-10")), (102, "hot", None),
        (103, None, day("2021-06-10")), (104, "edge", day("2021-06-10")), (104, "edge", day("2021-06-10")),
    ]
    right_rows = [("hot", 1000 + j, day("2021-06-01") + dt.timedelta(days=j)) for j in range(20)] + [
        ("far", 1, day("2021-05-01")), ("edge", 2, day("2021-06-15")), ("edge", 3, day("2021-05-26")),
        ("edge", 4, day("2021-05-25")), ("only_right", 5, day("2021-06-10")), (None, 6, day("2021-06-10")),
    ]
    left = spark.createDataFrame(left_rows, "id int, k string, funded date")
    right = spark.createDataFrame(right_rows, "k string, lead_id int, lead_day date")
    got = Counter(tuple(r) for r in band_join(left, right, "k", "funded", "lead_day", -5, 15).collect())
    want = Counter()
    for i, k, f in left_rows:
        hits = [(lid, d) for rk, lid, d in right_rows
                if k is not None and rk == k and f is not None and -5 <= (f - d).days <= 15]
        for lid, d in hits or [(None, None)]:
            want[(i, k, f, lid, d)] += 1
    assert got == want
