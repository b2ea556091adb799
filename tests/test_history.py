"""Records at a point in time, and links between applications, against plain versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import loan, table
from loanwise.operators.history import totals_as_of
from loanwise.operators.links import linked_applicants
from loanwise.plans import jobs

START = dt.datetime(2021, 3, 1)


@pytest.mark.parametrize("inclusive", [True, False])
def test_totals_match_a_plain_search(spark, inclusive):
    r = random.Random(4)
    # Half of all rows have one key; times are coarse, so that many are equal.
    times = [START + dt.timedelta(hours=6 * r.randint(0, 40)) for _ in range(600)]
    keys = [r.choice(["hot", "hot", "a", "b", None]) for _ in times]
    events = [(k, t, 1, i) for i, (k, t) in enumerate(zip(keys, times, strict=True))][:500]
    asked = [(i, k, t) for i, (k, t) in enumerate(zip(keys, times, strict=True))][400:] + [(9000, "unknown", START)]
    found = totals_as_of(
        spark.createDataFrame(asked, "id long, key string, at timestamp_ntz"),
        spark.createDataFrame(events, "key string, at timestamp_ntz, n long, number long"), inclusive, ("n",), ("number",))
    wanted = []
    for i, key, at in asked:
        known = [e for e in events if key is not None and e[0] == key and (e[1] < at or inclusive and e[1] == at)]
        wanted.append((i, len(known), max((e[3] for e in known), default=None)))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def _groups(applicants, loans, customers):
    """Union-find over all shared details."""
    parent = {a: a for a, _ in applicants}

    def top(a):
        while parent[a] != a:
            a = parent[a]
        return a

    emails, holders = dict(customers), {}
    for a, ssn in applicants:
        own = {("ssn", (ssn or "").replace("-", "").replace(" ", ""))}
        for c in {c for b, c in loans if b == a}:
            own |= {("customer", str(c))} | {("email", e.strip(" ").lower()) for e in emails.get(c) or () if e and "@" in e}
        for detail in own:
            if detail[1]:
                holders.setdefault(detail, []).append(a)
    for linked in holders.values():
        for a in linked:
            low, high = sorted((top(a), top(linked[0])))
            parent[high] = low
    tops = [top(a) for a, _ in applicants]
    return sorted((a, t, tops.count(t)) for (a, _), t in zip(applicants, tops, strict=True))


def test_links_chain_however_long(spark):
    # A chain in which each application shares its ssn with one neighbour and its customer with the other.
    applicants = [(i, f"{i // 2:03}-00-0000") for i in range(40)] + [(50, None), (51, ""), (52, " - "), (53, "001 00 0000")]
    loans = [(i, 100 + (i + 1) // 2) for i in range(40)] + [(50, 900), (51, 901), (52, 902), (999, 900)]
    customers = [(900, [" A@x.org", None, ""]), (901, ["a@X.org ", "no address"]), (902, ["no address"]), (903, None)]
    frames = (
        table(spark, "applicants", [dict(applicant_id=a, ssn=s) for a, s in applicants]),
        table(spark, "loans", [loan(i, a, c) for i, (a, c) in enumerate(loans)]),
        table(spark, "customers", [dict(customer_id=c, emails=e) for c, e in customers]))
    assert sorted(map(tuple, linked_applicants(*frames).collect())) == _groups(applicants, loans, customers)


def test_links_match_union_find_on_the_tables(spark, sf001):
    rows = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("applicants", "loans", "customers")}
    plain = (rows["applicants"].select("applicant_id", "ssn"), rows["loans"].select("applicant_id", "customer_id"),
             rows["customers"].select("customer_id", F.col("emails")))
    found = sorted(map(tuple, jobs.linked_applicants_job(spark, sf001).collect()))
    assert found == _groups(*[[tuple(r) for r in df.collect()] for df in plain])
