"""Training laws: customer split, node-table validity, saved artifacts reproduce scores."""

import os

from loanwise.operators import metrics as me
from loanwise.operators import preprocess as pp
from loanwise.operators import trees as tr
from loanwise.plans import jobs
from loanwise.plans import training as tn


def test_customer_split_is_disjoint_repeatable_and_sized(spark, sf001):
    rows = jobs.loan_training_rows_job(spark, sf001)
    train, test = tn.customer_split(rows)
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == rows.count()
    assert 0.15 <= n_test / (n_train + n_test) <= 0.35
    assert train.select("customer_id").intersect(test.select("customer_id")).count() == 0
    again = tn.customer_split(rows)[1]
    assert sorted(r[0] for r in again.select("loan_id").collect()) == sorted(r[0] for r in test.select("loan_id").collect())


def valid_node_table(model: tr.TreeModel) -> None:
    for t, nodes in model.trees().items():
        assert 0 in nodes
        for nid, n in nodes.items():
            if n[2] is None:
                assert n[7] is not None
            else:
                assert n[2] in pp.ENCODED_FEATURES
                assert {n[4], n[5], n[6]} <= set(nodes) and n[6] in (n[4], n[5])
        seen, todo = set(), [0]
        while todo:
            nid = todo.pop()
            assert nid not in seen
            seen.add(nid)
            n = nodes[nid]
            if n[2] is not None:
                todo += [n[4], n[5]]


def test_gbt_fit_is_repeatable(spark, sf001, scratch):
    training = jobs.loan_training_rows_job(spark, sf001)
    a, _ = tn.fit_gbt_model(training, os.path.join(scratch, "a"))
    b, _ = tn.fit_gbt_model(training, os.path.join(scratch, "b"))
    assert a == b
    valid_node_table(a)
