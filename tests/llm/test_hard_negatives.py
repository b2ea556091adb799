"""Hard negatives against a search through all rows."""

import numpy as np
import pytest

from loanwise.llm.hard_negatives import Best, hard_negatives, labelled_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def _brute(rows, anchors, k, least, most):
    found = set()
    for a, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, vector, strict=True)), i, own) for i, own, v in rows if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:k]:
            near = [(s, i) for s, i, own in scored if own != label and -least * p_score <= -100 * s <= -most * p_score]
            found |= {(a, p, rank, i, -p_score, -s) for rank, (s, i) in enumerate(near[:k], 1)}
    return found


@pytest.mark.parametrize("scale", [16, 2**27])
def test_negatives_match_a_plain_search(spark, scale):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(1400, 5)) + random.normal(size=5)
    vectors[10:30] = vectors[10]
    vectors[40] = 0
    rows = [(i - 50, v.tolist(), int(random.integers(3)), "an extra column") for i, v in enumerate(vectors)]
    odd = [(5000, None, 1, ""), (5001, [1.0] * 5, None, ""), (5002, [1.0, None], 1, ""), (5003, [float("inf")] * 5, 1, ""),
           (None, [1.0] * 5, 1, ""), (5004, [3.0], 2, "a short vector"), rows[100], (5005, [9.0] * 5, 7, "a label of its own")]
    table = labelled_vectors(spark.createDataFrame(rows + odd, SCHEMA), scale).cache()
    found = hard_negatives(table, table.filter("vec_id % 10 = 0 OR vec_id = 5005"), 3, 3).collect()
    plain = [(r.vec_id, r.label, r.vector) for r in table.collect()]
    assert len(plain) == 1402
    assert len(found) == len(set(found)) > 300
    assert set(map(tuple, found)) == _brute(plain, [r for r in plain if r[0] % 10 == 0 or r[0] == 5005], 3, 80, 100)


def test_no_anchors_give_no_rows(spark):
    none = labelled_vectors(spark.createDataFrame([], SCHEMA), 8)
    assert hard_negatives(none, none).collect() == []
    one = labelled_vectors(spark.createDataFrame([(1, [1.0], 0, "")], SCHEMA), 8)
    assert hard_negatives(one, one).collect() == []


def test_best_keeps_ties_with_smaller_ids():
    best = Best(1, 2)
    best.add(np.array([0]), np.array([[5, 7, 7]]), np.array([3, 9, 8]))
    best.add(np.array([0]), np.array([[7, 6, 7]]), np.array([10, 1, 2]))
    assert best.row.tolist() == [[2, 8]] and best.score.tolist() == [[7, 7]]
