"""Both vector searches against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanwise.llm.exact_search import exact_top_k
from loanwise.llm.multi_index import approximate_top_k
from loanwise.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows(count, seed=1):
    vectors = np.random.default_rng(seed).normal(size=(count, 6)).astype("float32").tolist()
    vectors[3] = vectors[4] = vectors[5]
    return [(i, v, 0, "an extra column") for i, v in enumerate(vectors)]


def _brute(rows, queries, k):
    found = []
    for q, vector in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, vector, strict=True)), i) for i, v in rows if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return found


def test_exact_search_matches_brute_force_with_ties_and_unusable_rows(spark):
    odd = [(900, None, 0, ""), (901, [1.0, None], 0, ""), (902, [float("nan")] * 6, 0, ""), (None, [1.0] * 6, 0, ""),
           (7, _rows(300)[7][1], 0, "a repeated row"), (903, [0.5, 0.5], 0, "a short vector")]
    table = spark.createDataFrame(_rows(300) + odd, SCHEMA)
    vectors = usable_vectors(table, lambda x: F.floor(x * 1024)).cache()
    found = exact_top_k(vectors, vectors.filter("vec_id % 10 = 3"), k=4, pivots=5).collect()
    rows = [(r.vec_id, r.vector) for r in vectors.collect()]
    assert len(rows) == 301
    assert sorted(map(tuple, found)) == sorted(_brute(rows, [r for r in rows if r[0] % 10 == 3], 4))


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_few_or_no_candidates(spark, search):
    few = usable_vectors(spark.createDataFrame(_rows(6)[:3], SCHEMA))
    found = search(few, few, 10)
    assert sorted((r.query_id, r.rank) for r in found.collect()) == [(q, r) for q in range(3) for r in (1, 2)]
    none = usable_vectors(spark.createDataFrame([], SCHEMA))
    assert search(none, none, 10).collect() == []


def test_approximate_search_finds_nine_tenths(spark):
    vectors = usable_vectors(spark.createDataFrame(_rows(1500), SCHEMA)).cache()
    found = approximate_top_k(vectors, vectors.filter("vec_id % 20 = 0"), 10).collect()
    rows = [(r.vec_id, r.vector) for r in vectors.collect()]
    true = {(q, i) for q, _, i, _ in _brute(rows, [r for r in rows if r[0] % 20 == 0], 10)}
    assert len(found) == len(true)
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)
