"""Boosted-tree scoring from a node table.

A model is a list of nodes ``(tree, node, feature, threshold, left, right,
missing, leaf)`` plus a base margin.  Scoring starts at node 0 of every tree;
a node without a feature is a leaf; otherwise a NULL or NaN input goes to
``missing``, an input below the threshold (compared as 32-bit floats) goes
``left`` and anything else ``right``.  The margin is the base plus the sum of
reached leaves, and ``p1 = 1 / (1 + exp(-margin))``.

Two evaluators give the same result:

* ``margin_expression`` compiles the model into one native CASE expression
  per tree.  It stays inside whole-stage codegen and can be used within
  higher-order functions (request payloads), which suits small models.
* ``margin_udf`` evaluates any model with NumPy in an Arrow-batched
  ``pandas_udf``: all rows of a batch descend all trees level by level.
  Large ensembles use it, since deep CASE trees compile slowly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.FloatType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("missing", T.IntegerType()),
    T.StructField("leaf", T.DoubleType()),
])

# Models with at most this many nodes are compiled to expressions by default.
EXPRESSION_NODE_LIMIT = 64


@dataclass(frozen=True)
class TreeModel:
    """A boosted-tree binary classifier in node-table form."""

    nodes: tuple[tuple, ...]
    base_margin: float = 0.0

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(sorted({n[2] for n in self.nodes if n[2] is not None}))

    def trees(self) -> dict[int, dict[int, tuple]]:
        out: dict[int, dict[int, tuple]] = {}
        for n in self.nodes:
            out.setdefault(n[0], {})[n[1]] = n
        return out

    def to_frame(self, spark) -> DataFrame:
        """The node table with the base margin repeated on every row."""
        rows = [(*n, float(self.base_margin)) for n in self.nodes]
        schema = T.StructType([*NODE_SCHEMA.fields, T.StructField("base_margin", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    @staticmethod
    def from_frame(df: DataFrame) -> TreeModel:
        """Collect a node table (bounded by trees x nodes per tree) into a model."""
        rows = df.select(*NODE_SCHEMA.fieldNames(), "base_margin").collect()
        margins = {r["base_margin"] for r in rows}
        if len(margins) > 1:
            raise ValueError("a node table must carry one base margin")
        nodes = tuple(tuple(r[c] for c in NODE_SCHEMA.fieldNames()) for r in sorted(rows, key=lambda r: (r[0], r[1])))
        return TreeModel(nodes, margins.pop() if margins else 0.0)


def _f32(value: float) -> float:
    return float(np.float32(value))


def _tree_expression(tree: Mapping[int, tuple], x: Mapping[str, Column], node_id: int = 0) -> Column:
    node = tree[node_id]
    _, _, feature, threshold, left, right, missing, leaf = node
    if feature is None:
        return F.lit(float(leaf))
    value = x[feature].cast("double")
    absent = value.isNull() | F.isnan(value)
    below = value.cast("float") < F.lit(_f32(threshold)).cast("float")
    lhs, rhs = _tree_expression(tree, x, left), _tree_expression(tree, x, right)
    if missing == left:
        return F.when(absent | below, lhs).otherwise(rhs)
    if missing == right:
        return F.when(~absent & below, lhs).otherwise(rhs)
    return F.when(absent, _tree_expression(tree, x, missing)).when(below, lhs).otherwise(rhs)


def margin_expression(model: TreeModel, x: Mapping[str, Column]) -> Column:
    """The model's margin as one native expression of the input columns ``x``."""
    total = F.lit(float(model.base_margin))
    for _, tree in sorted(model.trees().items()):
        total = total + _tree_expression(tree, x)
    return total


class _Packed:
    """Flat NumPy arrays of a model for vectorised descent."""

    def __init__(self, model: TreeModel, features: Sequence[str]):
        trees = model.trees()
        index = {}
        rows = []
        for t, nodes in sorted(trees.items()):
            for nid in sorted(nodes):
                index[(t, nid)] = len(rows)
                rows.append(nodes[nid])
        col = {f: i for i, f in enumerate(features)}
        n = len(rows)
        self.feature = np.full(n, -1, dtype=np.int64)
        self.threshold = np.zeros(n, dtype=np.float32)
        self.left = np.arange(n)
        self.right = np.arange(n)
        self.missing = np.arange(n)
        self.leaf = np.zeros(n, dtype=np.float64)
        for i, (t, _, feature, threshold, left, right, missing, leaf) in enumerate(rows):
            if feature is None:
                self.leaf[i] = leaf
            else:
                self.feature[i] = col[feature]
                self.threshold[i] = np.float32(threshold)
                self.left[i] = index[(t, left)]
                self.right[i] = index[(t, right)]
                self.missing[i] = index[(t, missing)]
        self.roots = np.array([index[(t, 0)] for t in sorted(trees)], dtype=np.int64)
        self.base = float(model.base_margin)
        self.depth = max(1, len(rows))

    def margins(self, x: np.ndarray) -> np.ndarray:
        n = x.shape[0]
        at = np.tile(self.roots, (n, 1))
        rows = np.arange(n)[:, None]
        for _ in range(self.depth):
            f = self.feature[at]
            split = f >= 0
            if not split.any():
                break
            v = x[rows, np.where(split, f, 0)]
            absent = np.isnan(v)
            with np.errstate(invalid="ignore"):
                below = v.astype(np.float32) < self.threshold[at]
            nxt = np.where(absent, self.missing[at], np.where(below, self.left[at], self.right[at]))
            at = np.where(split, nxt, at)
        return self.base + self.leaf[at].sum(axis=1)


def margin_udf(model: TreeModel, x: Mapping[str, Column]) -> Column:
    """The model's margin computed by a NumPy ``pandas_udf`` over Arrow batches."""
    features = model.features
    packed = _Packed(model, features)

    @F.pandas_udf(T.DoubleType())
    def margins(*cols: pd.Series) -> pd.Series:
        if not cols:
            return pd.Series(np.full(0, packed.base))
        matrix = np.column_stack([c.astype("float64").to_numpy(na_value=np.nan) for c in cols])
        return pd.Series(packed.margins(matrix))

    if not features:
        return F.lit(float(model.base_margin))
    return margins(*[x[f].cast("double") for f in features])


def list_margins(model: TreeModel, rows: Column) -> Column:
    """The margin of every row of an array column; a row is an array of ``model.features`` values."""
    packed = _Packed(model, model.features)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def margins(lists: pd.Series) -> pd.Series:
        sizes = [0 if rows is None else len(rows) for rows in lists]
        flat = [row for rows in lists if rows is not None for row in rows]
        matrix = np.array(flat, dtype=np.float64).reshape(len(flat), len(model.features))
        found = np.split(packed.margins(matrix), np.cumsum(sizes)[:-1]) if sizes else []
        return pd.Series([None if rows is None else m for rows, m in zip(lists, found, strict=True)], dtype=object)

    return margins(rows.cast("array<array<double>>"))


def margin(model: TreeModel, x: Mapping[str, Column], node_limit: int = EXPRESSION_NODE_LIMIT) -> Column:
    """Margin by expression for small models, by vectorised UDF for large ones."""
    return margin_expression(model, x) if len(model.nodes) <= node_limit else margin_udf(model, x)


def probability_columns(m: Column, threshold: float = 0.5) -> dict[str, Column]:
    """p1, p0, the 0-1000 score (1000 * p0, unrounded) and the predicted class from a margin."""
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    p0 = F.lit(1.0) - p1
    return {
        "p0": p0,
        "p1": p1,
        "score": F.lit(1000.0) * p0,
        "predicted": F.when(p1 > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int"),
    }


def score_tree_ensemble(df: DataFrame, model: TreeModel, keep: Sequence[str] = ("loan_id",),
                        node_limit: int = EXPRESSION_NODE_LIMIT) -> DataFrame:
    """``keep`` columns plus margin, p0, p1, score and predicted for every row."""
    x = {c: F.col(c) for c in df.columns}
    scored = df.select(*keep, margin(model, x, node_limit).alias("margin"))
    probs = probability_columns(F.col("margin"))
    return scored.select(*keep, "margin", probs["p0"].alias("p0"), probs["p1"].alias("p1"),
                         probs["score"].alias("score"), probs["predicted"].alias("predicted"))
