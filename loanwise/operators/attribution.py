"""Exact Shapley values of a boosted-tree model's inputs.

The inputs of a row are restored one by one to a reference row; an input's
effect is the change of margin when it is restored, averaged over all orders.
No order is walked.  A leaf is reached by a mix of both rows exactly if every
input that only the row itself satisfies on the way there is restored and
every input that only the reference satisfies is not, so the share of orders
in which one input opens or closes a leaf has a closed form.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanwise.operators.trees import TreeModel


def _paths(tree: Mapping[int, tuple], node: int = 0, steps: tuple = ()) -> Iterator[tuple[float, tuple]]:
    """Each leaf's value with the ``(node, child)`` steps that lead to it."""
    _, _, feature, _, left, right, missing, leaf = tree[node]
    if feature is None:
        yield leaf, steps
    else:
        for child in {left, right, missing}:
            yield from _paths(tree, child, (*steps, (node, child)))


def shapley_effects(model: TreeModel, features: Sequence[str], rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The effect of every feature (column) of every row on the model's margin.

    The effects of a row add up to its margin minus that of ``reference``.  A
    missing value is NaN.
    """
    column = {f: i for i, f in enumerate(features)}
    values = np.vstack([reference, rows]).astype(np.float64)
    effects = np.zeros(rows.shape)
    size = len(features) + 1
    # Share of orders in which one of a inputs comes last of them, and before all b others.
    opens = np.array([[factorial(a - 1) * factorial(b) / factorial(a + b) if a else 0.0 for b in range(size)]
                      for a in range(size)])
    for tree in model.trees().values():
        child_of = {}
        for number, (_, _, feature, threshold, left, right, missing, _) in tree.items():
            if feature is not None:
                value = values[:, column[feature]]
                below = value.astype(np.float32) < np.float32(threshold)
                child_of[number] = np.where(np.isnan(value), missing, np.where(below, left, right))
        for leaf, steps in _paths(tree):
            allowed: dict[str, np.ndarray] = {}
            for node, child in steps:
                feature = tree[node][2]
                allowed[feature] = allowed.get(feature, True) & (child_of[node] == child)
            if not allowed:
                continue
            own, known = np.array([a[1:] for a in allowed.values()]), np.array([a[:1] for a in allowed.values()])
            reached = leaf * (own | known).all(axis=0)
            a, b = (own & ~known).sum(axis=0), (~own & known).sum(axis=0)
            for feature, mine, reference_s in zip(allowed, own, known, strict=True):
                effects[:, column[feature]] += reached * ((mine & ~reference_s) * opens[a, b] - (~mine & reference_s) * opens[b, a])
    return effects


def effect_list(model: TreeModel, x: Mapping[str, Column], reference: Mapping[str, float | None]) -> Column:
    """The effects of ``model.features``, in that order, as an array column."""
    features = model.features
    base = np.array([reference[f] for f in features], dtype=np.float64)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def effects(*columns: pd.Series) -> pd.Series:
        rows = np.column_stack([c.astype("float64").to_numpy(na_value=np.nan) for c in columns])
        return pd.Series(list(shapley_effects(model, features, rows, base)), dtype=object)

    if not features:
        return F.array().cast("array<double>")
    return effects(*[x[f].cast("double") for f in features])
