"""Model-input preprocessing: clean, impute, fold rare levels, target-encode.

The steps are pure Column expressions over the eleven inputs, built from a
small ``Artifacts`` object whose size is bounded by construction (11 fills;
at most ``1 / min_share + 1`` levels and encodings per text input), so they
are inlined as literals: no join, no shuffle and no Python in the plan.
Because they are expressions of input columns, the same functions work on
DataFrame columns and on struct fields inside higher-order functions, which
is how request payloads are scored without exploding them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.functions.numbers import nan_to_null
from loanwise.functions.text import canonical_bank
from loanwise.plans.features import MODEL_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

RARE = "rare"


@dataclass(frozen=True)
class Artifacts:
    """Fitted preprocessing: fill values, frequent levels with modes, target encodings."""

    fills: Mapping[str, float | str | None] = field(default_factory=dict)
    levels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    modes: Mapping[str, str | None] = field(default_factory=dict)
    encodings: Mapping[str, Mapping[str, float]] = field(default_factory=dict)


Inputs = Mapping[str, Column]


def input_columns(df: DataFrame | None = None) -> dict[str, Column]:
    """The eleven model inputs as columns of a DataFrame."""
    return {c: F.col(c) for c in MODEL_FEATURES}


def clean(x: Inputs) -> dict[str, Column]:
    """Canonical bank name and upper-case e-mail domain; other inputs unchanged."""
    out = dict(x)
    out["bank_name"] = canonical_bank(x["bank_name"])
    out["email_domain"] = F.upper(x["email_domain"])
    return out


def impute(x: Inputs, fills: Mapping[str, float | str | None]) -> dict[str, Column]:
    """NULL (and NaN for numbers) takes the feature's fill value; '' is not missing."""
    out = dict(x)
    for name, value in fills.items():
        if name not in out or value is None:
            continue
        if name in NUMERIC_FEATURES:
            out[name] = F.coalesce(nan_to_null(out[name].cast("double")), F.lit(float(value)))
        else:
            out[name] = F.coalesce(out[name], F.lit(str(value)))
    return out


def fold_rare(x: Inputs, levels: Mapping[str, tuple[str, ...]]) -> dict[str, Column]:
    """Text inputs outside their feature's frequent levels (NULL included) become 'rare'."""
    out = dict(x)
    for name in TEXT_FEATURES:
        keep = list(levels.get(name, ()))
        hit = out[name].isin(keep) if keep else F.lit(False)
        out[name] = F.when(hit, out[name]).otherwise(F.lit(RARE))
    return out


def fold_to_mode(x: Inputs, levels: Mapping[str, tuple[str, ...]], modes: Mapping[str, str | None]) -> dict[str, Column]:
    """Text inputs outside their feature's frequent levels become the feature's mode."""
    out = dict(x)
    for name in TEXT_FEATURES:
        keep = list(levels.get(name, ()))
        hit = out[name].isin(keep) if keep else F.lit(False)
        out[name] = F.when(hit, out[name]).otherwise(F.lit(modes.get(name)).cast("string"))
    return out


def _encoding_map(mapping: Mapping[str, float]) -> Column | None:
    if not mapping:
        return None
    pairs = []
    for level, value in sorted(mapping.items()):
        pairs += [F.lit(level), F.lit(float(value))]
    return F.create_map(*pairs)


def target_encode(x: Inputs, encodings: Mapping[str, Mapping[str, float]]) -> dict[str, Column]:
    """Each text input becomes its level's encoding value, NULL when the level has none."""
    out = dict(x)
    for name in TEXT_FEATURES:
        table = _encoding_map(encodings.get(name, {}))
        value = F.lit(None).cast("double") if table is None else F.try_element_at(table, out[name])
        out[name] = F.when(out[name].isNotNull(), value).cast("double")
    return out


def encoded(x: Inputs, artifacts: Artifacts) -> dict[str, Column]:
    """All preprocessing steps in order; every result is a double."""
    steps = target_encode(fold_rare(impute(clean(x), artifacts.fills), artifacts.levels), artifacts.encodings)
    return {name: steps[name].cast("double") for name in MODEL_FEATURES}


def encoded_name(feature: str) -> str:
    return f"{feature}_x"


ENCODED_FEATURES = tuple(encoded_name(c) for c in MODEL_FEATURES)


def clean_model_inputs(df: DataFrame) -> DataFrame:
    cols = clean(input_columns())
    return df.select("loan_id", *[cols[c].alias(c) for c in MODEL_FEATURES])


def impute_features(df: DataFrame, artifacts: Artifacts) -> DataFrame:
    cols = impute(input_columns(), artifacts.fills)
    return df.select("loan_id", *[cols[c].alias(c) for c in MODEL_FEATURES])


def fold_rare_levels(df: DataFrame, artifacts: Artifacts) -> DataFrame:
    cols = fold_rare(input_columns(), artifacts.levels)
    return df.select("loan_id", *[cols[c].alias(c) for c in TEXT_FEATURES])


def fold_levels_to_mode(df: DataFrame, artifacts: Artifacts) -> DataFrame:
    cols = fold_to_mode(input_columns(), artifacts.levels, artifacts.modes)
    return df.select("loan_id", *[cols[c].alias(c) for c in TEXT_FEATURES])


def target_encode_features(df: DataFrame, artifacts: Artifacts) -> DataFrame:
    cols = target_encode({c: F.col(c) for c in TEXT_FEATURES}, artifacts.encodings)
    return df.select("loan_id", *[cols[c].alias(c) for c in TEXT_FEATURES])


def preprocess_features(df: DataFrame, artifacts: Artifacts, keep: tuple[str, ...] = ("loan_id",)) -> DataFrame:
    """``keep`` columns plus the eleven encoded inputs named ``<feature>_x``."""
    cols = encoded(input_columns(), artifacts)
    return df.select(*keep, *[cols[c].alias(encoded_name(c)) for c in MODEL_FEATURES])
