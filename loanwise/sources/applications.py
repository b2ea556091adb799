"""Caller records as a scoring table.

Any DataFrame (``createDataFrame``, any ``spark.read``) can be scored once it
carries the eleven model inputs.  Numeric inputs may be numbers or text
(text is read as a finite number, so 'n/a' counts as missing rather than
failing the job); text inputs must be text.
Extra columns pass through untouched, and no column is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanwise.functions.numbers import finite_number

from loanwise.plans.features import MODEL_FEATURES, NUMERIC_FEATURES
from loanwise.sources.tables import SchemaMismatch

_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def as_applications(df: DataFrame) -> DataFrame:
    """``df`` unchanged, after checking it holds the model inputs with usable types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in MODEL_FEATURES:
        kind = types.get(name)
        if kind is None:
            problems.append(f"{name}: missing")
        elif name in NUMERIC_FEATURES and not isinstance(kind, (*_NUMBERS, T.StringType)):
            problems.append(f"{name}: {kind.simpleString()} is neither a number nor text")
        elif name not in NUMERIC_FEATURES and not isinstance(kind, T.StringType):
            problems.append(f"{name}: {kind.simpleString()} is not text")
    if problems:
        raise SchemaMismatch("records cannot be scored:\n  " + "\n  ".join(problems))
    return df


def application_inputs(df: DataFrame) -> dict[str, Column]:
    """The eleven model inputs of checked records, numeric text read as finite numbers."""
    types = {f.name: f.dataType for f in as_applications(df).schema.fields}
    return {
        c: finite_number(F.col(c)) if c in NUMERIC_FEATURES and isinstance(types[c], T.StringType) else F.col(c)
        for c in MODEL_FEATURES
    }
