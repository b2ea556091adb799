"""Caller records as a scoring table: the schema check, numbers as text, extra columns (values made up)."""

import pytest
from pyspark.sql import functions as F

from loanwise.operators import scoring as sc
from loanwise.plans.features import MODEL_FEATURES, NUMERIC_FEATURES
from loanwise.sources.applications import as_applications
from loanwise.sources.tables import SchemaMismatch


def records(spark, numeric_type, rows):
    cols = ", ".join(f"{c} {numeric_type if c in NUMERIC_FEATURES else 'string'}" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, f"note string, {cols}")


def row(note, pti, bank="chase bank"):
    values = {c: None for c in MODEL_FEATURES}
    values.update(bank_name=bank, pti=pti, state="CA")
    return (note, *[values[c] for c in MODEL_FEATURES])


def test_text_numbers_score_like_numbers_and_extra_columns_pass(spark):
    as_text = records(spark, "string", [row("a", "0.3"), row("b", "n/a"), row("c", None), row("d", " 0.1")])
    as_number = records(spark, "double", [row("a", 0.3), row("b", None), row("c", None), row("d", None)])
    got = {r["note"]: r for r in sc.score_batch(as_text, sc.STAND_IN_ARTIFACTS, sc.STAND_IN_MODEL).collect()}
    want = {r["note"]: r for r in sc.score_batch(as_number, sc.STAND_IN_ARTIFACTS, sc.STAND_IN_MODEL).collect()}
    assert got.keys() == want.keys() == {"a", "b", "c", "d"}
    for note in got:
        assert got[note]["probability"] == want[note]["probability"]
    assert got["b"]["pti"] == "n/a"  # the input column is returned as given


def test_missing_or_mistyped_inputs_are_reported_together(spark):
    df = records(spark, "double", [row("a", 0.3)]).drop("salary").withColumn("state", F.lit(1))
    with pytest.raises(SchemaMismatch) as err:
        as_applications(df)
    assert "salary: missing" in str(err.value) and "state: int is not text" in str(err.value)
