"""Watching the label, the bought-in scores and the links between source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.functions.numbers import nan_to_null
from loanwise.operators.fit import exact_deciles
from loanwise.operators.history import bureau_at_funding
from loanwise.operators.joins import band_join
from loanwise.operators.loans import LEAD_BAND, bureau_picks, lead_rows
from loanwise.operators.metrics import compare_auc, roc_auc
from loanwise.plans.features import MODEL_FEATURES, NUMERIC_FEATURES

# (table, reference column, table it refers to).
SOURCE_LINKS = (
    ("loans", "applicant_id", "applicants"), ("leads", "applicant_id", "applicants"),
    ("bureau_responses", "applicant_id", "applicants"), ("loans", "customer_id", "customers"),
    ("employments", "customer_id", "customers"), ("addresses", "customer_id", "customers"),
    ("bank_accounts", "customer_id", "customers"), ("snapshots", "customer_id", "customers"),
    ("payments", "loan_id", "loans"), ("snapshots", "loan_id", "loans"),
)
VENDOR_SCORES = ("risk_score", "bank_behavior_score", "credit_risk_score")


def fpd_rate_by_funding_week(base: DataFrame) -> DataFrame:
    """First-payment-default rate of labelled loans per Monday-based funding week and affiliate."""
    week = F.to_date(F.date_trunc("week", "funding_date")).alias("week_start")
    return (
        base.where(F.col("is_fpd").isNotNull())
        .groupBy(week, "affiliate")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("is_fpd") == 1).alias("defaults"))
        .withColumn("fpd_rate", F.col("defaults") / F.col("loans"))
    )


def audit_source_links(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per link, rows whose reference is NULL or points to nothing; the latter are written out.

    The orphan rows of a link go unchanged to ``folder/<table>.<column>``.
    """
    audits = []
    for table, column, parent in SOURCE_LINKS:
        rows, path = tables[table], os.path.join(folder, f"{table}.{column}")
        known = tables[parent].select(column).where(F.col(column).isNotNull())
        rows.where(F.col(column).isNotNull()).join(known, column, "left_anti").select(*rows.columns).write.parquet(path)
        orphans = rows.sparkSession.read.schema(rows.schema).parquet(path)
        counted = rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(column).isNull()).alias("null_rows"))
        found = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct(column).alias("orphan_values"))
        names = (F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"))
        # Both sides are one row of counts.
        audits.append(counted.withColumn("_one", F.lit(1)).join(F.broadcast(found.withColumn("_one", F.lit(1))), "_one")
                      .select(*names, "row_count", "null_rows", "orphan_rows", "orphan_values"))
    result = audits[0]
    for audit in audits[1:]:
        result = result.unionByName(audit)
    return result


def with_latest_lead(base: DataFrame, leads: DataFrame) -> DataFrame:
    """``(loan_id, applicant_id, is_fpd, lead)``: each loan with its latest matching lead."""
    loans = base.select("loan_id", "applicant_id", "funding_date", "is_fpd")
    matched = band_join(loans, lead_rows(leads), "applicant_id", "funding_date", "lead_date", *LEAD_BAND)
    return matched.groupBy("loan_id").agg(
        F.first("applicant_id").alias("applicant_id"), F.first("is_fpd").alias("is_fpd"),
        F.max(F.struct("lead_date", "lead_id", *VENDOR_SCORES[1:])).alias("lead"))


def vendor_score_power(base: DataFrame, leads: DataFrame, bureau_responses: DataFrame) -> DataFrame:
    """Per bought-in score: loans covered, and the chance that a defaulted loan scored lower than a repaid one.

    A loan has its applicant's latest bureau score and the scores of its
    latest matching lead; a NULL there is not filled from an older lead.
    """
    scored = with_latest_lead(base.where(F.col("is_fpd").isNotNull()), leads).join(bureau_picks(bureau_responses), "applicant_id", "left").select(
        "is_fpd", "risk_score", *[F.col(f"lead.{c}").alias(c) for c in VENDOR_SCORES[1:]]).checkpoint()
    found = []
    for name in VENDOR_SCORES:
        counts = scored.agg(F.count(F.lit(1)), F.count(name), F.count_if((F.col("is_fpd") == 1) & F.col(name).isNotNull()))
        auc = roc_auc(scored.withColumn("risk", -F.col(name)), "is_fpd", "risk").first()["auc"]
        found.append((name, *counts.first(), auc))
    return scored.sparkSession.createDataFrame(
        found, "vendor_score string, loans bigint, scored_loans bigint, defaults bigint, auc double")


def model_versus_vendor_scores(scored: DataFrame, base: DataFrame, leads: DataFrame, bureau_responses: DataFrame) -> DataFrame:
    """Per bought-in score: whether the model ranks the loans that have it better, beyond chance.

    ``scored`` has ``loan_id`` and ``p1`` of loans that the model was not
    trained on.  The risk score is the one known when the loan was funded.  A
    low bought-in score means high risk.
    """
    loans = base.join(scored.select("loan_id"), "loan_id", "left_semi")
    compared = (
        with_latest_lead(loans, leads).join(scored.select("loan_id", "p1"), "loan_id")
        .join(bureau_at_funding(loans, bureau_responses).withColumnRenamed("id", "loan_id"), "loan_id")
        .select("is_fpd", "p1", F.col("response.risk_score").alias("risk_score"),
                *[F.col(f"lead.{c}").alias(c) for c in VENDOR_SCORES[1:]]).checkpoint()
    )
    parts = [
        compare_auc(compared.withColumn("risk", -F.col(name)), "is_fpd", "p1", "risk").select(
            F.lit(name).alias("vendor_score"), F.col("rows").alias("loans"), F.col("positives").alias("defaults"),
            F.col("first_auc").alias("model_auc"), F.col("second_auc").alias("vendor_auc"), "difference", "standard_error",
            F.col("better").alias("model_better"))
        for name in VENDOR_SCORES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feature_stability(inputs: DataFrame, levels: dict[str, tuple[str, ...]], label: str = "is_fpd",
                      least_share: float = 0.0001, limit: float = 0.25) -> DataFrame:
    """Population stability index of each model input between labelled and unlabelled loans.

    ``inputs`` has the cleaned model inputs and ``label``.  Numbers are binned
    by the deciles of the labelled rows and texts by their frequent ``levels``,
    with one more bin for other texts and one for missing values.
    """
    edges = exact_deciles(inputs.where(F.col(label).isNotNull()))

    def bin_of(c: str) -> F.Column:
        if c in NUMERIC_FEATURES:
            value = nan_to_null(F.col(c).cast("double"))
            below = sum((F.when(value > e, 1).otherwise(0) for e in edges[c]), F.lit(0))
            return F.when(value.isNotNull(), below.cast("string"))
        # Levels get a prefix, so that no level is taken for the bin of other texts.
        known = F.col(c).isin(list(levels.get(c, ())))
        return F.when(F.col(c).isNotNull(), F.when(known, F.concat(F.lit("="), c)).otherwise("other"))

    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in MODEL_FEATURES])
    bins = (
        inputs.select(F.col(label).isNotNull().alias("known"), F.explode(pairs).alias("p"))
        .groupBy("p.feature", "p.bin").agg(F.count_if("known").alias("t"), F.count_if(~F.col("known")).alias("s"))
    )
    totals = bins.groupBy("feature").agg(F.sum("t").alias("training_rows"), F.sum("s").alias("scoring_rows"))
    t = F.greatest(F.try_divide("t", "training_rows"), F.lit(least_share))
    s = F.greatest(F.try_divide("s", "scoring_rows"), F.lit(least_share))
    both = (F.col("training_rows") > 0) & (F.col("scoring_rows") > 0)
    found = bins.join(totals, "feature").groupBy("feature", "training_rows", "scoring_rows").agg(
        F.sum(F.when(both, (s - t) * F.log(s / t))).alias("psi"))
    listed = inputs.sparkSession.createDataFrame([(c,) for c in MODEL_FEATURES], "feature string").join(found, "feature", "left")
    rows = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("training_rows", "scoring_rows")]
    return listed.select("feature", *rows, "psi", (F.col("psi") > limit).alias("drifted"))
