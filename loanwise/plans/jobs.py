"""Named jobs: each reads the source tables under ``location`` and returns one result.

Every job takes ``(spark, location)``, reads the tables it needs with their
declared schemas (checked first) and returns a DataFrame.  Jobs that read the
nightly snapshots also take ``as_of``, the day after the snapshot to use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanwise.operators import customers as cu
from loanwise.operators import delinquency as de
from loanwise.operators import fit as fi
from loanwise.operators import history as hi
from loanwise.operators import links as li
from loanwise.operators import loans as lo
from loanwise.operators import metrics as me
from loanwise.operators import misspellings as ms
from loanwise.operators import monitoring as mo
from loanwise.operators import preprocess as pp
from loanwise.operators import scoring as sc
from loanwise.operators import trees as tr
from loanwise.operators import vintages as vi
from loanwise.plans import backfill as bf
from loanwise.plans import features as fe
from loanwise.plans import requests as rq
from loanwise.plans import training as tn
from loanwise.session import run_folder, shared_dir
from loanwise.sources import requests as sr
from loanwise.sources.artifacts import load_artifacts
from loanwise.sources.schemas import SOURCE_TABLES
from loanwise.sources.tables import load_sources, read_tables
from loanwise.streaming import monitoring as sm
from loanwise.streaming import scoring as st

# As-of date of the delinquency snapshot used by the feature table.
AS_OF = "2022-01-01"


def _tables(spark: SparkSession, location: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, location, names)


def _base(spark: SparkSession, location: str, *more: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    t = _tables(spark, location, "loans", "applicants", "customers", *more)
    return lo.base_loans(t["loans"], t["applicants"], t["customers"]), t


def load_sources_job(spark: SparkSession, location: str) -> DataFrame:
    return load_sources(read_tables(spark, location, SOURCE_TABLES))


def eligible_loans_job(spark: SparkSession, location: str) -> DataFrame:
    return lo.eligible_loans(_tables(spark, location, "loans")["loans"])


def applicant_loans_job(spark: SparkSession, location: str) -> DataFrame:
    return lo.applicant_loans(_base(spark, location)[0])


def fatal_first_returns_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "payments")
    return lo.fatal_first_returns(base, t["payments"])


def fatal_rate_by_affiliate_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "payments")
    return fe.fatal_rate_by_affiliate(base, lo.fatal_first_returns(base, t["payments"]))


def first_payments_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "payments")
    return lo.first_payments(base, t["payments"])


def loan_lead_matches_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "leads")
    return lo.loan_lead_matches(base, t["leads"])


def delinquency_snapshot_job(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    base, t = _base(spark, location, "snapshots")
    return lo.delinquency_snapshot(base, t["snapshots"], as_of)


def latest_bureau_scores_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "bureau_responses")
    return lo.latest_bureau_scores(base, t["bureau_responses"])


def loan_emails_job(spark: SparkSession, location: str) -> DataFrame:
    return lo.loan_emails(_base(spark, location)[0])


def inquiry_matches_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "inquiries")
    return lo.inquiry_matches(base, t["inquiries"])


def customer_ages_job(spark: SparkSession, location: str) -> DataFrame:
    return lo.customer_ages(_base(spark, location)[0])


def payment_to_income_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "payments", "employments")
    return lo.payment_to_income_rows(base, t["payments"], t["employments"])


def employment_classes_job(spark: SparkSession, location: str) -> DataFrame:
    return cu.employment_classes(_tables(spark, location, "employments")["employments"])


def active_employers_job(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "customers", "employments")
    return cu.active_employers(t["customers"], t["employments"])


def active_addresses_job(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "customers", "addresses")
    return cu.active_addresses(t["customers"], t["addresses"])


def active_bank_accounts_job(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "customers", "bank_accounts")
    return cu.active_bank_accounts(t["customers"], t["bank_accounts"])


def canonical_bank_names_job(spark: SparkSession, location: str) -> DataFrame:
    return cu.canonical_bank_names(_tables(spark, location, "bank_accounts")["bank_accounts"])


def misspelt_bank_names_job(spark: SparkSession, location: str) -> DataFrame:
    """Bank names one slip away from a more common one, which they probably mean."""
    return ms.misspelt_names(canonical_bank_names_job(spark, location), "canonical_name").withColumnRenamed("name", "bank_name")


FEATURE_TABLES = (
    "loans", "applicants", "customers", "employments", "addresses", "bank_accounts", "leads",
    "payments", "snapshots", "bureau_responses", "inquiries",
)
MODEL_TABLES = ("loans", "applicants", "customers", "employments", "addresses", "bank_accounts", "payments")


def loan_features_job(spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None) -> DataFrame:
    """Write the feature table of ``as_of`` to ``output/as_of=<date>`` and return it as written.

    ``output`` defaults to a fresh folder under the shared folder.
    """
    path = os.path.join(output or run_folder(spark, "loan_features"), f"as_of={as_of}")
    features = fe.loan_features(_tables(spark, location, *FEATURE_TABLES), as_of)
    features.write.mode("overwrite").parquet(path)
    return spark.read.schema(features.schema).parquet(path)


def backfill_loan_features_job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store the feature table of every day that has snapshots the night before; one summary row per day."""
    return bf.backfill_loan_features(_tables(spark, location, *FEATURE_TABLES), output or run_folder(spark, "backfill"))


def loan_history_at_funding_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _base(spark, location, "bureau_responses", "inquiries")
    return hi.loan_history_at_funding(base, t["loans"], t["bureau_responses"], t["inquiries"])


def linked_applicants_job(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, "applicants", "loans", "customers")
    return li.linked_applicants(t["applicants"], t["loans"], t["customers"])


def delinquency_spells_job(spark: SparkSession, location: str) -> DataFrame:
    return de.delinquency_spells(_tables(spark, location, "snapshots")["snapshots"])


def delinquency_roll_rates_job(spark: SparkSession, location: str) -> DataFrame:
    return de.delinquency_roll_rates(_tables(spark, location, "snapshots")["snapshots"])


def loan_row_multiplicity_job(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, location, "loans", "applicants", "customers", "leads", "payments", "snapshots", "inquiries")
    return fe.loan_row_multiplicity(t, as_of)


def loan_model_inputs_job(spark: SparkSession, location: str) -> DataFrame:
    return fe.loan_model_inputs(_tables(spark, location, *MODEL_TABLES))


def loan_training_rows_job(spark: SparkSession, location: str) -> DataFrame:
    return fe.loan_training_rows(loan_model_inputs_job(spark, location))


def _model_rows(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    rows = loan_model_inputs_job(spark, location)
    return rows, fe.loan_training_rows(rows)


def _checkpointed_training_rows(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Model rows, and the labelled rows written once to the shared folder.

    The fits read the labelled rows several times; the checkpoint keeps them
    from recomputing the feature plan on each pass.
    """
    rows, train = _model_rows(spark, location)
    shared_dir(spark)
    return rows, train.checkpoint()


def _fitted(spark: SparkSession, location: str, through: str = "encodings") -> tuple[DataFrame, tn.Fitted]:
    rows, train = _checkpointed_training_rows(spark, location)
    return rows, tn.fit_artifacts(train, through=through)


def clean_model_inputs_job(spark: SparkSession, location: str) -> DataFrame:
    return pp.clean_model_inputs(loan_model_inputs_job(spark, location))


def fit_fill_values_job(spark: SparkSession, location: str) -> DataFrame:
    return fi.fit_fill_values(pp.clean_model_inputs(_checkpointed_training_rows(spark, location)[1]))


def fit_fill_values_approx_job(spark: SparkSession, location: str) -> DataFrame:
    return fi.fit_fill_values(pp.clean_model_inputs(_checkpointed_training_rows(spark, location)[1]), approximate=True)


def impute_features_job(spark: SparkSession, location: str) -> DataFrame:
    rows, fitted = _fitted(spark, location, "fills")
    return pp.impute_features(pp.clean_model_inputs(rows), fitted.artifacts)


def fit_frequent_levels_job(spark: SparkSession, location: str) -> DataFrame:
    return _fitted(spark, location, "levels")[1].levels


def fold_rare_levels_job(spark: SparkSession, location: str) -> DataFrame:
    rows, fitted = _fitted(spark, location, "levels")
    return pp.fold_rare_levels(pp.impute_features(pp.clean_model_inputs(rows), fitted.artifacts), fitted.artifacts)


def fold_to_mode_job(spark: SparkSession, location: str) -> DataFrame:
    rows, fitted = _fitted(spark, location, "levels")
    return pp.fold_levels_to_mode(pp.impute_features(pp.clean_model_inputs(rows), fitted.artifacts), fitted.artifacts)


def fit_target_encodings_job(spark: SparkSession, location: str) -> DataFrame:
    return _fitted(spark, location)[1].encodings


def target_encode_features_job(spark: SparkSession, location: str) -> DataFrame:
    rows, fitted = _fitted(spark, location)
    a = fitted.artifacts
    return pp.target_encode_features(pp.fold_rare_levels(pp.impute_features(pp.clean_model_inputs(rows), a), a), a)


def preprocess_features_job(spark: SparkSession, location: str) -> DataFrame:
    rows, fitted = _fitted(spark, location)
    return pp.preprocess_features(rows, fitted.artifacts)


def score_golden_model_job(spark: SparkSession, location: str) -> DataFrame:
    return sc.score_golden_model(loan_model_inputs_job(spark, location))


def score_tree_ensemble_job(spark: SparkSession, location: str) -> DataFrame:
    return tr.score_tree_ensemble(preprocess_features_job(spark, location), sc.STAND_IN_ENSEMBLE)


def fit_gbt_model_job(spark: SparkSession, location: str) -> DataFrame:
    train = _model_rows(spark, location)[1]
    return tn.fit_gbt_model(train, run_folder(spark, "fit_gbt_model"))[1]


def train_fpd_model_job(spark: SparkSession, location: str) -> DataFrame:
    train = _model_rows(spark, location)[1]
    return tn.train_fpd_model(train, run_folder(spark, "train_fpd_model"))


def backtest_fpd_model_job(spark: SparkSession, location: str) -> DataFrame:
    """Train before each month on the outcomes known by then, and test on the month's loans."""
    shared_dir(spark)
    funded = _tables(spark, location, "loans")["loans"].select("loan_id", "funding_date")
    rows = loan_training_rows_job(spark, location).join(funded, "loan_id")
    return tn.backtest_fpd_model(rows, run_folder(spark, "backtest_fpd_model"))


def _model_folder(spark: SparkSession, location: str, artifacts: str | None) -> str:
    """The folder ``artifacts`` of a saved model; without one, a model is trained and saved first."""
    if artifacts is None:
        artifacts = run_folder(spark, "train_fpd_model")
        tn.train_fpd_model(_model_rows(spark, location)[1], artifacts)
    return artifacts


def score_batch_job(spark: SparkSession, location: str, artifacts: str | None = None) -> DataFrame:
    """Score every base loan with the model saved in the folder ``artifacts``; without one, train first."""
    folder = _model_folder(spark, location, artifacts)
    return tn.score_saved(loan_model_inputs_job(spark, location), folder, run_folder(spark, "score_batch"))


def score_batch_stream_job(spark: SparkSession, location: str, artifacts: str | None = None) -> DataFrame:
    """Score loans as they arrive with a saved model; the result equals ``score_batch_job``."""
    scored = st.trained_loan_stream(spark, location, _model_folder(spark, location, artifacts))
    folder = run_folder(spark, "score_batch_stream")
    return st.run_until_caught_up(scored, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))


def score_requests_trained_job(spark: SparkSession, location: str, artifacts: str | None = None) -> DataFrame:
    """Score raw request payloads with a saved model."""
    return rq.score_requests(_requests(spark, location), *load_artifacts(spark, _model_folder(spark, location, artifacts)))


def explain_scores_job(spark: SparkSession, location: str, artifacts: str | None = None) -> DataFrame:
    """The inputs that raise each base loan's default probability under a saved model."""
    saved = load_artifacts(spark, _model_folder(spark, location, artifacts))
    return sc.explain_scores(loan_model_inputs_job(spark, location), *saved)


def risk_drivers_by_month_job(spark: SparkSession, location: str, artifacts: str | None = None) -> DataFrame:
    """How much each model input raises or lowers the predicted risk of a month's loans under a saved model."""
    saved = load_artifacts(spark, _model_folder(spark, location, artifacts))
    funded = _tables(spark, location, "loans")["loans"].select("loan_id", "funding_date")
    return sc.risk_drivers_by_month(loan_model_inputs_job(spark, location).join(funded, "loan_id"), *saved)


def feature_stability_job(spark: SparkSession, location: str) -> DataFrame:
    """How far each model input of loans without an outcome has drifted from the training loans."""
    shared_dir(spark)
    rows = loan_model_inputs_job(spark, location).checkpoint()
    levels = tn.fit_artifacts(fe.loan_training_rows(rows), through="levels").artifacts.levels
    cleaned = pp.clean(pp.input_columns())
    return mo.feature_stability(rows.select("is_fpd", *[cleaned[c].alias(c) for c in fe.MODEL_FEATURES]), levels)


def _golden_scores(spark: SparkSession, location: str) -> DataFrame:
    return sc.score_golden_model(loan_model_inputs_job(spark, location))


def roc_auc_job(spark: SparkSession, location: str) -> DataFrame:
    return me.roc_auc(_golden_scores(spark, location))


def roc_auc_binned_job(spark: SparkSession, location: str) -> DataFrame:
    return me.roc_auc_binned(_golden_scores(spark, location))


def confusion_matrix_job(spark: SparkSession, location: str) -> DataFrame:
    return me.confusion_matrix(_golden_scores(spark, location))


def classification_rates_job(spark: SparkSession, location: str) -> DataFrame:
    return me.classification_rates(_golden_scores(spark, location))


def score_band_summary_job(spark: SparkSession, location: str) -> DataFrame:
    return me.score_bands(_golden_scores(spark, location))


def _labelled_base(spark: SparkSession, location: str, *more: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    t = _tables(spark, location, "loans", "applicants", *more)
    return lo.eligible_loans(t["loans"]).join(t["applicants"].select("applicant_id"), "applicant_id"), t


def fpd_rate_by_funding_week_job(spark: SparkSession, location: str) -> DataFrame:
    return mo.fpd_rate_by_funding_week(_labelled_base(spark, location)[0])


def repayment_vintages_job(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """What share of each funding month's loans has missed a payment, period by period."""
    base, t = _labelled_base(spark, location, "payments")
    return vi.repayment_vintages(base, t["payments"], as_of)


def vendor_score_power_job(spark: SparkSession, location: str) -> DataFrame:
    base, t = _labelled_base(spark, location, "leads", "bureau_responses")
    shared_dir(spark)
    return mo.vendor_score_power(base, t["leads"], t["bureau_responses"])


def model_versus_vendor_scores_job(spark: SparkSession, location: str, artifacts: str | None = None) -> DataFrame:
    """Whether a saved model ranks its test loans better than each bought-in score does."""
    folder = _model_folder(spark, location, artifacts)
    base, t = _labelled_base(spark, location, "leads", "bureau_responses")
    scored = tn.test_scores(_checkpointed_training_rows(spark, location)[1], folder)
    return mo.model_versus_vendor_scores(scored.checkpoint(), base, t["leads"], t["bureau_responses"])


def audit_source_links_job(spark: SparkSession, location: str) -> DataFrame:
    names = sorted({name for table, _, parent in mo.SOURCE_LINKS for name in (table, parent)})
    return mo.audit_source_links(_tables(spark, location, *names), run_folder(spark, "orphan_rows"))


def _requests(spark: SparkSession, location: str) -> DataFrame:
    return _tables(spark, location, "score_requests")["score_requests"]


def parse_score_requests_job(spark: SparkSession, location: str) -> DataFrame:
    return sr.parse_score_requests(_requests(spark, location))


def request_model_inputs_job(spark: SparkSession, location: str) -> DataFrame:
    return sr.request_model_inputs(sr.parse_score_requests(_requests(spark, location)))


def score_requests_job(spark: SparkSession, location: str) -> DataFrame:
    return rq.score_requests(_requests(spark, location))


def format_score_responses_job(spark: SparkSession, location: str) -> DataFrame:
    return rq.format_score_responses(rq.score_requests(_requests(spark, location)))


def score_request_stream_job(spark: SparkSession, location: str) -> DataFrame:
    folder = run_folder(spark, "score_request_stream")
    return st.run_until_caught_up(st.request_stream(spark, location), os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))


def score_loan_stream_job(spark: SparkSession, location: str) -> DataFrame:
    folder = run_folder(spark, "score_loan_stream")
    return st.run_until_caught_up(st.loan_stream(spark, location), os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))


def score_request_latency_job(spark: SparkSession, location: str) -> DataFrame:
    """Scoring requests per hour received, with the share of errors by kind."""
    folder = run_folder(spark, "score_request_latency")
    requests = sm.stream_table(spark, location, "score_requests")
    return sm.run_request_monitor(requests, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))


def loan_stacking_alerts_job(spark: SparkSession, location: str) -> DataFrame:
    """Alerts for borrowers who are checked for credit again soon after funding."""
    folder = run_folder(spark, "loan_stacking_alerts")
    alerts = sm.stacking_alert_stream(spark, location)
    return st.run_until_caught_up(alerts, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))
