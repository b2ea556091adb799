"""End-to-end training: split by customer, fit preprocessing on train, fit trees, evaluate.

The split hashes ``customer_id`` into buckets, so no customer is in both
splits and the same input always gives the same split.  Buckets are chosen
from their row counts (a small table of at most ``SPLIT_BUCKETS`` rows), so
the test share stays in range even when one customer holds many rows.
The labelled rows are checkpointed to the shared folder once: the fits and
the trees read them many times, and a lost executor then re-reads the
checkpoint instead of recomputing the whole feature plan.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators import fit as fi
from loanwise.operators import preprocess as pp
from loanwise.operators.gbt import export_nodes, fit_gbt
from loanwise.operators.history import OUTCOME_DAYS
from loanwise.operators.metrics import roc_auc
from loanwise.operators.trees import TreeModel, score_tree_ensemble
from loanwise.plans.features import MODEL_FEATURES
from loanwise.sources.artifacts import load_artifacts, save_artifacts

SPLIT_BUCKETS = 1024
SPLIT_SEED = 17
TEST_SHARE = 0.25
TEST_SHARE_MAX = 0.35


@dataclass
class Fitted:
    artifacts: pp.Artifacts
    fills: DataFrame
    levels: DataFrame | None
    encodings: DataFrame | None


FIT_STEPS = ("fills", "levels", "encodings")


def fit_artifacts(training_rows: DataFrame, label: str = "is_fpd", through: str = "encodings") -> Fitted:
    """Fill values, frequent levels and target encodings, each fitted on the previous step's output.

    Each step is a projection of the training rows that keeps the label, so
    fitting reads the rows once per statistic and never joins them back.
    ``through`` names the last step to fit; later artifacts are left empty.
    """
    last = FIT_STEPS.index(through)

    def step(df: DataFrame, cols: dict) -> DataFrame:
        return df.select(label, *[cols[c].alias(c) for c in MODEL_FEATURES])

    cleaned = step(training_rows, pp.clean(pp.input_columns()))
    fills = fi.local_copy(fi.fit_fill_values(cleaned), fi.FILL_SCHEMA)
    fill_values = fi.collect_fills(fills)
    if last == 0:
        return Fitted(pp.Artifacts(fills=fill_values), fills, None, None)
    imputed = step(cleaned, pp.impute(pp.input_columns(), fill_values))
    levels = fi.local_copy(fi.fit_frequent_levels(imputed), fi.LEVEL_SCHEMA)
    level_map, mode_map = fi.collect_levels(levels)
    if last == 1:
        return Fitted(pp.Artifacts(fill_values, level_map, mode_map), fills, levels, None)
    folded = step(imputed, pp.fold_rare(pp.input_columns(), level_map))
    encodings = fi.local_copy(fi.fit_target_encodings(folded, label), fi.ENCODING_SCHEMA)
    artifacts = pp.Artifacts(fill_values, level_map, mode_map, fi.collect_encodings(encodings))
    return Fitted(artifacts, fills, levels, encodings)


def customer_split(rows: DataFrame, test_share: float = TEST_SHARE, max_share: float = TEST_SHARE_MAX,
                   buckets: int = SPLIT_BUCKETS, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) with every customer on one side and the test share near ``test_share``."""
    bucket = F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(buckets))
    tagged = rows.withColumn("_bucket", bucket)
    counts = sorted((r["_bucket"], r["n"]) for r in tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    chosen, taken = [], 0
    order = sorted(counts, key=lambda bn: ((bn[0] * 2654435761) % buckets, bn[0]))
    for b, n in order:
        if taken >= test_share * total:
            break
        if taken + n <= max_share * total:
            chosen.append(b)
            taken += n
    is_test = F.col("_bucket").isin(chosen) if chosen else F.lit(False)
    return tagged.where(~is_test).drop("_bucket"), tagged.where(is_test).drop("_bucket")


def train_fpd_model(training_rows: DataFrame, folder: str, label: str = "is_fpd") -> DataFrame:
    """Split, fit, train, save, reload and evaluate; one summary row."""
    rows = training_rows.checkpoint()
    train, test = customer_split(rows)
    fitted = fit_artifacts(train, label)
    keep = ("loan_id", "customer_id", label)
    train_x = pp.preprocess_features(train, fitted.artifacts, keep)
    model = fit_gbt(train_x, pp.ENCODED_FEATURES, label)
    nodes = export_nodes(model, pp.ENCODED_FEATURES, os.path.join(folder, "mllib"))
    save_artifacts(folder, fitted.fills, fitted.levels, fitted.encodings, nodes)
    artifacts, reloaded = load_artifacts(rows.sparkSession, folder)
    test_x = pp.preprocess_features(test, artifacts, keep)
    scored = score_tree_ensemble(test_x, reloaded, keep=keep)
    auc = roc_auc(scored, label, "p1").first()
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")).first()
    n_train = train.count()
    return rows.sparkSession.createDataFrame(
        [(n_train, counts["n"], counts["pos"], auc["auc"])],
        "train_rows bigint, test_rows bigint, test_positives bigint, test_auc double",
    )


def test_scores(training_rows: DataFrame, folder: str, label: str = "is_fpd") -> DataFrame:
    """The test loans of the run of ``train_fpd_model`` saved in ``folder``, scored by its model.

    ``training_rows`` are those given to that run, which always split alike.
    """
    artifacts, model = load_artifacts(training_rows.sparkSession, folder)
    keep = ("loan_id", label)
    return score_tree_ensemble(pp.preprocess_features(customer_split(training_rows)[1], artifacts, keep), model, keep=keep)


def fit_gbt_model(training_rows: DataFrame, folder: str, label: str = "is_fpd") -> tuple[TreeModel, DataFrame]:
    """Fit preprocessing and trees on all training rows; returns the model and its node table."""
    rows = training_rows.checkpoint()
    fitted = fit_artifacts(rows, label)
    x = pp.preprocess_features(rows, fitted.artifacts, ("loan_id", label))
    model = fit_gbt(x, pp.ENCODED_FEATURES, label)
    nodes = export_nodes(model, pp.ENCODED_FEATURES, os.path.join(folder, "mllib"))
    save_artifacts(folder, fitted.fills, fitted.levels, fitted.encodings, nodes)
    return nodes, nodes.to_frame(rows.sparkSession)


def backtest_fpd_model(training_rows: DataFrame, folder: str, label: str = "is_fpd", first_months: int = 3,
                       at_once: int = 4) -> DataFrame:
    """How a model trained on what was known before each month ranks the loans of that month.

    ``training_rows`` also has ``funding_date``.  A month's training rows were
    funded more than ``OUTCOME_DAYS`` before it starts, since outcomes are
    known only then.  The earliest ``first_months`` months are not tested.
    ``test_auc`` is NULL where the training or the test rows lack a class.
    ``at_once`` months are fitted at the same time, because each fit is a long
    chain of small jobs.
    """
    rows = training_rows.checkpoint()
    spark = rows.sparkSession
    days = rows.groupBy(F.col("funding_date").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")).collect()
    months = sorted({r["day"].replace(day=1) for r in days})[first_months:]

    def test(month: dt.date) -> tuple:
        cut = month - dt.timedelta(days=OUTCOME_DAYS)
        end = (month + dt.timedelta(days=31)).replace(day=1)
        train = [r for r in days if r["day"] < cut]
        tested = [r for r in days if month <= r["day"] < end]
        counts = [(sum(r["n"] for r in part), sum(r["pos"] for r in part)) for part in (train, tested)]
        auc = None
        if all(0 < positives < n for n, positives in counts):
            own = os.path.join(folder, f"test_month={month}")
            funded = F.col("funding_date").cast("date")
            fit_gbt_model(rows.where(funded < F.lit(cut)), own, label)
            artifacts, model = load_artifacts(spark, own)
            test_x = pp.preprocess_features(rows.where((funded >= F.lit(month)) & (funded < F.lit(end))), artifacts,
                                            ("loan_id", label))
            auc = roc_auc(score_tree_ensemble(test_x, model, keep=("loan_id", label)), label, "p1").first()["auc"]
        return month, counts[0][0], *counts[1], auc

    with ThreadPoolExecutor(at_once) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(test), months))
    return spark.createDataFrame(
        found, "test_month date, train_rows bigint, test_rows bigint, test_positives bigint, test_auc double")


def score_saved(rows: DataFrame, folder: str, output: str) -> DataFrame:
    """Load the artifacts saved in ``folder`` once, score ``rows`` and write the scored table.

    Returns the written table read back, so callers see exactly what was stored.
    """
    from loanwise.operators.scoring import score_batch

    artifacts, model = load_artifacts(rows.sparkSession, folder)
    score_batch(rows, artifacts, model).write.mode("overwrite").parquet(output)
    return rows.sparkSession.read.parquet(output)
