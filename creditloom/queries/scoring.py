"""Batch scoring of new requests and holdout loans with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import metrics, roc
from creditloom.operators.scorecards import (
    apply_scorecards,
    get_latest_revisions,
    compute_rejection_reasons,
)
from creditloom.plans.evaluation import run_scorecard_evaluation
from creditloom.sources.files import store_table
from creditloom.sources.scratch import resolve_output_dir
from creditloom.sources.tables import read_table, table_path
from creditloom.spec import AUC_GATE, LOANS


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every revision of each open request with each saved model and write the predictions."""
    dedup_keys = ["request_id", "revision"]
    requests = read_table(spark, data_dir, "loan_requests").dropDuplicates(dedup_keys)
    scored = apply_scorecards(
        requests, read_table(spark, data_dir, "saved_models"), LOANS.features
    )
    predictions = scored.select(
        *dedup_keys, "model_key", "probability", "predicted_label"
    )
    return store_table(
        predictions, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )


def explain_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three negative feature contributions per rejected request and model.

    Only the latest revision of each request is scored.
    """
    requests = get_latest_revisions(read_table(spark, data_dir, "loan_requests"))
    scorecards = read_table(spark, data_dir, "saved_models")
    return compute_rejection_reasons(requests, scorecards, LOANS.features).select(
        *("request_id", "model_key", "place", "revision", "probability"),
        *("feature", "value_used", "contribution"),
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved model on the holdout loans, and write its predictions and reports."""
    models_path = table_path(data_dir, "saved_models")
    holdout_path = table_path(data_dir, "holdout_loans")
    results = run_scorecard_evaluation(
        spark, models_path, holdout_path, resolve_output_dir(spark, output_dir)
    )
    return results.select(
        "model_key", "n_rows", *metrics.CONFUSION_CELL_LABELS, *metrics.METRICS
    )


def model_quality_by_branch(
    spark: SparkSession, data_dir: str, gate: float = AUC_GATE
) -> DataFrame:
    """Return error counts, accuracy, AUC and the AUC gate result per saved model and branch."""
    holdout = read_table(spark, data_dir, "holdout_loans")
    scored = apply_scorecards(
        holdout, read_table(spark, data_dir, "saved_models"), LOANS.features
    )
    group_keys = ["model_key", "branch_id"]
    results = roc.evaluate(
        scored.withColumnRenamed(LOANS.target, "true_label"), group_keys
    )
    passes_gate = (F.col("auc_roc") >= gate).alias("passes_gate")
    return results.select(
        *group_keys, "n_rows", "fp", "fn", "accuracy", "auc_roc", passes_gate
    )
