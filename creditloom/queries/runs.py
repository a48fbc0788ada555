"""Queries that evaluate, rank and report on tracked runs using their logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import metrics, roc, selection, tracking
from creditloom.operators.metrics import DEFAULT_COSTS, ErrorCosts
from creditloom.sources.files import store_json
from creditloom.sources.run_log import RunLog
from creditloom.sources.scratch import resolve_output_dir
from creditloom.sources.tables import read_table
from creditloom.spec import AUC_GATE

_RUN_KEYS = ("run_id",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix as counts and percentages."""
    return metrics.build_confusion_matrix(
        _compute_confusion_counts(spark, data_dir), _RUN_KEYS
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall and F1 per run, with good loans as the positive class."""
    metrics_df = metrics.add_metrics(_compute_confusion_counts(spark, data_dir))
    return metrics_df.select(*_RUN_KEYS, "n_rows", *metrics.DECISION_METRICS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.build_classification_report(
        _compute_confusion_counts(spark, data_dir), _RUN_KEYS
    )


def decision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's bad-loan rejection rate, good-loan approval rate, FPR and FNR."""
    return metrics.compute_lending_rates(
        _compute_confusion_counts(spark, data_dir), _RUN_KEYS
    )


def misclassification_cost(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return each run's cost of approving bad loans and rejecting good loans."""
    return metrics.compute_error_costs(
        _compute_confusion_counts(spark, data_dir), _RUN_KEYS, costs
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of each run's exact ROC curve."""
    return roc.compute_curve(_compute_operating_points(spark, data_dir), _RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC for each run."""
    auc_df = roc.compute_auc(_read_test_scores(spark, data_dir), _RUN_KEYS)
    return auc_df.select(*_RUN_KEYS, "n_good", "n_bad", "auc_roc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each run's AUC without sorting the scores."""
    return roc.compute_auc_bounds(_read_test_scores(spark, data_dir), _RUN_KEYS)


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises Youden's J statistic for each run."""
    return roc.find_youden_threshold(
        _compute_operating_points(spark, data_dir), _RUN_KEYS
    )


def cheapest_threshold(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return each run's minimum-cost threshold and its saving over the default of 0.5."""
    return roc.find_min_cost_threshold(
        _compute_operating_points(spark, data_dir), _RUN_KEYS, costs
    )


def cv_versus_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's cross-validation AUC with its test AUC to check generalisation."""
    fold_scores = read_table(spark, data_dir, "fold_scores")
    return selection.generalisation(
        fold_scores, _read_test_scores(spark, data_dir), _RUN_KEYS
    )


def tuning_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain of tuned over default hyperparameters, per experiment and model type."""
    return selection.gain_from_tuning(
        _evaluate_runs(spark, data_dir), ["experiment_id", "model_name"]
    )


def leaderboard(
    spark: SparkSession, data_dir: str, gate: float = AUC_GATE
) -> DataFrame:
    """Rank each experiment's runs by test AUC, with their metrics and AUC gate result."""
    ranked = selection.rank_by_auc(
        _evaluate_runs(spark, data_dir), ["experiment_id"], "run_id"
    )
    passes_gate = selection.passes_gate(gate).alias("passes_gate")
    return ranked.select(
        *_RUN_KEYS,
        "experiment_id",
        "model_name",
        *metrics.METRICS,
        passes_gate,
        "place",
    )


def select_model(
    spark: SparkSession, data_dir: str, gate: float = AUC_GATE
) -> DataFrame:
    """Select each experiment's most interpretable run that passes the AUC gate.

    If no run passes, fall back to the run with the highest AUC.
    """
    selected_runs = selection.choose_model(
        _evaluate_runs(spark, data_dir), ["experiment_id"], "run_id", gate
    )
    run_columns = ["run_id", "model_name", "auc_roc", "interpretability"]
    return selected_runs.select(
        "experiment_id", *run_columns, "n_candidates", "n_passing"
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent runs per experiment, with their latest logged metrics."""
    runs = read_table(spark, data_dir, "training_runs")
    recent_runs = tracking.newest_runs(runs, read_table(spark, data_dir, "run_entries"))
    run_columns = ["run_id", "place", "model_name", "started_at"]
    return recent_runs.select("experiment_id", *run_columns, *metrics.METRICS)


def log_evaluation_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each run's test metrics and dataset fingerprint to a copy of the run log.

    The job runs twice to simulate a restart. Appends are idempotent, so the result, read back
    from the stored log, contains each new entry exactly once.
    """
    log = RunLog(spark, f"{resolve_output_dir(spark, output_dir)}/run_log")
    for _ in range(2):
        log.start_from(read_table(spark, data_dir, "run_entries"))
        log.append(
            tracking.evaluation_entries(_read_test_scores(spark, data_dir), "loan_id")
        )
    new_entries = log.entries().dropna(subset="entry_id")
    return new_entries.select(
        *_RUN_KEYS, "entry_key", "entry_kind", "value_num", "value_text"
    )


def write_run_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an auditable JSON manifest for each finished run, and summarise what was written."""
    table_names = ("training_runs", "run_entries", "test_scores", "fold_scores")
    manifests = tracking.run_manifests(
        *[read_table(spark, data_dir, name) for name in table_names]
    )
    return store_json(
        manifests, f"{resolve_output_dir(spark, output_dir)}/manifests"
    ).select(
        "run_id",
        F.col("model.name").alias("model_name"),
        F.size("model.params").alias("n_params"),
        "training_data.*",
        "confusion_matrix.*",
        "test_metrics.auc_roc",
        F.col("gate.met").alias("threshold_met"),
    )


def _read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_scores")


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        _read_test_scores(spark, data_dir), _RUN_KEYS
    )


def _compute_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.compute_operating_points(_read_test_scores(spark, data_dir), _RUN_KEYS)


def _evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training runs to their test metrics. Scores are aggregated first to avoid join skew."""
    runs = read_table(spark, data_dir, "training_runs")
    return roc.evaluate(_read_test_scores(spark, data_dir), _RUN_KEYS).join(
        runs, "run_id"
    )
