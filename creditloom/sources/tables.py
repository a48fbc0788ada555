"""Schemas and readers for the lending tables, stored as ``NAME.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.cleaning import nullify_non_finite
from creditloom.sources.storage import require_path
from creditloom.spec import APPLICATIONS, LOANS

RAW_TEXT_COLUMNS = (*APPLICATIONS.raw_columns, *APPLICATIONS.junk)

_RAW_TEXT_SCHEMA = ", ".join(f"{name} string" for name in RAW_TEXT_COLUMNS)
_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in LOANS.features)
_CLOSED_LOANS_SCHEMA = (
    f"loan_id bigint, branch_id bigint, {_FEATURES_SCHEMA}, credit_risk int"
)

SCHEMAS = {
    "loan_applications": f"row_id bigint, branch_id bigint, applied_at timestamp, {_RAW_TEXT_SCHEMA}",
    "application_lines": "file_id bigint, line_no int, line_text string",
    "settled_loans": _CLOSED_LOANS_SCHEMA,
    "holdout_loans": _CLOSED_LOANS_SCHEMA,
    "loan_requests": (
        f"request_id bigint, revision int, branch_id bigint, submitted_at timestamp, {_FEATURES_SCHEMA}"
    ),
    "saved_models": (
        "model_key string, intercept double, fill_values array<double>, centers array<double>, "
        "scales array<double>, weights array<double>"
    ),
    "training_runs": (
        "run_id bigint, experiment_id bigint, model_name string, tuned boolean, "
        "run_status string, started_at timestamp"
    ),
    "run_entries": (
        "run_id bigint, entry_kind string, entry_key string, value_num double, "
        "value_text string, logged_at timestamp"
    ),
    "test_scores": (
        "run_id bigint, loan_id bigint, true_label int, predicted_label int, "
        "probability double, scored_at timestamp"
    ),
    "fold_scores": "run_id bigint, fold int, loan_id bigint, true_label int, probability double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a data directory; it may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    path = table_path(data_dir, table_name)
    require_path(spark, path, f"table {table_name}")
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_loans(
    spark: SparkSession, data_dir: str, table_name: str = "settled_loans"
) -> DataFrame:
    """Read the id, features and target of closed loans, setting non-finite features to null."""
    loans_df = read_table(spark, data_dir, table_name).select(
        LOANS.id_column, *LOANS.columns
    )
    return nullify_non_finite(loans_df, LOANS.features)
