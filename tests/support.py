"""Table comparison helpers and single-machine reference implementations for tests."""

import json
import math
import re
import uuid
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from creditloom.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return _get_sorted_rows(df.select(*columns or "*").toArrow())


def count_jobs(spark, action) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def read_csv_report(*path) -> pd.DataFrame:
    """Read a report's CSV part files into one pandas DataFrame."""
    parts = sorted(Path(*path).glob("*.csv"))
    return pd.concat(
        [pd.read_csv(part, float_precision="round_trip") for part in parts]
    )


def read_json_records(*path) -> list[dict]:
    """Read all records from the JSON Lines part files in an output directory."""
    parts = Path(*path).glob("*.json")
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def compute_pairwise_auc(labels, scores) -> float:
    """Compute the AUC by comparing the score of every good loan with that of every bad loan."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((differences > 0) + 0.5 * (differences == 0)).mean())


def fit_preprocessing(features: np.ndarray):
    """Fit median imputation and standardisation on ``features``; return the transform function."""
    medians = np.nanmedian(np.where(np.isfinite(features), features, np.nan), axis=0)

    def impute(rows):
        return np.where(np.isfinite(rows), rows, medians)

    means = impute(features).mean(axis=0)
    stddevs = impute(features).std(axis=0)
    return lambda rows: (impute(rows) - means) / np.where(stddevs > 0, stddevs, 1)


def fit_newton_logistic(
    features: np.ndarray, labels: np.ndarray, c: float, balanced: bool = False
):
    """Fit L2-regularised logistic regression using Newton's method.

    Return the coefficients, excluding the intercept, and a function that predicts probabilities.
    """
    preprocess = fit_preprocessing(features)

    def build_design_matrix(rows):
        return np.column_stack([preprocess(rows), np.ones(len(rows))])

    design_matrix = build_design_matrix(features)
    weights = (
        len(labels) / (2 * np.bincount(labels)[labels])
        if balanced
        else np.ones(len(labels))
    )
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            c * design_matrix.T @ (weights * (p - labels)) + penalty @ coefficients
        )
        hessian = (
            c * (design_matrix.T * (weights * p * (1 - p))) @ design_matrix + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients[:-1], lambda rows: 1 / (
        1 + np.exp(-build_design_matrix(rows) @ coefficients)
    )


def assign_stratified_folds(
    ids: np.ndarray, labels: np.ndarray, n_folds: int
) -> np.ndarray:
    """Assign each row a fold by splitting each class into contiguous blocks ordered by ID."""
    folds = np.empty(len(ids), dtype=int)
    order = np.argsort(ids)
    for label in np.unique(labels):
        for fold, indices in enumerate(
            np.array_split(order[labels[order] == label], n_folds)
        ):
            folds[indices] = fold
    return folds


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.match(r"\w+", str(field.type))[0]) for field in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if _is_timezone_aware(value)
            else value
        )

    def sort_key(value):
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.9g}"))
        return (2, 0) if value is None else (0, value)

    rows = zip(
        *[map(normalize_timestamp, column.to_pylist()) for column in table.columns],
        strict=True,
    )
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_timezone_aware(value) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
