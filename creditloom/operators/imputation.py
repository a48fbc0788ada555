"""Missing value imputation with exact medians and modes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql_text import double_sql, quoted
from creditloom.operators.cleaning import drop_incomplete
from creditloom.operators.distribution import Distribution
from creditloom.operators.small import create_local_table
from creditloom.session import run_steps_concurrently
from creditloom.spec import TableSpec

# Fill value for a coded feature that is entirely null.
DEFAULT_FILL_CODE = 0.0


def compute_median_fill_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Return the median of each column, omitting all-null columns."""
    return Distribution.of(df, columns).medians()


def compute_mode_fill_values(distribution: Distribution) -> dict[str, float]:
    """Return the mode of each column, or ``DEFAULT_FILL_CODE`` for all-null columns."""
    return dict.fromkeys(distribution.columns, DEFAULT_FILL_CODE) | distribution.modes()


def compute_fill_values(
    distribution: Distribution, spec: TableSpec
) -> dict[str, float]:
    """Compute medians for the continuous features and modes for the coded ones."""
    medians, modes = run_steps_concurrently(
        distribution.counts.sparkSession,
        distribution.only(spec.continuous).medians,
        lambda: compute_mode_fill_values(distribution.only(spec.coded)),
    )
    return medians | modes


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with the given values, which may have been fitted on another DataFrame."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, {double_sql(v)})")
            for name, v in fill_values.items()
        }
    )


def impute_by_feature_type(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Impute features with the input's own medians and modes, then drop rows still incomplete."""
    fill_values = compute_fill_values(Distribution.of(df, spec.features), spec)
    return drop_incomplete(fill_missing(df, fill_values), spec.features)


def summarize_imputation(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarize how ``impute_by_feature_type`` fills each feature that has missing values.

    Each row gives the strategy, the fill value and the number of missing values.
    """
    distribution = Distribution.of(df, spec.features)
    fill_values = compute_fill_values(distribution, spec)
    strategies = create_local_table(
        df.sparkSession,
        [
            (f, "median" if f in spec.continuous else "mode", fill_values.get(f))
            for f in spec.features
        ],
        "feature string, strategy string, fill_value double",
    )
    null_counts = distribution.counts.filter(F.col("value").isNull()).select(
        F.col("column_name").alias("feature"), F.col("n_rows").alias("n_missing")
    )
    return F.broadcast(strategies).join(null_counts, "feature")
