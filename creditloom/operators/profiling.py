"""Profiling reports on a table's shape, missing values, duplicates and column distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.hashing import row_hash
from creditloom.functions.numeric import finite_or_null, percent
from creditloom.operators.cleaning import count_missing, numeric_columns, text_columns
from creditloom.operators.distribution import Distribution, value_counts
from creditloom.operators.small import report_row_number, create_local_table

# 64 sketches of 2^14 registers together have a standard error of about 0.1 percent.
_N_SKETCHES = 64
_SKETCH_PRECISION = 14


def get_first_rows(df: DataFrame, id_column: str, n_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest ids, with their row number in ``place``."""
    other_columns = [name for name in df.columns if name != id_column]
    head_df = df.orderBy(id_column).limit(n_rows)
    return head_df.select(
        id_column, report_row_number([id_column]).alias("place"), *other_columns
    )


def get_column_types(df: DataFrame) -> DataFrame:
    """Return the name and data type of each column."""
    return create_local_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )


def profile_table(df: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row with the table's shape and counts of null or NaN cells and duplicate rows.

    Rows are duplicates when they match on ``key_columns``, treating null and NaN as equal. Without
    key columns, duplicates are not counted and no input rows are shuffled.
    """
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    normalized_df = df.withColumns(
        {c: F.when(~F.isnan(c), F.col(c)) for c in float_columns}
    )
    distinct_df = normalized_df.groupBy(*key_columns).agg(
        F.count("*").alias("_copies"), F.sum(count_missing(df.columns)).alias("_gaps")
    )
    n_rows = F.coalesce(F.sum("_copies"), F.lit(0))
    profile_df = distinct_df.agg(
        n_rows.alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(len(text_columns(df))).alias("n_text_columns"),
        F.lit(len(numeric_columns(df))).alias("n_numeric_columns"),
        F.coalesce(F.sum("_gaps"), F.lit(0)).alias("n_missing_cells"),
        (n_rows - F.count("*")).alias("n_duplicate_rows"),
    )
    return profile_df if key_columns else profile_df.drop("n_duplicate_rows")


def estimate_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Estimate the distinct row count in one scan, shuffling only fixed-size HyperLogLog sketches.

    Rows are bucketed by hash, so duplicates go to the same sketch, the estimates can be summed,
    and merging is distributed across many tasks.
    """
    hashes_df = df.select(row_hash([F.col(name) for name in key_columns]).alias("hash"))
    sketches_df = hashes_df.groupBy(F.pmod("hash", F.lit(_N_SKETCHES))).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hash", _SKETCH_PRECISION)).alias(
            "estimate"
        ),
    )
    n_rows = F.coalesce(F.sum("rows"), F.lit(0))
    n_distinct = F.least(F.sum("estimate"), n_rows)
    return sketches_df.agg(
        n_rows.alias("n_rows"),
        n_distinct.alias("n_distinct"),
        percent(n_rows - n_distinct, n_rows).alias("duplicate_pct"),
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    non_null_counts_df = df.agg(
        F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in columns]
    )
    n_missing = F.col("_rows") - F.col("_present")
    return (
        non_null_counts_df.unpivot("_rows", list(columns), "feature", "_present")
        .filter(n_missing > 0)
        .select(
            "feature",
            n_missing.alias("n_missing"),
            percent(n_missing, F.col("_rows")).alias("missing_pct"),
        )
    )


def compute_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of each code per column; missing values have a null code."""
    counts_df = value_counts(df, columns)
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n_rows").alias("_all"))
    return counts_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name",
        F.col("value").alias("code"),
        "n_rows",
        percent(F.col("n_rows"), F.col("_all")).alias("pct"),
    )


def summarize_classes(
    df: DataFrame, label: str, avg_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each class's row count, percentage and a ``mean_`` column for each of ``avg_columns``."""
    aliases = [f"mean_{name}" for name in avg_columns]
    classes_df = df.groupBy(label).agg(
        F.count("*").alias("n_rows"),
        *[
            finite_or_null(F.avg(name)).alias(alias)
            for name, alias in zip(avg_columns, aliases, strict=True)
        ],
    )
    pct = percent(F.col("n_rows"), F.sum("n_rows").over(Window.partitionBy()))
    return classes_df.select(label, "n_rows", pct.alias("pct"), *aliases)


def weighted_moments(n_values: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the frequency-weighted mean and sum of squared deviations.

    They read ``value``, ``n_rows`` and ``median``. Centering on the median, which is within one
    standard deviation of the mean, keeps the single pass numerically stable and exact for constant
    columns. If ``n_values`` includes missing values, they are treated as imputed with the median.
    """
    offset = F.col("value") - F.col("median")
    offset_sum = F.sum(offset * F.col("n_rows"))
    mean_offset = F.try_divide(offset_sum, n_values)
    sum_of_squares = F.sum(offset * offset * F.col("n_rows")) - offset_sum * mean_offset
    return F.first("median") + mean_offset, sum_of_squares


def describe(distribution: Distribution) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per column.

    Undefined or non-finite statistics are null.
    """
    n_values = F.sum(F.when(F.col("value").isNotNull(), F.col("n_rows")).otherwise(0))
    mean, sum_of_squares = weighted_moments(n_values)
    statistics = {
        "mean": mean,
        "std": F.sqrt(F.try_divide(sum_of_squares, n_values - 1)),
        "min_value": F.min("value"),
        "q1": F.first("q1"),
        "median": F.first("median"),
        "q3": F.first("q3"),
        "max_value": F.max("value"),
    }
    return (
        distribution.with_quartiles()
        .groupBy("column_name")
        .agg(
            n_values.alias("n_values"),
            *[finite_or_null(v).alias(k) for k, v in statistics.items()],
        )
    )
