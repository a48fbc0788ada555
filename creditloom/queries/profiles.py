"""Profiling queries on the settled loans: statistics, distributions, outliers and correlations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import correlation, outliers, profiling
from creditloom.operators.distribution import Distribution
from creditloom.operators.features import DERIVED_FEATURES, add_derived_features
from creditloom.operators.histograms import (
    BINS_PER_CLASS,
    bin_columns,
    bin_distribution,
)
from creditloom.operators.scaling import Scaling, compare_scaled
from creditloom.operators.small import materialize_small
from creditloom.sources.tables import read_loans, read_table
from creditloom.spec import APPLICATIONS, LOANS


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loan table as stored: shape, column types, missing values and duplicate rows."""
    columns_by_table = {
        "loan_applications": APPLICATIONS.raw_columns,
        "settled_loans": LOANS.columns,
        "holdout_loans": LOANS.columns,
    }
    profiles = []
    for name, dedup_columns in columns_by_table.items():
        profile_df = profiling.profile_table(
            read_table(spark, data_dir, name), dedup_columns
        )
        profiles.append(profile_df.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, profiles)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of every loan column."""
    return profiling.describe(
        Distribution.of(read_loans(spark, data_dir), LOANS.columns)
    )


def code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each code, valid or not, in every categorical feature and in the target."""
    return profiling.compute_frequencies(
        read_loans(spark, data_dir), [*LOANS.coded, LOANS.target]
    )


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and continuous feature means of the settled loans by class."""
    return profiling.summarize_classes(
        read_loans(spark, data_dir), LOANS.target, LOANS.continuous
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram and the median of each continuous feature."""
    return bin_distribution(_continuous_distribution(spark, data_dir))


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each continuous feature per target class."""
    loans_df = read_loans(spark, data_dir)
    return bin_columns(loans_df, LOANS.continuous, BINS_PER_CLASS, by=[LOANS.target])


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles, fences and outlier counts of each continuous feature at 1.5 and 3 IQR."""
    return outliers.count_outliers(_continuous_distribution(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each continuous feature."""
    return outliers.box_plot(_continuous_distribution(spark, data_dir))


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and fences of each continuous feature, within 0.1% rank error."""
    return outliers.sketch_fences(read_loans(spark, data_dir), LOANS.continuous)


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's moments and range before and after scaling to verify the scaler."""
    loans_df = read_loans(spark, data_dir)
    return compare_scaled(loans_df, Scaling.fit(loans_df, LOANS.features))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all loan columns, using pairwise-complete rows."""
    return correlation.correlate_all(read_loans(spark, data_dir), LOANS.columns)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highly correlated feature pairs, including derived features."""
    feature_names = [*LOANS.features, *DERIVED_FEATURES]
    corr_df = correlation.correlate_all(
        add_derived_features(read_loans(spark, data_dir)), feature_names
    )
    return correlation.redundant_pairs(corr_df, feature_names)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with the target (repayment).

    Returns the top 15 by signed correlation and the top 5 continuous features by absolute value.
    """
    loans_df = read_loans(spark, data_dir)
    corr_df = materialize_small(
        correlation.correlate_with(loans_df, LOANS.features, LOANS.target), "features"
    )
    continuous_corr_df = corr_df.filter(F.col("feature").isin(*LOANS.continuous))
    rankings = {
        "signed": correlation.strongest(corr_df, 15),
        "absolute": correlation.strongest(continuous_corr_df, 5, absolute=True),
    }
    ranking_dfs = [
        df.select(F.lit(name).alias("ranking"), "*") for name, df in rankings.items()
    ]
    return reduce(DataFrame.union, ranking_dfs)


def _continuous_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution.of(read_loans(spark, data_dir), LOANS.continuous)
