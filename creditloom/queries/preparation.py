"""Preprocessing of typed loans: filtering, imputation, scaling, features, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import cleaning, features, imputation, outliers, sampling
from creditloom.operators.distribution import Distribution
from creditloom.operators.scaling import Scaling
from creditloom.plans.cleaning import run_capped_cleaning
from creditloom.plans.preparation import run_derived_preparation, run_preparation
from creditloom.sources.scratch import resolve_output_dir
from creditloom.sources.tables import read_loans, read_table, table_path
from creditloom.spec import CV_FOLDS, LOANS, SEED, TEST_SHARE

_ID, _TARGET = LOANS.id_column, LOANS.target


def keep_complete_valid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled loans with no missing values or invalid category codes."""
    loans_df = read_table(spark, data_dir, "settled_loans").select(_ID, *LOANS.columns)
    return cleaning.filter_allowed_codes(
        cleaning.drop_non_finite(loans_df, LOANS.features), LOANS
    )


def drop_duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the settled loans, keeping each group's first row and its number of copies."""
    return cleaning.drop_duplicates(read_loans(spark, data_dir), LOANS)


def impute_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the settled loans: medians for continuous features, modes for categorical ones."""
    return imputation.impute_by_feature_type(read_loans(spark, data_dir), LOANS)


def impute_fitted_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the holdout loans with the medians of the settled loans."""
    medians = imputation.compute_median_fill_values(
        read_loans(spark, data_dir), LOANS.features
    )
    return imputation.fill_missing(
        read_loans(spark, data_dir, "holdout_loans"), medians
    )


def drop_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop settled loans with any continuous feature more than 1.5 IQR beyond the quartiles."""
    return outliers.drop_outliers(read_loans(spark, data_dir), LOANS.continuous)


def cap_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap continuous features at 3 IQR beyond the quartiles and count capped values per loan."""
    loans_df = cleaning.select_columns_by_role(
        read_loans(spark, data_dir), LOANS, "continuous"
    )
    fences = outliers.Fences.fit(
        Distribution.of(loans_df, LOANS.continuous), outliers.EXTREME_IQRS
    )
    return fences.cap(loans_df.withColumn("n_capped", fences.count_outside()))


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a standard scaler on the training loans, then apply it to both splits."""
    train_df = read_loans(spark, data_dir)
    test_df = read_loans(spark, data_dir, "holdout_loans")
    scaler = Scaling.fit(train_df, LOANS.features)
    scaler.save(spark, f"{resolve_output_dir(spark, output_dir)}/scaling")
    scaled_df = scaler.apply(sampling.union_splits(train_df, test_df))
    return scaled_df.select(sampling.SPLIT, _ID, *LOANS.columns)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the monthly amount, borrower age at maturity and debt burden of each settled loan."""
    derived_df = features.add_derived_features(read_loans(spark, data_dir))
    return derived_df.select(_ID, *features.DERIVED_FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each settled loan's features into an ordered array, keeping its ID and target."""
    return features.assemble(
        read_loans(spark, data_dir), LOANS.features, keep=[_ID, _TARGET]
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each settled loan so that both classes have the same total weight."""
    labels_df = _read_labels(spark, data_dir)
    weight = features.class_weight_column(
        _TARGET, features.class_sizes(labels_df, _TARGET)
    )
    return labels_df.withColumn("weight", weight)


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible, exact-size train/test split stratified by the target."""
    return sampling.exact_split(_read_labels(spark, data_dir), LOANS, test_share, seed)


def random_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible, exact-size train/test split without stratification."""
    return sampling.exact_split(
        _read_labels(spark, data_dir), LOANS, test_share, seed, stratify=False
    )


def approx_stable_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out about ``test_share`` of the loans, keeping assignments stable as the table grows."""
    return sampling.stable_split(_read_labels(spark, data_dir), LOANS, test_share, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = CV_FOLDS
) -> DataFrame:
    """Assign each settled loan to a cross-validation fold, stratified by the target."""
    return sampling.assign_folds(_read_labels(spark, data_dir), LOANS, n_folds)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and class balance of the settled (train) and holdout (test) loans."""
    train_df = read_loans(spark, data_dir)
    test_df = read_loans(spark, data_dir, "holdout_loans")
    return sampling.summarize_splits(sampling.union_splits(train_df, test_df), LOANS)


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a stratified split of settled loans without outliers, scaled by train statistics."""
    run_dir = resolve_output_dir(spark, output_dir)
    return run_preparation(spark, table_path(data_dir, "settled_loans"), run_dir)


def prepare_capped_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and cap the raw applications, add derived features, then scale and split them."""
    run_dir = resolve_output_dir(spark, output_dir)
    clean_df = run_capped_cleaning(
        spark, table_path(data_dir, "loan_applications"), run_dir
    )
    return run_derived_preparation(clean_df, run_dir)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loans(spark, data_dir).select(_ID, _TARGET)
