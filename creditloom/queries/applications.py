"""Cleaning queries and data quality reports for the raw applications."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.text import numeric_label, parse_number, strip, text_label
from creditloom.operators import cleaning, features, imputation, profiling
from creditloom.operators.distribution import Distribution
from creditloom.operators.recipes import StandardCleaning
from creditloom.plans.cleaning import run_capped_cleaning, run_cleaning
from creditloom.plans.reports import run_exploration, run_feature_analysis
from creditloom.sources.files import store_table
from creditloom.sources.scratch import materialize, resolve_output_dir, store_result
from creditloom.sources.tables import RAW_TEXT_COLUMNS, read_table, table_path
from creditloom.spec import APPLICATIONS

_TABLE = "loan_applications"
_ID = APPLICATIONS.id_column
_TARGET = APPLICATIONS.target


def preview_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw applications by ID, unmodified, regardless of storage order."""
    raw_df = read_table(spark, data_dir, _TABLE)
    return profiling.get_first_rows(raw_df.select(_ID, *RAW_TEXT_COLUMNS), _ID)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the column names of the raw applications and drop the unused column."""
    return cleaning.normalize_column_names(
        read_table(spark, data_dir, _TABLE), APPLICATIONS
    )


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns of the raw applications with surrounding whitespace trimmed."""
    raw_df = read_table(spark, data_dir, _TABLE)
    return cleaning.strip_text(
        cleaning.select_columns_by_role(raw_df, APPLICATIONS, "text")
    )


def parse_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loan columns of every application as numbers; non-numeric text becomes null."""
    parsed_df = cleaning.parse_table(read_table(spark, data_dir, _TABLE), APPLICATIONS)
    return parsed_df.select(_ID, *APPLICATIONS.columns)


def validate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed applications whose target is 0 or 1, before imputation."""
    return cleaning.filter_valid_numeric_targets(
        parse_applications(spark, data_dir), _TARGET
    )


def target_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distinct target string and show its label under the numeric and text rules."""
    target_text = F.col("target_text")
    counts_df = rename_columns(spark, data_dir).groupBy(_TARGET).count()
    return (
        counts_df.groupBy(strip(F.col(_TARGET)).alias("target_text"))
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("numeric_label", numeric_label(parse_number(target_text)))
        .withColumn("text_label", text_label(target_text).cast("int"))
    )


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the valid target strings in sorted order and save the mapping."""
    valid_df = cleaning.filter_valid_text_targets(
        rename_columns(spark, data_dir), _TARGET
    )
    label_codes_df = features.fit_label_codes(valid_df, _TARGET)
    store_table(label_codes_df, f"{resolve_output_dir(spark, output_dir)}/label_codes")
    encoded_label = features.label_code(_TARGET, label_codes_df)
    return valid_df.select(
        _ID, F.col(_TARGET).alias("label_text"), encoded_label.alias("label_code")
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and percentage of each feature that has nulls after parsing."""
    return profiling.count_nulls(
        parse_applications(spark, data_dir), APPLICATIONS.features
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill value, imputation strategy and number of imputed values per feature."""
    return imputation.summarize_imputation(
        validate_target(spark, data_dir), APPLICATIONS
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each invalid category code and the number of rows cleaning drops because of it."""
    columns = [*APPLICATIONS.coded, _TARGET]
    parsed_df = cleaning.parse_numbers(
        rename_columns(spark, data_dir).select(*columns), columns
    )
    codes_df = materialize(
        cleaning.filter_valid_numeric_targets(parsed_df, _TARGET), "codes"
    )
    modes = imputation.compute_mode_fill_values(
        Distribution.of(codes_df, APPLICATIONS.coded)
    )
    return cleaning.count_code_violations(
        imputation.fill_missing(codes_df, modes), APPLICATIONS
    )


def approx_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many applications are duplicates, to within one percent."""
    return profiling.estimate_duplicates(
        parse_applications(spark, data_dir), APPLICATIONS.columns
    )


def clean_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, impute, validate and deduplicate the applications for all downstream steps."""
    return run_cleaning(
        spark, table_path(data_dir, _TABLE), resolve_output_dir(spark, output_dir)
    )


def clean_and_cap_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the applications with the recipe that imputes first and caps extreme values."""
    run_dir = resolve_output_dir(spark, output_dir)
    return run_capped_cleaning(spark, table_path(data_dir, _TABLE), run_dir)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting the raw applications dropped by each step and those retained."""
    return _build_cleaning_report(spark, data_dir, StandardCleaning.losses)


def cleaning_losses_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all branches together, then count dropped rows and imputed values per branch."""
    summary_df = _build_cleaning_report(
        spark, data_dir, StandardCleaning.losses, ["branch_id"]
    )
    return summary_df.drop("removed_pct")


def good_and_bad_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and continuous feature means of each class after cleaning."""

    def summarize(recipe: StandardCleaning) -> DataFrame:
        return profiling.summarize_classes(
            recipe.rows(), _TARGET, APPLICATIONS.continuous
        )

    return _build_cleaning_report(spark, data_dir, summarize)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exploratory reports on the clean applications and return the column statistics."""
    run_dir = resolve_output_dir(spark, output_dir)

    def explore(recipe: StandardCleaning) -> DataFrame:
        return run_exploration(
            materialize(recipe.rows(), "clean"), run_dir, APPLICATIONS
        )

    return _build_cleaning_report(spark, data_dir, explore)


def feature_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feature's outliers, target correlation and collinearity after cleaning."""
    run_dir = resolve_output_dir(spark, output_dir)
    clean_df = clean_applications(spark, data_dir, f"{run_dir}/cleaning")
    scaling_report_columns = ["duration", "amount", "installment_rate", "age"]
    return run_feature_analysis(clean_df, run_dir, APPLICATIONS, scaling_report_columns)


def _build_cleaning_report(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[StandardCleaning], DataFrame],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build and store a cleaning report, discarding the full-size intermediate tables."""
    raw_df = read_table(spark, data_dir, _TABLE)
    return store_result(
        spark,
        "report",
        lambda: report_fn(
            StandardCleaning.fit(raw_df, APPLICATIONS, passthrough_columns)
        ),
    )
