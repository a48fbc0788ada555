"""Queries for CSV ingestion, CSV export and dataset versioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.recipes import CappedCleaning, StandardCleaning
from creditloom.plans.cleaning import load_deliveries, run_file_cleaning
from creditloom.plans.differences import run_version_diff
from creditloom.session import run_concurrently
from creditloom.sources import files
from creditloom.sources.deliveries import DeliveredFiles, unpack_deliveries
from creditloom.sources.scratch import resolve_output_dir, scratch_path, scratch_scope
from creditloom.sources.tables import RAW_TEXT_COLUMNS, read_table
from creditloom.sources.versions import Version, VersionStore
from creditloom.spec import APPLICATIONS, LOANS


def check_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's shape, missing loan columns and first malformed line."""
    lines_df = read_table(spark, data_dir, "application_lines")
    return DeliveredFiles(lines_df).report(APPLICATIONS.raw_columns)


def read_application_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the well-formed input files into one table of raw text, matching columns by name."""
    raw_df = load_deliveries(
        spark,
        _prepare_landing_dir(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )
    return raw_df.withColumn("file_id", F.col("file_id").cast("bigint"))


def clean_application_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the input CSV files into one CSV dataset and return the written rows."""
    return run_file_cleaning(
        spark,
        _prepare_landing_dir(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def export_applications_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw applications as CSV for other tools and read the exported rows back."""
    raw_df = read_table(spark, data_dir, "loan_applications")
    export_df = raw_df.select(APPLICATIONS.id_column, *RAW_TEXT_COLUMNS)
    path = f"{resolve_output_dir(spark, output_dir)}/applications"
    files.write_csv(export_df, path)
    return files.read_csv(spark, path, export_df.schema)


def version_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register three versions of the loan dataset, then restore and summarize each one.

    ``v1`` contains the settled loans and ``v2`` adds the holdout loans. ``v3`` contains the settled
    loans with different partitioning and sort order, so it shares the stored data of ``v1``.
    """
    settled_df = read_table(spark, data_dir, "settled_loans")
    datasets = {
        "v1": settled_df,
        "v2": settled_df.unionByName(read_table(spark, data_dir, "holdout_loans")),
        "v3": settled_df.repartition(LOANS.id_column).sortWithinPartitions(
            F.desc(LOANS.id_column)
        ),
    }
    store = VersionStore(spark, resolve_output_dir(spark, output_dir))
    versions = [store.register(name, df) for name, df in datasets.items()]
    return reduce(
        DataFrame.union, [_describe_restored(store, version) for version in versions]
    )


def diff_dataset_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a cell-level diff between the outputs of the standard and capped cleaning recipes."""
    raw_df = read_table(spark, data_dir, "loan_applications")
    run_dir = resolve_output_dir(spark, output_dir)
    recipes = {"standard": StandardCleaning, "capped": CappedCleaning}
    with scratch_scope(spark):
        fitted_recipes = run_concurrently(
            spark, lambda name: recipes[name].fit(raw_df, APPLICATIONS), recipes
        )
        for name, recipe in zip(recipes, fitted_recipes, strict=True):
            VersionStore(spark, f"{run_dir}/versions").register(name, recipe.rows())
    return run_version_diff(spark, f"{run_dir}/versions", "standard", "capped", run_dir)


def _prepare_landing_dir(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived input files into a scratch landing directory and return its path."""
    landing_dir = scratch_path(spark, "inbox")
    unpack_deliveries(read_table(spark, data_dir, "application_lines"), landing_dir)
    return landing_dir


def _describe_restored(store: VersionStore, version: Version) -> DataFrame:
    restored_df = store.restore(version.version_name)
    return restored_df.agg(
        F.lit(version.version_name).alias("version_name"),
        F.count("*").alias("n_rows"),
        F.lit(len(restored_df.columns)).alias("n_columns"),
        F.count_if(F.col(LOANS.target) == 1).alias("n_good"),
        F.lit(version.fingerprint).alias("fingerprint"),
        F.lit(version.same_as).cast("string").alias("same_as"),
    )
