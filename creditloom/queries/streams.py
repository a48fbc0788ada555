"""Streaming jobs that process all available files and then stop.

When rerun with the same ``output_dir``, a job reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.scratch import resolve_output_dir
from creditloom.sources.tables import read_table
from creditloom.streaming.applications import (
    DailyQuality,
    DistinctApplications,
    validate,
)
from creditloom.streaming.arrivals import read_appended, stream_table, wait_for
from creditloom.streaming.decisions import CurrentDecisions, DailyRunMetrics


def stream_validate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine each incoming application, and return the results from both tables."""
    output_path = resolve_output_dir(spark, output_dir)
    wait_for(validate(stream_table(spark, data_dir, "loan_applications"), output_path))

    def read_sink(name: str) -> DataFrame:
        return read_appended(spark, f"{output_path}/{name}")

    accepted = read_sink("accepted").select(
        "row_id", F.lit("accepted").alias("verdict"), "n_missing"
    )
    rejected = read_sink("quarantine").select(
        "row_id", "verdict", "bad_column", "n_missing"
    )
    return rejected.unionByName(accepted, allowMissingColumns=True)


def stream_distinct_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally deduplicate resubmitted applications and return the updated table."""
    table = DistinctApplications(spark, resolve_output_dir(spark, output_dir))
    return table.catch_up(stream_table(spark, data_dir, "loan_applications"))


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily data quality metrics: volume, class balance, invalid rows and missing values.

    Late-arriving rows update the metrics for their event date.
    """
    table = DailyQuality(spark, resolve_output_dir(spark, output_dir))
    return table.catch_up(stream_table(spark, data_dir, "loan_applications"))


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest decision per request and model, handling revisions and duplicates."""
    scorecards = read_table(spark, data_dir, "saved_models")
    table = CurrentDecisions(spark, resolve_output_dir(spark, output_dir), scorecards)
    return table.catch_up(stream_table(spark, data_dir, "loan_requests"))


def stream_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's daily confusion counts and metrics from scored loans."""
    table = DailyRunMetrics(spark, resolve_output_dir(spark, output_dir))
    return table.catch_up(stream_table(spark, data_dir, "test_scores"))
