"""Streaming jobs for raw applications: validation, deduplication and daily data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.dates import utc_date
from creditloom.functions.expressions import evaluate_once
from creditloom.functions.text import numeric_label
from creditloom.operators import cleaning
from creditloom.spec import APPLICATIONS, TableSpec
from creditloom.streaming.arrivals import append_to_tables
from creditloom.streaming.merged_table import MergedTable


def validate(
    stream_df: DataFrame,
    output_dir: str,
    spec: TableSpec = APPLICATIONS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append parsed valid applications to ``accepted`` and raw invalid ones to ``quarantine``.

    Rejected rows carry a reason, ``bad_target`` or ``bad_code``, and their first invalid column.
    Missing features are allowed; both outputs count them in ``n_missing``. Files are parsed once.
    """
    parsed_df = cleaning.parse_table(stream_df.withColumn("_raw", F.struct("*")), spec)
    label = numeric_label(F.col(spec.target))
    bad_column = F.col("bad_column")
    first_invalid_column = F.when(label.isNull(), spec.target).otherwise(
        cleaning.first_invalid_feature(spec)
    )
    validated_df = parsed_df.withColumn(
        "bad_column", evaluate_once(first_invalid_column)
    ).withColumns(
        {
            spec.target: label,
            "n_missing": cleaning.count_missing(spec.features),
            "_raw": F.when(bad_column.isNotNull(), F.col("_raw")),
        }
    )
    rejection_reason = (
        F.when(bad_column == spec.target, "bad_target")
        .otherwise("bad_code")
        .alias("verdict")
    )

    def split_by_validity(batch_df: DataFrame) -> dict[str, DataFrame]:
        rejected_df = batch_df.filter(bad_column.isNotNull())
        return {
            "accepted": batch_df.filter(bad_column.isNull()).drop("_raw", "bad_column"),
            "quarantine": rejected_df.select(
                "_raw.*", rejection_reason, "bad_column", "n_missing"
            ),
        }

    return append_to_tables(
        validated_df, split_by_validity, output_dir, trigger_interval
    )


class DistinctApplications(MergedTable):
    """Deduplicated applications with a valid target, each with its lowest id and ``n_copies``."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec = APPLICATIONS
    ) -> None:
        super().__init__(spark, folder, spec.columns)
        self._spec = spec

    def updates(self, stream_df: DataFrame) -> DataFrame:
        spec = self._spec
        valid_df = cleaning.filter_valid_numeric_targets(
            cleaning.parse_table(stream_df, spec), spec.target
        )
        return valid_df.select(
            spec.id_column, *spec.columns, F.lit(1).alias("n_copies")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        id_column = self._spec.id_column
        key_columns = self._spec.columns
        merged_df = df.groupBy(*key_columns).agg(
            F.min(id_column).alias(id_column), F.sum("n_copies").alias("n_copies")
        )
        return merged_df.select(id_column, *key_columns, "n_copies")


class DailyQuality(MergedTable):
    """Row count, class balance, invalid rows and missing values per UTC date of ``applied_at``."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec = APPLICATIONS
    ) -> None:
        super().__init__(spark, folder, ["applied_on"])
        self._spec = spec

    def updates(self, stream_df: DataFrame) -> DataFrame:
        label = numeric_label(F.col(self._spec.target))
        count_exprs = {
            "n_rows": F.lit(1),
            "n_good": label.eqNullSafe(1),
            "n_bad": label.eqNullSafe(0),
            "n_bad_target": label.isNull(),
            "n_bad_code": cleaning.first_invalid_feature(self._spec).isNotNull(),
            "n_missing_cells": cleaning.count_missing(self._spec.features),
        }
        return cleaning.parse_table(stream_df, self._spec).select(
            utc_date(F.col("applied_at")).alias("applied_on"),
            *[expr.cast("long").alias(name) for name, expr in count_exprs.items()],
        )

    def merge(self, df: DataFrame) -> DataFrame:
        date_column, *count_columns = df.columns
        return df.groupBy(date_column).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
