"""Two cleaning pipelines that turn raw text into a typed, imputed and deduplicated table.

Both parse the text once into a scratch table, because computing fill values and cleaning rows each
need a scan. Fill values are fitted before invalid codes and duplicates are removed. Spec features
absent from the table are not imputed, validated, used for deduplication or returned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import percent
from creditloom.functions.text import numeric_label, text_label
from creditloom.operators import cleaning, imputation
from creditloom.operators.distribution import Distribution
from creditloom.operators.outliers import EXTREME_IQRS, Fences, count_outliers
from creditloom.sources.scratch import materialize
from creditloom.spec import TableSpec

_REJECTION_REASONS = ("bad_target", "incomplete", "bad_code")


@dataclass(frozen=True)
class StandardCleaning:
    """Validate the target as a number, impute missing values, validate codes, then deduplicate."""

    typed: DataFrame
    fills: Mapping[str, float]
    spec: TableSpec
    carry: tuple[str, ...]

    @classmethod
    def fit(
        cls, raw_df: DataFrame, spec: TableSpec, passthrough: Sequence[str] = ()
    ) -> StandardCleaning:
        """Parse a raw table and compute fill values from the rows with a valid target.

        The ``passthrough`` columns, such as the source branch, are kept in the output and used
        as grouping keys by ``losses``.
        """
        spec = spec.within(raw_df.columns)
        parsed_df = cleaning.parse_table(raw_df, spec)
        labelled_df = parsed_df.withColumn(
            spec.target, numeric_label(F.col(spec.target))
        )
        typed_df = _materialize_typed(labelled_df, spec, passthrough)
        distribution = Distribution.of(
            typed_df.dropna(subset=spec.target), spec.features
        )
        return cls(
            typed_df,
            imputation.compute_fill_values(distribution, spec),
            spec,
            tuple(passthrough),
        )

    def rows(self) -> DataFrame:
        """Return the cleaned rows: id, passthrough columns, imputed features and target."""
        return _validate_and_deduplicate(self.typed, self.fills, self.spec, self.carry)

    def losses(self, cleaned_df: DataFrame | None = None) -> DataFrame:
        """Count the rows dropped at each step and the cells imputed, grouped by passthrough columns.

        Pass the stored result of ``rows`` as ``cleaned_df`` to avoid deduplicating again.
        """
        cleaned_df = self.rows() if cleaned_df is None else cleaned_df
        n_rows = F.count("*").alias("n_rows")
        status_counts_df = (
            self._fates()
            .groupBy(*self.carry, "fate")
            .agg(n_rows, F.sum("gaps").alias("gaps"))
        )
        final_counts_df = cleaned_df.groupBy(*self.carry).agg(
            F.lit("kept").alias("fate"), n_rows
        )

        def sum_for(column: str, *statuses: str) -> Column:
            return F.sum(
                F.when(F.col("fate").isin(*statuses), F.col(column)).otherwise(0)
            )

        original_rows = sum_for("n_rows", *_REJECTION_REASONS, "valid")
        final_rows = sum_for("n_rows", "kept")
        return (
            status_counts_df.unionByName(final_counts_df, allowMissingColumns=True)
            .groupBy(*self.carry)
            .agg(
                original_rows.alias("original_rows"),
                *[
                    sum_for("n_rows", reason).alias(reason)
                    for reason in _REJECTION_REASONS
                ],
                (sum_for("n_rows", "valid") - final_rows).alias("duplicates"),
                final_rows.alias("final_rows"),
                sum_for("gaps", "incomplete", "bad_code", "valid").alias(
                    "cells_filled"
                ),
                percent(original_rows - final_rows, original_rows).alias("removed_pct"),
                percent(final_rows, original_rows).alias("retention_pct"),
            )
        )

    def _fates(self) -> DataFrame:
        """Return each raw row's first failed check (or ``valid``) and its number of cells to impute."""
        required_columns = [
            name for name in self.spec.features if name not in self.fills
        ]
        status = (
            F.when(F.isnull(self.spec.target), "bad_target")
            .when(cleaning.count_missing(required_columns) > 0, "incomplete")
            .when(cleaning.first_invalid_feature(self.spec).isNotNull(), "bad_code")
            .otherwise("valid")
        )
        counted_df = self.typed.withColumn(
            "_gaps", cleaning.count_missing(list(self.fills))
        )
        imputed_df = imputation.fill_missing(counted_df, self.fills)
        return imputed_df.select(
            *self.carry, status.alias("fate"), F.col("_gaps").alias("gaps")
        )


@dataclass(frozen=True)
class CappedCleaning:
    """Impute, validate codes, validate the target as text, deduplicate, then cap outliers."""

    uncapped: DataFrame
    distribution: Distribution
    multiplier: float

    @classmethod
    def fit(
        cls, raw_df: DataFrame, spec: TableSpec, multiplier: float = EXTREME_IQRS
    ) -> CappedCleaning:
        """Run every cleaning step before capping. Fill values are computed from all rows."""
        spec = spec.within(raw_df.columns)
        parsed_df = cleaning.parse_numbers(
            cleaning.normalize_column_names(raw_df, spec), spec.features
        )
        label = text_label(F.col(spec.target).cast("string")).cast("int")
        typed_df = _materialize_typed(parsed_df.withColumn(spec.target, label), spec)
        fill_values = imputation.compute_fill_values(
            Distribution.of(typed_df, spec.features), spec
        )
        uncapped_df = materialize(
            _validate_and_deduplicate(typed_df, fill_values, spec), "uncapped"
        )
        return cls(
            uncapped_df, Distribution.of(uncapped_df, spec.continuous), multiplier
        )

    def rows(self) -> DataFrame:
        """Return the cleaned rows with outliers capped. Duplicates created by capping are kept."""
        return Fences.fit(self.distribution, self.multiplier).cap(self.uncapped)

    def capped_values(self) -> DataFrame:
        """Return each continuous feature's IQR fences and the number of values capped at each."""
        report_df = count_outliers(self.distribution, [self.multiplier])
        return report_df.select(
            "feature", "lower_fence", "upper_fence", "n_low", "n_high"
        )


def _materialize_typed(
    parsed_df: DataFrame, spec: TableSpec, passthrough: Sequence[str] = ()
) -> DataFrame:
    with_ids_df = cleaning.ensure_ids(parsed_df, spec)
    return materialize(
        with_ids_df.select(spec.id_column, *passthrough, *spec.columns), "typed"
    )


def _validate_and_deduplicate(
    typed_df: DataFrame,
    fill_values: Mapping[str, float],
    spec: TableSpec,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    required_columns = [name for name in spec.columns if name not in fill_values]
    imputed_df = imputation.fill_missing(
        cleaning.drop_incomplete(typed_df, required_columns), fill_values
    )
    valid_df = cleaning.filter_allowed_codes(imputed_df, spec)
    return cleaning.drop_duplicates(valid_df, spec, passthrough).drop("n_copies")
