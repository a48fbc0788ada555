"""Derived loan features, label encoding and class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.expressions import lookup
from creditloom.operators.small import collect_small, create_local_table

DERIVED_FEATURES = ("amount_per_month", "age_at_end", "debt_burden")
MAX_CLASSES = 100


def add_derived_features(loans: DataFrame) -> DataFrame:
    """Add monthly amount, age at maturity and debt burden, computed from unscaled values.

    A feature is null if any of its inputs is null, or on division by zero.
    """
    duration = F.col("duration")
    return loans.withColumns(
        {
            "amount_per_month": F.try_divide("amount", duration),
            "age_at_end": F.col("age") + duration / 12,
            "debt_burden": F.col("installment_rate") * duration,
        }
    )


def assemble(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Assemble predictors, in order, into a ``features`` array. Pass the label in ``keep``."""
    return df.select(*keep, F.array(*features).cast("array<double>").alias("features"))


def class_sizes(df: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count of each class, ignoring null labels."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).count()
    return dict(collect_small(counts, "classes", MAX_CLASSES))


def fit_label_codes(df: DataFrame, label: str) -> DataFrame:
    """Build a ``(label, code)`` table that indexes distinct labels from 0 in ascending order."""
    schema = StructType().add("label", df.schema[label].dataType).add("code", "integer")
    rows = [(value, code) for code, value in enumerate(sorted(class_sizes(df, label)))]
    return create_local_table(df.sparkSession, rows, schema)


def label_code(label: str, codes: DataFrame) -> Column:
    """Encode the label using a fitted or stored mapping. Unknown labels become null."""
    mapping = dict(collect_small(codes.select("label", "code"), "classes", MAX_CLASSES))
    return lookup(F.col(label), mapping).cast("int")


def compute_class_weights(class_counts: Mapping[Any, int]) -> dict[Any, float]:
    """Compute balanced class weights: equal total weight per class and a mean row weight of 1."""
    n_rows = sum(class_counts.values())
    return {
        label: n_rows / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def class_weight_column(label: str, class_counts: Mapping[Any, int]) -> Column:
    """Return the balanced class weight for each row."""
    return lookup(F.col(label), compute_class_weights(class_counts)).cast("double")
