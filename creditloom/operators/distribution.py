"""Per-column value counts, computed in one scan and reused for all single-column statistics.

Codes and other repeated values are aggregated before the shuffle, and the result is partitioned
by value. ``percentile`` and ``mode`` would instead hold a column's distinct values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.long_form import COLUMN_INDEX, cells, column_name
from creditloom.operators.order_statistics import OrderStatistics
from creditloom.operators.small import create_local_table
from creditloom.sources.scratch import materialize


class Quartiles(NamedTuple):
    """The exact, linearly interpolated quartiles of a column."""

    q1: float
    median: float
    q3: float


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return value counts as ``(*by, column_name, value, n_rows)``. NaN is counted as null."""
    value = F.expr("nanvl(value, NULL) AS value")
    counts = cells(df, columns, by).groupBy(*by, COLUMN_INDEX, value).count()
    name = column_name(columns).alias("column_name")
    return counts.select(*by, name, "value", F.col("count").alias("n_rows"))


class Distribution:
    """Materialized value counts of numeric columns, and the statistics derived from them."""

    def __init__(self, counts: DataFrame, columns: Sequence[str]) -> None:
        self.counts = counts
        self.columns = tuple(columns)

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Distribution:
        """Scan the DataFrame once and materialize its value counts."""
        return cls(materialize(value_counts(df, columns), "value-counts"), columns)

    def only(self, columns: Sequence[str]) -> Distribution:
        """Return the distribution of a subset of the columns, reusing any cached quartiles."""
        subset = Distribution(
            self.counts.filter(F.col("column_name").isin(*columns)), columns
        )
        if "quartiles" in vars(self):
            subset.quartiles = {
                c: self.quartiles[c] for c in columns if c in self.quartiles
            }
        return subset

    @cached_property
    def quartiles(self) -> dict[str, Quartiles]:
        """The quartiles of each column that has non-null values."""
        order_stats = OrderStatistics(
            self.counts, ["column_name"], F.col("value"), F.col("n_rows")
        )
        quantiles = order_stats.quantiles((0.25, 0.5, 0.75))
        return {name: Quartiles(*values) for (name,), values in quantiles.items()}

    def medians(self) -> dict[str, float]:
        """Return the median of each column that has non-null values."""
        return {name: quartiles.median for name, quartiles in self.quartiles.items()}

    def modes(self) -> dict[str, float]:
        """Return the mode of each column that has non-null values, taking the lowest on ties."""
        non_null_df = self.counts.filter(F.col("value").isNotNull())
        mode = F.min_by("value", F.struct(-F.col("n_rows"), "value"))
        return dict(non_null_df.groupBy("column_name").agg(mode).collect())

    def with_quartiles(self) -> DataFrame:
        """Join the value counts with their column's ``q1``, ``median`` and ``q3``.

        A zero-weight row is added for every column, so reports also list empty columns.
        """
        null_quartiles = (None, None, None)
        quartiles = create_local_table(
            self.counts.sparkSession,
            [
                (name, *self.quartiles.get(name, null_quartiles))
                for name in self.columns
            ],
            "column_name string, q1 double, median double, q3 double",
        )
        return self.counts.join(F.broadcast(quartiles), "column_name").unionByName(
            quartiles.withColumn("n_rows", F.lit(0)), allowMissingColumns=True
        )
