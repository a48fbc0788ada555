"""Running totals and row numbers for groups of any size.

A plain window sends a whole group to one task. Here the rows are range-partitioned by group and
sort key, which splits a large group into contiguous, evenly sized slices. Windows run within each
slice, and offsets computed from the slice totals account for the rest of the group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.expressions import nested_literal
from creditloom.sources.scratch import materialize

SLICE = "_slice"
SALT = "_salt"
_SLICES_PER_PARTITION = 4
_POSITION = "_position"
_OFFSET = "_carry"


def add_range_slices(
    df: DataFrame, by: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Add ``SLICE``, a range partition id that is non-decreasing in each group's sort order.

    The range boundaries are sampled, so they may differ between evaluations. Read the result
    once, or materialize it.
    """
    return df.repartitionByRange(*by, order_by).withColumn(
        SLICE, F.spark_partition_id()
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition for a window over ``SLICE``. Hashing would give some tasks several slices."""
    n_partitions = int(sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced_df.repartitionById(n_partitions, SLICE)


def add_quantile_slices(df: DataFrame, column: str) -> DataFrame:
    """Add ``SLICE``, non-decreasing in a finite numeric column, and ``SALT``, without a shuffle.

    The boundaries are approximate quantiles, computed eagerly and embedded in the plan as literals.
    Values between two boundaries get an even slice id. Values on a boundary, including every
    frequent value, get an odd slice id and one salt per quantile they span.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = _SLICES_PER_PARTITION * n_partitions
    quantile_levels = [index / n_slices for index in range(1, n_slices)]
    boundary_counts = Counter(
        df.approxQuantile(column, quantile_levels, 0.25 / n_slices)
    )
    boundaries = nested_literal(list(boundary_counts), "array<double>")
    value, n_below = F.col(column), F.col(SLICE)

    bucketed_df = df.withColumn(SLICE, F.lit(0))
    for step in (
        1 << bit for bit in reversed(range(len(boundary_counts).bit_length()))
    ):
        is_above = F.get(boundaries, n_below + (step - 1)) < value
        bucketed_df = bucketed_df.withColumn(
            SLICE, F.when(is_above, n_below + step).otherwise(n_below)
        )
    on_boundary = F.get(boundaries, n_below).eqNullSafe(value)
    n_salts = F.get(
        nested_literal(list(boundary_counts.values()), "array<int>"), n_below
    )
    salt = F.when(on_boundary, F.spark_partition_id() % n_salts).otherwise(0)
    return bucketed_df.withColumns(
        {SLICE: 2 * n_below + on_boundary.cast("int"), SALT: salt}
    )


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add running totals of integer columns within each group.

    For each column ``x``, adds ``x_running`` (its sum up to and including the row), ``x_total``
    (its sum over the group) and ``x_next`` (its value in the next row, null for the last row).
    The ``order_by`` expressions sort ascending and must uniquely identify a row within its group.
    """
    sort_key = F.struct(
        *[key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    )
    keyed_df = df.withColumn(_POSITION, sort_key)
    sliced_df = materialize(add_range_slices(keyed_df, by, _POSITION), "slices")

    # Only a slice's first and last group can span slices, so at most two rows per partition are broadcast.
    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, by, sum_columns))
    join_condition = F.struct(*by, SLICE) == F.col(f"{_OFFSET}.key")
    joined_df = repartition_by_slice(sliced_df.join(offsets_df, join_condition, "left"))

    slice_window = Window.partitionBy(*by, SLICE).orderBy(_POSITION)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.col(_OFFSET)
    new_columns = []
    for name in sum_columns:
        preceding_total = F.coalesce(offset[f"{name}_before"], F.lit(0))
        new_columns += [
            (preceding_total + F.sum(name).over(running_window)).alias(
                f"{name}_running"
            ),
            F.coalesce(offset[f"{name}_all"], F.sum(name).over(full_window)).alias(
                f"{name}_total"
            ),
            F.coalesce(F.lead(name).over(slice_window), offset[f"{name}_after"]).alias(
                f"{name}_next"
            ),
        ]
    return joined_df.select(*df.columns, *new_columns)


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Number the rows of each group from 1, sorted ascending by ``order_by``."""
    numbered_df = add_running_totals(
        df.withColumn("_row", F.lit(1)), by, order_by, ["_row"]
    )
    return numbered_df.select(*df.columns, F.col("_row_running").alias(output_column))


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Return the preceding sum, group total and next value for each slice of a multi-slice group."""
    totals_df = sliced_df.groupBy(*by, SLICE).agg(
        *[F.sum(name).alias(name) for name in sum_columns],
        F.min_by(F.struct(*sum_columns), _POSITION).alias("_first"),
    )
    group_window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fields = [
        F.struct(*by, SLICE).alias("key"),
        F.count("*").over(full_window).alias("n_slices"),
    ]
    for name in sum_columns:
        fields += [
            F.sum(name).over(preceding_window).alias(f"{name}_before"),
            F.sum(name).over(full_window).alias(f"{name}_all"),
            F.lead(F.col("_first")[name]).over(group_window).alias(f"{name}_after"),
        ]
    return (
        totals_df.select(*fields)
        .filter(F.col("n_slices") > 1)
        .select(F.struct("*").alias(_OFFSET))
    )
