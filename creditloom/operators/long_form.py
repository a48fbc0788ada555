"""Unpivot numeric columns to long format, so that one compact aggregation covers them all.

Each cell is tagged with its column index rather than its name: grouping by an integer is several
times cheaper, and per-column constants can be looked up by index instead of with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.expressions import nested_literal

COLUMN_INDEX = "_column"


def cells(
    df: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into one ``(*passthrough, COLUMN_INDEX, value)`` row per cell."""
    values = F.array(*columns).cast("array<double>")
    return df.select(*passthrough, F.posexplode(values).alias(COLUMN_INDEX, "value"))


def column_name(columns: Iterable[str]) -> Column:
    """Return the name of a cell's source column."""
    return nested_literal(list(columns), "array<string>")[F.col(COLUMN_INDEX)]


def lookup_by_column(values: Iterable[float | None]) -> Column:
    """Look up the constant for a cell's source column, given one value per column in order."""
    return nested_literal(list(values), "array<double>")[F.col(COLUMN_INDEX)]
