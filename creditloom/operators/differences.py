"""Row and cell diffs between two versions of a numeric table, joined on a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.expressions import nested_literal
from creditloom.functions.sql_text import quoted


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with its ``old_values``, ``new_values`` and ``change`` type.

    Values are compared exactly as numbers; 0 equals -0, and nulls compare equal.
    """
    values = F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    )
    old_values_df = old_df.select(key, values.alias("old_values"))
    change_type = (
        F.when(F.isnull("old_values"), "added")
        .when(F.isnull("new_values"), "removed")
        .when(F.col("old_values") == F.col("new_values"), "unchanged")
        .otherwise("changed")
    )
    joined_df = old_values_df.join(
        new_df.select(key, values.alias("new_values")), key, "full"
    )
    return joined_df.withColumn("change", change_type)


def get_changed_cells(
    diff_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the changed cells, including every cell of an added or removed row."""
    names = F.posexplode(nested_literal(list(columns), "array<string>")).alias(
        "_index", "column_name"
    )
    cells = (
        diff_df.filter("change != 'unchanged'")
        .select("*", names)
        .selectExpr(
            quoted(key),
            "column_name",
            "change",
            "old_values[_index] AS old_value",
            "new_values[_index] AS new_value",
        )
    )
    return cells.filter("change != 'changed' OR NOT old_value <=> new_value")
