"""Helpers for small tables, whose size depends on column, class or model counts, not on input rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 100_000


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from driver-side rows, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect a small aggregate to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, but there are more")
    return rows


def materialize_small(df: DataFrame, description: str) -> DataFrame:
    """Materialize a small aggregate eagerly so it can be reused without rescanning the source."""
    return create_local_table(
        df.sparkSession, collect_small(df, description), df.schema
    )


def report_row_number(
    order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> Column:
    """Return 1-based row numbers for a small report. For large tables, use ``ordering.add_row_numbers``."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
