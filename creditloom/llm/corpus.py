"""Shared Spark helpers for normalizing corpus input and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql_text import quoted
from creditloom.sources.scratch import materialize

_MAX_BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Column | str
) -> DataFrame:
    """Drop rows with a null id and keep the row with the highest ``order_by`` value per id.

    Only ids are shuffled to detect duplicates; full rows are shuffled only for duplicate ids.
    """
    valid_df = df.filter(F.col(id_column).isNotNull())
    id_counts_df = valid_df.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids_df = id_counts_df.filter("count > 1").select("id")
    if duplicate_ids_df.isEmpty():
        return valid_df
    duplicate_ids_df = materialize(duplicate_ids_df, "repeated-ids")
    duplicates_df = valid_df.join(
        duplicate_ids_df.toDF(id_column), id_column, "left_semi"
    ).select(
        F.col(id_column).alias("id"),
        F.struct(order_by).alias("rank"),
        F.struct("*").alias("row"),
    )
    deduped_df = (
        duplicates_df.groupBy("id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return exclude_ids(valid_df, duplicate_ids_df, id_column).union(deduped_df)


def exclude_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Anti-join against ``ids_df``, a materialized single-column DataFrame of ids to exclude.

    The ids are broadcast when there are few enough, to avoid shuffling the wide rows.
    """
    excluded_ids_df = (
        F.broadcast(ids_df) if ids_df.count() <= _MAX_BROADCAST_IDS else ids_df
    )
    filtered_df = df.join(excluded_ids_df.toDF(id_column), id_column, "left_anti")
    return filtered_df.select(*map(quoted, df.columns))


def prepare_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text`` (as UTF-8 bytes)."""
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    return deduplicate_by_id(texts_df, "doc_id", "text")


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide non-negative integers, rounding up."""
    return F.call_function("div", dividend.cast("long") + (divisor - 1), F.lit(divisor))


def materialize_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize a step's output to shared storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
