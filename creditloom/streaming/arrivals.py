"""File stream sources and sinks, and helpers to start and await streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.sources.scratch import materialize, scratch_scope
from creditloom.sources.storage import (
    list_complete_dirs,
    escape_glob,
    is_complete,
    require_path,
)
from creditloom.sources.tables import SCHEMAS, table_path


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream, using its declared schema."""
    require_path(spark, table_path(data_dir, table_name), f"table {table_name}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream source requires a directory or a glob. This glob also matches a single file.
    return reader.parquet(table_path(escape_glob(str(data_dir)), f"{{{table_name}}}"))


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def append_to_tables(
    stream_df: DataFrame,
    split_fn: Callable[[DataFrame], Mapping[str, DataFrame]],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Materialize each micro-batch once and append each output of ``split_fn`` to its named table.

    Writes are idempotent: each table has one directory per batch and committed directories are
    skipped, so a batch replayed after a restart writes only the missing outputs.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Caching would take several times as much space, and each table would scan the whole cache.
        with scratch_scope(batch_df.sparkSession):
            for table_name, table_df in split_fn(
                materialize(batch_df, "batch")
            ).items():
                batch_dir = f"{output_dir}/{table_name}/batch={batch_id}"
                if not is_complete(batch_df.sparkSession, batch_dir):
                    table_df.write.parquet(batch_dir, mode="overwrite")

    return start(
        stream_df.writeStream.foreachBatch(write_batch),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the committed batches of a table written by ``append_to_tables``."""
    require_path(spark, table_dir, "appended table")
    return spark.read.parquet(
        *[f"{table_dir}/{name}" for name in list_complete_dirs(spark, table_dir)]
    )


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
