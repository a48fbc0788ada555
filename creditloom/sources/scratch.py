"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several downstream steps are materialized as Parquet. This truncates lineage,
tolerates executor loss and gives the optimizer accurate size statistics. Each application creates
its own uniquely named directory and never deletes anything outside it.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from creditloom.session import short_methods
from creditloom.sources.storage import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark reads batches of thousands of rows, but a batch never crosses a row group boundary.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_app_scratch_dirs: dict[tuple[str, str | None], str] = {}
_app_scratch_dirs_lock = threading.Lock()
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. It may be unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a scratch checkpoint directory if Spark has none, so MLlib can truncate lineage."""
    scratch_dir = _get_app_scratch_dir(spark)
    with _app_scratch_dirs_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application ends."""
    return (
        f"{_scope_dir.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or scratch_path(spark, "output")


def materialize(
    df: DataFrame,
    prefix: str,
    large_rows: bool = False,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    Set ``large_rows`` if rows can be megabytes each, so that readers load only a few at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    writer = df.write.options(**_SMALL_ROW_GROUPS if large_rows else {})
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    with short_methods(spark):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Intended for jobs that write their results elsewhere: DataFrames built inside the block
    cannot be used after it.
    """
    scope_dir = scratch_path(spark, "scope")
    token = _scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system, hadoop_path = resolve_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def store_result(
    spark: SparkSession, prefix: str, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, prefix)
    with scratch_scope(spark), short_methods(spark):
        result_df = compute_fn()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, spark.conf.get(CHECKPOINT_SETTING, None))
    with _app_scratch_dirs_lock:
        if key not in _app_scratch_dirs:
            scratch_dir = f"{get_checkpoint_dir(spark)}/creditloom-{uuid.uuid4().hex}"
            file_system, hadoop_path = resolve_path(spark, scratch_dir)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _app_scratch_dirs[key] = scratch_dir
        return _app_scratch_dirs[key]
