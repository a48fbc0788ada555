"""A keyed merge-on-read Parquet table with exactly-once streaming updates and no watermark.

Any key can recur, so streaming state could never be evicted. Instead, each micro-batch is reduced
to one row per key and written under its batch id, and readers merge those changes into the latest
snapshot. As changes accumulate they are compacted, smallest first. A new snapshot is written only
once the changes are as large as the previous snapshot, so the amortized cost of a batch is a small
multiple of its own size rather than the size of the table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.sources.storage import list_complete_dirs, resolve_path, size_in_bytes
from creditloom.streaming.arrivals import start, wait_for

MAX_PENDING_CHANGES = 16
# For changes up to this size on disk, readers broadcast the changed keys and merge only those.
MAX_BROADCAST_BYTES = 4 << 20


class _Part(NamedTuple):
    """A snapshot or change set holding the merged rows of batches ``first`` to ``last``."""

    first: int
    last: int
    path: str


class MergedTable(ABC):
    """A merge-on-read table, stored in one directory with its streaming query's checkpoint.

    A superseded part is retained for ``retained_batches`` more batches, for in-flight readers,
    and then deleted by the run that wrote it. Parts written by earlier runs are never deleted.
    """

    retained_batches = 100

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        self._spark = spark
        self._folder = folder
        self.keys = tuple(keys)
        # Maps each part path written by this run to the batch id that superseded it, or None.
        self._written: dict[str, int | None] = {}

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Transform incoming rows into updates to merge into the table."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce updates, or previously merged rows, to one row per key.

        The operation must be associative and commutative, like sum or max.
        """

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start merging a stream into the table, resuming from the checkpoint if there is one."""
        writer = self.updates(stream_df).writeStream.foreachBatch(self.add_batch)
        return start(writer, f"{self._folder}/checkpoint", trigger_interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Merge all currently available input and return the table."""
        wait_for(self.follow(stream_df))
        return self.read()

    def add_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, skipping it if it is already committed."""
        parts = self._current_parts()
        if parts and batch_id <= parts[-1].last:
            return
        parts_to_compact = self._to_absorb(parts)
        merged_df = self.merge(updates_df)
        if parts_to_compact:
            existing_df = updates_df.sparkSession.read.parquet(
                *[part.path for part in parts_to_compact]
            )
            merged_df = self.merge(existing_df.unionByName(merged_df))
        if parts_to_compact == parts:
            part_name = f"snapshots/{batch_id}"
        else:
            part_name = (
                f"changes/{parts_to_compact[0].first}-{batch_id}"
                if parts_to_compact
                else f"changes/{batch_id}"
            )
        merged_df.write.parquet(f"{self._folder}/{part_name}", mode="overwrite")
        self._written[f"{self._folder}/{part_name}"] = None
        self._expire(parts_to_compact, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        paths = [part.path for part in self._current_parts()]
        if not paths:
            raise FileNotFoundError(f"no batch has been stored in {self._folder} yet")
        if (
            sum(size_in_bytes(self._spark, path) for path in paths[1:])
            > MAX_BROADCAST_BYTES
        ):
            return self.merge(self._spark.read.parquet(*paths))
        snapshot_df = self._spark.read.parquet(paths[0])
        if len(paths) == 1:
            return snapshot_df
        changes_df = self._spark.read.parquet(*paths[1:])
        changed_keys_df = F.broadcast(
            changes_df.select(F.struct(*self.keys).alias("_changed"))
        )
        matched_df, unmatched_df = (
            snapshot_df.join(
                changed_keys_df, F.struct(*self.keys) == F.col("_changed"), join_type
            )
            for join_type in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(self.merge(matched_df.unionByName(changes_df)))

    def _current_parts(self) -> list[_Part]:
        """Return the latest snapshot, then the later non-superseded changes in batch order."""

        def list_parts(subdir: str) -> list[_Part]:
            parts_dir = f"{self._folder}/{subdir}"
            batch_ranges = {
                name: name.split("-")
                for name in list_complete_dirs(self._spark, parts_dir)
            }
            return [
                _Part(int(ids[0]), int(ids[-1]), f"{parts_dir}/{name}")
                for name, ids in batch_ranges.items()
            ]

        # List changes first: seeing a change but missing the snapshot before it would leave a gap.
        changes = list_parts("changes")
        snapshots = list_parts("snapshots")
        if not snapshots:
            return []
        pending: list[_Part] = []
        for part in sorted(changes, key=lambda change: -change.last):
            if part.last > max(snapshots).last and (
                not pending or part.last < pending[0].first
            ):
                pending.insert(0, part)
        return [max(snapshots), *pending]

    def _to_absorb(self, parts: list[_Part]) -> list[_Part]:
        """Select the newest parts to compact with the next batch, or all for a new snapshot."""
        sizes = [size_in_bytes(self._spark, part.path) for part in parts]
        if not parts or sum(sizes[1:]) >= sizes[0]:
            return parts
        if len(parts) <= MAX_PENDING_CHANGES:
            return []
        candidate_starts = (
            i for i in range(1, len(parts)) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return parts[next(candidate_starts, len(parts) - 1) :]

    def _expire(self, superseded: list[_Part], batch_id: int) -> None:
        self._written |= {
            part.path: batch_id for part in superseded if part.path in self._written
        }
        for path, superseded_by in list(self._written.items()):
            if (
                superseded_by is not None
                and batch_id - superseded_by >= self.retained_batches
            ):
                file_system, hadoop_path = resolve_path(self._spark, path)
                file_system.delete(hadoop_path, True)
                del self._written[path]
