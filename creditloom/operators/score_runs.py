"""Good-bad pair counts for a few large groups of scores, computed from sorted runs.

A score and its label are encoded as one 64-bit key that preserves score order. Tasks sort their
keys into runs, and Spark shuffles run segments by slice, at 8 bytes per score instead of a full row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.batches import group_batches
from creditloom.operators.ordering import SALT, SLICE
from creditloom.sources.scratch import materialize

# Each row packs many scores of one group as the raw bytes of equal-length double and boolean arrays.
PACKED_SCORES_SCHEMA = "probabilities binary, are_good binary"
# Approximate number of scores a task sorts at a time, both when building runs and within a slice.
_SCORES_AT_ONCE = 1_000_000
# Sampling interval: slice boundaries are estimated from every nth score of each run.
_SCORES_PER_MARK = 500

# Pickle by value so that executors need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_slice_totals(
    scores_df: DataFrame, by: Sequence[str], packed: bool = False
) -> DataFrame:
    """Compute ``n_good``, ``n_bad`` and ``_points`` of valid scores per group, ``SLICE`` and ``SALT``.

    A concordant pair adds 2 points and a tie 1. As in ``ordering.add_quantile_slices``, scores on a
    boundary, including every frequent score, get an odd slice id and are salted. The input is read
    once. Invalid scores are filtered here only for ``packed`` input (see ``PACKED_SCORES_SCHEMA``).
    """
    group_columns = [f"_group_{index}" for index in range(len(by))]
    columns = (
        ("probabilities", "are_good")
        if packed
        else ("double(probability)", "true_label = 1")
    )
    keyed_df = scores_df.select(*by, *map(F.expr, columns)).toDF(
        *group_columns, "score", "is_good"
    )

    def build_schema(extra_ddl: str) -> StructType:
        return StructType([*keyed_df.schema[: len(by)], *StructType.fromDDL(extra_ddl)])

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = _unpack_scores(batches, group_columns) if packed else batches
        for table in map(
            pa.Table.from_batches, group_batches(batches, _SCORES_AT_ONCE)
        ):
            # The shift drops the sign bit, so 0.0 and -0.0 get the same key.
            keys = (
                table["score"].to_numpy().view("u8") << 1 | table["is_good"].to_numpy()
            )
            grouped = table.append_column("key", [keys]).group_by(
                group_columns, use_threads=False
            )
            groups = grouped.aggregate([("key", "list")])
            runs = [
                np.sort(key_list.values.to_numpy()) for key_list in groups["key_list"]
            ]
            samples = [(run[::_SCORES_PER_MARK] >> 1).view("f8") for run in runs]
            serialized_runs = [run.tobytes() for run in runs]
            yield from _append_columns(
                groups.select(group_columns), run=serialized_runs, marks=samples
            ).to_batches()

    runs_df = keyed_df.mapInArrow(
        build_sorted_runs, build_schema("run binary, marks array<double>")
    )
    runs_df = materialize(runs_df, "score-runs", large_rows=True)
    boundaries = _compute_slice_boundaries(
        runs_df.select(F.explode("marks").alias("mark"))
    )
    slice_start_keys = (
        (boundaries.view("u8") << 1)[:, None] + np.array([0, 2], "u8")
    ).ravel()

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, serialized_run in enumerate(batch["run"]):
                run = np.frombuffer(serialized_run.as_py(), "u8")
                offsets = [0, *np.searchsorted(run, slice_start_keys), len(run)]
                slice_ids = np.flatnonzero(np.diff(offsets))
                segments = [
                    run[start:end].tobytes()
                    for start, end in pairwise(offsets)
                    if start < end
                ]
                slice_columns = {
                    SLICE: slice_ids,
                    SALT: slice_ids % 2 * batch[SALT][row_index].as_py(),
                }
                group_keys = pa.table(batch.select(group_columns)).take(
                    [row_index] * len(slice_ids)
                )
                yield from _append_columns(
                    group_keys, **slice_columns, run=segments
                ).to_batches()

    def count_pairs(segments: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(segments["run"].to_pylist()), "u8"))
        is_good = (keys & 1).astype(bool)
        good_keys = keys[is_good] >> 1
        bad_keys = keys[~is_good] >> 1
        pair_weight = sum(
            np.searchsorted(bad_keys, good_keys, side).sum()
            for side in ("left", "right")
        )
        group_keys = segments.select([*group_columns, SLICE, SALT]).slice(0, 1)
        return _append_columns(
            group_keys,
            n_good=[len(good_keys)],
            n_bad=[len(bad_keys)],
            _points=[pair_weight],
        )

    slice_ddl = f"{SLICE} long, {SALT} long"
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(SALT)
    segments_df = runs_df.select(*group_columns, "run", salt).mapInArrow(
        split_runs, build_schema(f"{slice_ddl}, run binary")
    )
    totals_df = segments_df.groupBy(*group_columns, SLICE, SALT).applyInArrow(
        count_pairs, build_schema(f"{slice_ddl}, n_good long, n_bad long, _points long")
    )
    return totals_df.withColumnsRenamed(dict(zip(group_columns, by, strict=True)))


def _unpack_scores(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            scores = np.frombuffer(batch["score"][row_index].as_py())
            is_good = np.frombuffer(batch["is_good"][row_index].as_py(), bool)
            is_valid = (scores >= 0) & (scores <= 1)
            group_keys = pa.table(batch.select(names)).take(
                np.full(is_valid.sum(), row_index)
            )
            yield from _append_columns(
                group_keys, score=scores[is_valid], is_good=is_good[is_valid]
            ).to_batches()


def _compute_slice_boundaries(marks: DataFrame) -> np.ndarray:
    n_slices = max(math.ceil(marks.count() * _SCORES_PER_MARK / _SCORES_AT_ONCE), 2)
    quantile_levels = [index / n_slices for index in range(1, n_slices)]
    return np.unique(
        np.array(marks.approxQuantile("mark", quantile_levels, 0.25 / n_slices), float)
    )


def _append_columns(table: pa.Table, **columns: Sequence) -> pa.Table:
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values))
    return table
