"""Compute the log loss, gradient and Hessian of many linear models in a single scan.

Each task reduces its rows to a few hundred sums per model using matrix products, and Spark
aggregates them. The result size depends on the number of models and features, not the row count.
Serializing individual rows to Python costs far more than the products, so rows are packed into
blocks once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.operators.score_runs import PACKED_SCORES_SCHEMA

# With a few dozen features, a batch this size stays in the CPU cache while all models are evaluated.
_ROWS_AT_ONCE = 2500

# Pickle by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Trial(NamedTuple):
    """A model to evaluate on all folds but one. ``point`` holds coefficients, then the intercept."""

    held_out: int
    class_weights: tuple[float, float]
    point: np.ndarray


class Loss(NamedTuple):
    """A loss value with its gradient (``slopes``) and Hessian (``curvatures``)."""

    value: float
    slopes: np.ndarray
    curvatures: np.ndarray


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack ``(fold, label, *features)`` rows into compressed blocks, each from a single fold."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = (
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            for fold in np.unique(matrix[:, 0]):
                columns = matrix[matrix[:, 0] == fold, 1:].T
                record = (
                    int(fold),
                    columns.shape[1],
                    pa.compress(columns.tobytes(), "zstd", asbytes=True),
                )
                yield pa.record_batch(
                    [[value] for value in record], ["fold", "n_rows", "cells"]
                )

    # Spark checks every column's size after each row, so one array is cheaper than many columns.
    array_df = df.select(F.array(*df.columns).cast("array<double>").alias("numbers"))
    return array_df.mapInArrow(pack_batches, "fold long, n_rows long, cells binary")


def summed_log_losses(
    blocks_df: DataFrame, statistics: Mapping[int, np.ndarray], trials: Sequence[Trial]
) -> list[Loss]:
    """Compute each trial's weighted loss over the blocks produced by ``pack_rows``.

    ``statistics`` maps each held-out fold to a fill value, center and scale factor per feature.
    """
    n_params = len(trials[0].point)

    def aggregate_partition(partition: Iterator[Row]) -> Iterator[np.ndarray]:
        totals = np.zeros((len(trials), 1 + n_params + n_params**2))
        buffer = np.ones((n_params, _ROWS_AT_ONCE))
        for fold, labels, values in _iter_minibatches(partition, n_params):
            inputs = buffer[:, : len(labels)]
            missing_idx = np.flatnonzero(np.isnan(values))
            missing_idx = np.divmod(missing_idx, len(labels))
            for held_out in statistics.keys() - {fold}:
                fill, center, factor = statistics[held_out].T
                np.subtract(values, center[:, None], out=inputs[:-1])
                inputs[missing_idx] = (fill - center)[missing_idx[0]]
                inputs[:-1] *= factor[:, None]
                for total, trial in zip(totals, trials, strict=True):
                    if trial.held_out == held_out:
                        total += _sum_loss_and_derivatives(inputs, labels, trial)
        yield totals

    aggregated = blocks_df.rdd.mapPartitions(aggregate_partition).treeReduce(np.add)
    return [
        Loss(
            sums[0],
            sums[1 : n_params + 1],
            sums[n_params + 1 :].reshape(n_params, n_params),
        )
        for sums in aggregated.reshape(len(trials), -1)
    ]


def score_blocks(
    blocks_df: DataFrame,
    statistics: Mapping[int, np.ndarray],
    params_by_fold: Mapping[int, np.ndarray],
) -> DataFrame:
    """Return one row of ``PACKED_SCORES_SCHEMA`` scores per block and candidate model.

    ``candidate`` indexes the rows of ``params_by_fold`` for the block's ``fold``. Terms are summed
    sequentially in feature order, so identical rows get identical scores regardless of position.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            fold, n_rows, payload = block.values()
            *weights, intercepts = params_by_fold[fold].T[:, :, None]
            labels, *columns = _decompress_block(payload, len(weights) + 1, n_rows)
            terms = np.zeros((len(intercepts), n_rows))
            with np.errstate(over="ignore", invalid="ignore"):
                for values, stats, weight in zip(
                    columns, statistics[fold], weights, strict=True
                ):
                    fill, center, factor = stats
                    terms += (
                        (np.where(np.isnan(values), fill, values) - center)
                        * factor
                        * weight
                    )
                probabilities = 1 / (1 + np.exp(-(terms + intercepts)))
            common_fields = {"fold": fold, "are_good": (labels == 1).tobytes()}
            records = [
                {
                    "candidate": candidate_id,
                    "probabilities": scores.tobytes(),
                    **common_fields,
                }
                for candidate_id, scores in enumerate(probabilities)
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    schema = StructType.fromDDL(f"candidate int, fold int, {PACKED_SCORES_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    return blocks_df.mapInArrow(score_batches, schema)


def _decompress_block(payload: bytes, n_columns: int, n_rows: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(payload, 8 * n_columns * n_rows, "zstd")
    ).reshape(n_columns, -1)


def _iter_minibatches(
    blocks: Iterator[Row], n_columns: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(fold, labels, features)`` minibatches, with one matrix row per feature."""
    for fold, n_rows, payload in blocks:
        columns = _decompress_block(payload, n_columns, n_rows)
        for start in range(0, n_rows, _ROWS_AT_ONCE):
            minibatch = columns[:, start : start + _ROWS_AT_ONCE]
            yield fold, minibatch[0].astype(int), minibatch[1:]


def _sum_loss_and_derivatives(
    inputs: np.ndarray, labels: np.ndarray, trial: Trial
) -> np.ndarray:
    signs = 2.0 * labels - 1
    weights = np.take(trial.class_weights, labels)
    margins = signs * (trial.point @ inputs)
    odds = np.exp(-np.abs(margins))
    losses = np.log1p(odds) - np.minimum(margins, 0)
    gradient = inputs @ (weights * signs * np.expm1(-losses))
    weighted_inputs = inputs * (np.sqrt(weights * odds) / (1 + odds))
    return np.concatenate(
        [[weights @ losses], gradient, (weighted_inputs @ weighted_inputs.T).ravel()]
    )
