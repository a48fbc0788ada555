"""Training data that is partitioned and materialized once, then reused by every fit in a job."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.expressions import lookup
from creditloom.functions.hashing import row_hash
from creditloom.ml.log_loss import pack_rows
from creditloom.ml.preprocessing import (
    NO_FOLD,
    FeaturePreparer,
    fit_preparers,
    prepared_columns,
)
from creditloom.operators.cleaning import nullify_non_finite
from creditloom.operators.features import assemble, compute_class_weights, class_sizes
from creditloom.operators.sampling import FOLD, SPLIT, TRAIN, assign_folds, exact_split
from creditloom.operators.small import collect_small
from creditloom.sources.scratch import materialize
from creditloom.spec import TableSpec

CLASS_WEIGHTS = ("balanced", "none")
MAX_CONCURRENT_FITS = 8
_MAX_ROWS_PER_PARTITION = 500_000

Shared = TypeVar("Shared")


class FitLimiter:
    """Limits the number of concurrent fits."""

    def __init__(self, count: int) -> None:
        self._count = self._free = count
        self._released = threading.Condition()

    @contextmanager
    def hold(self, share: float = 0.0) -> Iterator[None]:
        """Acquire a fraction of the slots (at least one, at most all), blocking until available."""
        n_slots = min(max(math.ceil(share * self._count), 1), self._count)
        with self._released:
            self._released.wait_for(lambda: self._free >= n_slots)
            self._free -= n_slots
        try:
            yield
        finally:
            with self._released:
                self._free += n_slots
                self._released.notify_all()


class TrainingSet:
    """Labelled rows with fold assignments and fitted preprocessing.

    Rows are materialized to a scratch table, so each of MLlib's many small jobs has a short lineage
    that survives executor loss. If ``is_materialized`` is set, a large input is only copied when a
    model needs individual rows; linear models pack their blocks directly from the input.
    """

    def __init__(
        self,
        input_df: DataFrame,
        spec: TableSpec,
        n_folds: int | None = None,
        is_materialized: bool = False,
    ) -> None:
        self.spark = input_df.sparkSession
        self.spec = spec
        self.folds = range(n_folds or 0)

        df = nullify_non_finite(
            input_df.select(spec.id_column, *spec.columns), spec.features
        )
        if n_folds is None:
            df = df.withColumn(FOLD, F.lit(0))
        else:
            df = assign_folds(df, spec, n_folds)
        self._sizes = collect_small(df.groupBy(FOLD, spec.target).count(), "classes")
        if not {label for _, label, _ in self._sizes} <= {0, 1}:
            raise ValueError(f"{spec.target} must be 0 or 1 in every training row")

        n_rows = self.class_sizes().total()
        n_partitions = _partition_count(n_rows)
        # A single fit only saturates the cluster if it has more partitions than there are cores.
        concurrency = 4 * self.spark.sparkContext.defaultParallelism // n_partitions
        self.fit_slots = FitLimiter(min(max(concurrency, 1), MAX_CONCURRENT_FITS))
        self._shared = {}
        self._making = {}
        self._scope = copy_context()
        self._source = df
        if not is_materialized or n_rows <= _MAX_ROWS_PER_PARTITION:
            self._source = self.rows
        self.preparers = fit_preparers(
            self._source, spec.features, [NO_FOLD, *self.folds]
        )

    @property
    def rows(self) -> DataFrame:
        """The rows and their fold assignments, materialized to a scratch table."""
        n_rows = self.class_sizes().total()
        return self.shared("rows", lambda: _store_rows(self._source, self.spec, n_rows))

    def shared(self, key: Hashable, factory: Callable[[], Shared]) -> Shared:
        """Return the cached value for ``key``, calling ``factory`` on first use.

        Scratch tables created by ``factory`` have the same lifetime as the training rows.
        """
        with self._making.setdefault(key, threading.Lock()):
            if key not in self._shared:
                self._shared[key] = self._scope.copy().run(factory)
            return self._shared[key]

    def blocks(self) -> DataFrame:
        """Return packed blocks for linear models, stored on first use for the rows' lifetime."""
        return self.shared("blocks", lambda: _store_blocks(self._source, self.spec))

    def class_sizes(self, held_out: int = NO_FOLD) -> Counter[int]:
        """Return the row count per class, excluding the held-out fold."""
        counts: Counter[int] = Counter()
        for fold, label, n_rows in self._sizes:
            if fold != held_out:
                counts[int(label)] += n_rows
        return counts

    def without(self, held_out: int = NO_FOLD) -> TrainingSubset:
        """Return the training subset that excludes the held-out fold."""
        if not self.class_sizes(held_out):
            raise ValueError("there are no rows to train on")
        return TrainingSubset(self, held_out, self.class_sizes(held_out))


@dataclass(frozen=True)
class TrainingSubset:
    """The subset of a training set used for a single fit."""

    training: TrainingSet
    held_out: int
    class_sizes: Counter[int]
    own_rows: DataFrame | None = None
    is_drawn: bool = False

    @property
    def rows(self) -> DataFrame:
        """The sampled or repartitioned rows if set, else all rows outside the held-out fold."""
        if self.own_rows is not None:
            return self.own_rows
        return self.training.rows.filter(F.col(FOLD) != self.held_out)

    @property
    def preparer(self) -> FeaturePreparer:
        """The preprocessing stage, fitted without the held-out fold."""
        return self.training.preparers[self.held_out]

    def at_most(self, n_rows: int, seed: int) -> TrainingSubset:
        """Return a stratified sample of exactly ``n_rows``, or this subset if within that limit."""
        if self.class_sizes.total() <= n_rows:
            return self
        if self.is_drawn:
            return self._draw(n_rows, seed)
        return self.training.shared(
            (self.held_out, n_rows, seed), lambda: self._draw(n_rows, seed)
        )

    def _draw(self, n_rows: int, seed: int) -> TrainingSubset:
        spec = self.training.spec
        total = self.class_sizes.total()
        split_df = exact_split(self.rows, spec, Fraction(total - n_rows, total), seed)
        sample_df = materialize(
            split_df.filter(F.col(SPLIT) == TRAIN).drop(SPLIT), "drawn-rows"
        )
        counts = Counter(class_sizes(sample_df, spec.target))
        return replace(self, own_rows=sample_df, class_sizes=counts, is_drawn=True)

    def blocks(self) -> DataFrame:
        """Return packed blocks for this subset. Callers must skip the held-out fold's blocks."""
        training = self.training
        return (
            _store_blocks(self.rows, training.spec)
            if self.is_drawn
            else training.blocks()
        )

    def in_fixed_layout(self) -> TrainingSubset:
        """Repartition and sort the rows deterministically, based only on their content.

        MLlib samples by row position, and Spark would otherwise assign files to partitions based
        on the cluster size.
        """
        spec = self.training.spec
        n_partitions = _partition_count(self.class_sizes.total())
        partitioned_df = self.rows.repartition(n_partitions, spec.id_column)
        # Similar rows reach the same tree nodes, so keeping them adjacent speeds up aggregation.
        return replace(
            self,
            own_rows=partitioned_df.sortWithinPartitions(
                *spec.features, spec.id_column
            ),
        )

    def class_weights(self, class_weight: str) -> tuple[float, float]:
        """Return the weights for classes 0 and 1, normalized to a mean of 1 across rows."""
        if class_weight not in CLASS_WEIGHTS:
            raise ValueError(
                f"class_weight must be one of {CLASS_WEIGHTS}, not {class_weight!r}"
            )
        weights = (
            compute_class_weights(self.class_sizes)
            if class_weight == "balanced"
            else {}
        )
        return weights.get(0, 1.0), weights.get(1, 1.0)

    def with_hashes(self, seed: int) -> DataFrame:
        """Return ``(label, row_hash, features)`` rows; the hash drives deterministic sampling."""
        spec = self.training.spec
        prepared_df = self.preparer.transform(self.rows)
        hash_col = row_hash(
            [F.col(name) for name in (spec.id_column, *spec.columns)], seed
        )
        return prepared_df.select(
            F.col(spec.target).cast("int").alias("label"),
            hash_col.alias("row_hash"),
            F.array(*prepared_columns(prepared_df)).alias("features"),
        )

    def for_mllib(self, class_weight: str) -> DataFrame:
        """Return ``(features, label, weight)`` rows for MLlib, with a mean weight of 1."""
        target = self.training.spec.target
        weight = lookup(
            F.col(target), dict(enumerate(self.class_weights(class_weight)))
        )
        prepared_df = self.preparer.transform(self.rows)
        return assemble(
            prepared_df, prepared_columns(prepared_df), keep=[target]
        ).select(
            array_to_vector("features").alias("features"),
            F.col(target).alias("label"),
            weight.alias("weight"),
        )

    def held_out_rows(self) -> DataFrame:
        """Return the held-out fold, preprocessed with statistics from the training folds."""
        return self.preparer.transform(
            self.training.rows.filter(F.col(FOLD) == self.held_out)
        )


def _store_rows(df: DataFrame, spec: TableSpec, n_rows: int) -> DataFrame:
    n_partitions = _partition_count(n_rows)
    # For large datasets, limit the rows per file to get read parallelism without a shuffle.
    if n_rows > _MAX_ROWS_PER_PARTITION:
        return materialize(
            df, "training-rows", rows_per_file=math.ceil(n_rows / n_partitions)
        )
    return materialize(df.repartition(n_partitions, spec.id_column), "training-rows")


def _store_blocks(df: DataFrame, spec: TableSpec) -> DataFrame:
    numeric_df = df.select(FOLD, F.col(spec.target).cast("int"), *spec.features)
    return materialize(pack_rows(numeric_df), "row-blocks", large_rows=True)


def _partition_count(n_rows: int) -> int:
    """Choose a partition count for ``n_rows`` rows.

    Fits make many short passes, each with per-task overhead, so small datasets get few partitions.
    """
    return max(
        1,
        math.ceil(math.sqrt(n_rows) / 100),
        math.ceil(n_rows / _MAX_ROWS_PER_PARTITION),
    )
