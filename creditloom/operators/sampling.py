"""Reproducible train/test splits and cross-validation folds.

Exact sizes need only a few cutoffs, which ``OrderStatistics`` computes from the id and label
columns. Rows are assigned by comparison with those, so the table is neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.expressions import lookup
from creditloom.functions.hashing import seeded_hash
from creditloom.functions.numeric import count_true, percent
from creditloom.operators.order_statistics import Group, OrderStatistics
from creditloom.spec import CV_FOLDS, SEED, TEST_SHARE, TableSpec

SPLIT, TRAIN, TEST = "split", "train", "test"
FOLD = "fold"
MIN_FOLDS, MAX_FOLDS = 2, 10


def check_test_share(test_share: float) -> None:
    """Raise ``ValueError`` unless ``test_share`` is strictly between 0 and 1."""
    if not 0 < test_share < 1:
        raise ValueError(
            f"the test share must lie strictly between 0 and 1, not {test_share}"
        )


def check_fold_count(n_folds: int) -> None:
    """Raise ``ValueError`` unless the number of folds is in the supported range."""
    if n_folds not in range(MIN_FOLDS, MAX_FOLDS + 1):
        raise ValueError(
            f"the fold count must be {MIN_FOLDS} to {MAX_FOLDS}, not {n_folds}"
        )


def compute_train_sizes(
    class_sizes: Mapping[Group, int], test_share: float
) -> dict[Group, int]:
    """Return the training row count per class, leaving ``ceil(n * test_share)`` test rows.

    Uses the largest remainder method: each class gets its proportional share rounded down, and
    the remaining rows go to the largest remainders, with ties going to the lower class.
    """
    n_rows = sum(class_sizes.values())
    n_train = n_rows - math.ceil(n_rows * Fraction(str(test_share)))
    shares = {
        group: Fraction(size * n_train, n_rows) for group, size in class_sizes.items()
    }
    train_sizes = {group: math.floor(share) for group, share in shares.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda group: (train_sizes[group] - shares[group], None in group, group),
    )
    for group in by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[group] += 1
    return train_sizes


def exact_split(
    frame: DataFrame,
    spec: TableSpec,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    stratify: bool = True,
) -> DataFrame:
    """Add ``split``, which is ``test`` for exactly ``ceil(n * test_share)`` random rows.

    With ``stratify``, both splits preserve the class proportions. The random order depends only
    on the seed and the ids, which must be unique.
    """
    check_test_share(test_share)
    id_hash = seeded_hash(F.col(spec.id_column), seed)
    stratum = F.col(spec.target) if stratify else F.lit(0)
    order_stats = OrderStatistics(
        frame.withColumn("_stratum", stratum), ["_stratum"], id_hash
    )
    train_sizes = compute_train_sizes(order_stats.sizes, test_share)
    cutoffs = order_stats.keys_at(
        {group: [size - 1] for group, size in train_sizes.items() if size}
    )
    max_train_hashes = {
        group[0]: keys[train_sizes[group] - 1] for group, keys in cutoffs.items()
    }
    is_training = id_hash <= lookup(stratum, max_train_hashes)
    return frame.withColumn(SPLIT, F.when(is_training, TRAIN).otherwise(TEST))


def stable_split(
    frame: DataFrame, spec: TableSpec, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, which is ``test`` with probability ``test_share``, based on a seeded id hash.

    Sizes are approximate, but each row keeps its split when the table grows or shrinks.
    """
    check_test_share(test_share)
    hash_cutoff = math.floor(Fraction(str(test_share)) * 2**64) - 2**63
    is_test = seeded_hash(F.col(spec.id_column), seed) < hash_cutoff
    return frame.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAIN))


def assign_folds(
    frame: DataFrame, spec: TableSpec, n_folds: int = CV_FOLDS
) -> DataFrame:
    """Add ``fold`` by splitting each class, in id order, into near-equal blocks, larger ones first."""
    check_fold_count(n_folds)
    row_id = F.col(spec.id_column)
    order_stats = OrderStatistics(frame, [spec.target], row_id)
    fold_starts = order_stats.keys_at(
        {g: _block_starts(size, n_folds) for g, size in order_stats.sizes.items()}
    )
    fold_by_label = {
        label: count_true(row_id >= first_id for first_id in first_ids.values())
        for (label,), first_ids in fold_starts.items()
    }
    return frame.withColumn(FOLD, lookup(F.col(spec.target), fold_by_label).cast("int"))


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test rows, adding a ``split`` column to identify each set."""
    return train_df.withColumn(SPLIT, F.lit(TRAIN)).unionByName(
        test_df.withColumn(SPLIT, F.lit(TEST))
    )


def summarize_splits(frame: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows per split and class, with each class's share of its split and each split's of the total."""
    split_rows = F.sum("n_rows").over(Window.partitionBy(SPLIT))
    counts_df = frame.groupBy(SPLIT, spec.target).agg(F.count("*").alias("n_rows"))
    return counts_df.withColumns(
        {
            "split_rows": split_rows,
            "class_pct": percent(F.col("n_rows"), split_rows),
            "split_pct": percent(
                split_rows, F.sum("n_rows").over(Window.partitionBy())
            ),
            "n_features": F.lit(len(spec.features)),
        }
    )


def _block_starts(size: int, n_blocks: int) -> list[int]:
    """Return the starting rank of each non-empty block after the first."""
    base_size, n_larger = divmod(size, n_blocks)
    starts = (block * base_size + min(block, n_larger) for block in range(1, n_blocks))
    return [start for start in starts if start < size]
