"""Task-level random forest routines: bootstrap sampling, histograms and Gini split selection.

Node keys are heap indices: the root is 1, and node k has children 2k and 2k + 1. Sampling is based
on row and key hashes, so a tree does not depend on which task processes a row or splits a node.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DRAWS = 12
_POISSON_SHARES = np.cumsum(
    [math.exp(-1) / math.factorial(n) for n in range(MAX_DRAWS)]
)
_POISSON_DRAWS = np.searchsorted(
    _POISSON_SHARES, (np.arange(2**16) + 0.5) / 2**16
).astype("u1")
# Packs two counts into one sum: total samples in the low bits, good samples in the high bits.
# A task's sample count stays far below this value.
_GOOD_COUNT_MULTIPLIER = 2.0**26
# Nodes with at least this many rows are worth processing separately to skip per-row feature lookups.
_CROWD = 1500
# Batch size that keeps rows in the CPU cache while all their features are counted.
_ROWS_AT_ONCE = 8000


class Splits(NamedTuple):
    """The best split of each splittable ``node``. Bins up to and including ``last_bin`` go left."""

    node: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    impurity_drop: np.ndarray
    left_rows: np.ndarray
    left_good: np.ndarray


class CandidateFeatures(NamedTuple):
    """Candidate split features per node, with their offsets and bin counts in a flat histogram."""

    features: np.ndarray
    starts: np.ndarray
    widths: np.ndarray


class SplitRules(NamedTuple):
    """Split configuration for a forest. ``cut_points`` has one NaN-padded row per feature."""

    cut_points: np.ndarray
    class_weights: tuple[float, float]
    tree_seeds: np.ndarray
    depth: int
    min_split: int
    min_leaf: int

    def draws(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return how many times each row appears in a tree's bootstrap sample."""
        return _POISSON_DRAWS.take(
            (_splitmix64(row_hashes + self.tree_seeds[tree]) >> 48).view(np.int64)
        )

    def may_split(
        self, keys: np.ndarray, n_rows: np.ndarray, n_good: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the impure nodes that meet the depth and size limits for splitting."""
        has_enough_rows = n_rows >= max(self.min_split, 2 * self.min_leaf)
        return (
            (keys < 2**self.depth) & has_enough_rows & (n_good > 0) & (n_good < n_rows)
        )

    def good_share(self, n_rows: np.ndarray, n_good: np.ndarray) -> np.ndarray:
        """Return the class-weighted fraction of good rows per node. Nodes must be non-empty."""
        return self.class_weights[1] * n_good / self._weight(n_rows, n_good)

    def candidates(self, tree: int, keys: np.ndarray) -> CandidateFeatures:
        """Sample ``ceil(sqrt(n_features))`` candidate features for each node."""
        n_features = len(self.cut_points)
        node_seeds = keys.astype("u8") + self.tree_seeds[tree]
        sort_keys = _splitmix64(
            _splitmix64(node_seeds)[:, None] + np.arange(n_features, dtype="u8")
        )
        features = np.argsort(sort_keys, axis=1)[:, : math.ceil(math.sqrt(n_features))]
        n_bins = (1 + (~np.isnan(self.cut_points)).sum(axis=1))[features]
        return CandidateFeatures(
            features, n_bins.cumsum().reshape(n_bins.shape) - n_bins, n_bins
        )

    def best_splits(
        self,
        candidates: CandidateFeatures,
        cells: np.ndarray,
        n_rows: np.ndarray,
        n_good: np.ndarray,
    ) -> Splits:
        """Select each node's best split from non-empty histogram cells, given in ascending order."""
        segments = np.repeat(
            np.arange(candidates.widths.size), candidates.widths.ravel()
        ).take(cells)
        row_counts = _left_right_counts(n_rows, segments)
        good_counts = _left_right_counts(n_good, segments)
        cross_diff = good_counts[0] * row_counts[1] - good_counts[1] * row_counts[0]
        valid_idx = np.flatnonzero(
            (cross_diff != 0) & (np.minimum(*row_counts) >= self.min_leaf)
        )
        left_weight, right_weight = self._weight(
            row_counts.take(valid_idx, axis=1), good_counts.take(valid_idx, axis=1)
        )
        gains = (math.prod(self.class_weights) * cross_diff[valid_idx]) ** 2
        gains /= left_weight * right_weight * (left_weight + right_weight)

        nodes = segments[valid_idx] // candidates.widths.shape[1]
        max_gains = np.zeros(len(candidates.widths))
        np.maximum.at(max_gains, nodes, gains)
        best = np.flatnonzero(gains == max_gains[nodes])
        best = best[np.diff(nodes[best], prepend=-1) > 0]
        idx = valid_idx[best]
        feature = candidates.features.take(segments[idx])
        last_bin = cells[idx] - candidates.starts.take(segments[idx])
        return Splits(
            nodes[best],
            feature,
            last_bin,
            gains[best],
            row_counts[0, idx],
            good_counts[0, idx],
        )

    def _weight(self, n_rows: np.ndarray, n_good: np.ndarray) -> np.ndarray:
        return (
            self.class_weights[0] * (n_rows - n_good) + self.class_weights[1] * n_good
        )


def encode_counts(labels: np.ndarray, sample_counts: np.ndarray) -> np.ndarray:
    """Encode each row's total and good sample counts as a single histogram weight."""
    return sample_counts * (1 + _GOOD_COUNT_MULTIPLIER * labels)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the flattened values, skipping bounds checks for speed. Indices must be valid."""
    return values.take(indices, mode="wrap")


def build_node_histogram(
    candidates: CandidateFeatures,
    node: int,
    bins: np.ndarray,
    rows: np.ndarray,
    encoded_counts: np.ndarray,
) -> np.ndarray:
    """Sum the encoded counts of one node's rows per histogram cell.

    Features share a joint histogram while their bin combinations are few relative to the row count.
    """
    pending = list(
        zip(
            candidates.features[node].tolist(),
            candidates.widths[node].tolist(),
            strict=True,
        )
    )
    histograms, max_cells = [], min(len(rows), 2**12)
    while pending:
        feature, n_cells = pending.pop(0)
        codes = take_unchecked(bins[feature], rows)
        widths = [n_cells]
        while pending and n_cells * pending[0][1] <= max_cells:
            feature, width = pending.pop(0)
            codes = codes * np.uint16(width) + take_unchecked(bins[feature], rows)
            n_cells *= width
            widths.append(width)
        joint = np.bincount(codes, encoded_counts, n_cells)
        for width in widths[:-1]:
            table = joint.reshape(width, -1)
            histograms.append(table.sum(axis=1))
            joint = table.sum(axis=0)
        histograms.append(joint)
    return np.concatenate(histograms)


def decode_nonempty_cells(
    histogram: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, total counts and good counts of the non-empty histogram cells."""
    cells = np.flatnonzero(histogram > 0)
    encoded_counts = take_unchecked(histogram, cells)
    n_good = np.floor(encoded_counts / _GOOD_COUNT_MULTIPLIER)
    return cells, encoded_counts - _GOOD_COUNT_MULTIPLIER * n_good, n_good


class _Level:
    """Row assignments for one tree level. Large nodes get their own arrays; the rest share them."""

    def __init__(self, bins: np.ndarray, encoded_counts: np.ndarray) -> None:
        self._bins = bins
        self._crowds = {0: (np.arange(len(encoded_counts)), encoded_counts)}
        # Row-major layout lets a row's candidate features be read from one cache line.
        self._by_row = np.ascontiguousarray(bins.T)
        self._starts = np.zeros(0, int)
        self._nodes = np.zeros(0, int)
        self._tally = np.zeros(0)

    def keep(self, is_splittable: np.ndarray) -> None:
        """Drop the rows of unsplittable nodes and reindex the remaining nodes from 0."""
        new_ids = np.append(
            np.where(is_splittable, is_splittable.cumsum() - 1, -1), [-1, -1]
        )
        nodes = take_unchecked(new_ids, self._nodes)
        is_active, large_nodes = nodes >= 0, {}
        shared = [(self._starts[is_active], nodes[is_active], self._tally[is_active])]
        for node, (rows, encoded_counts) in self._crowds.items():
            if is_splittable[node] and len(rows) >= _CROWD:
                large_nodes[new_ids[node]] = rows, encoded_counts
            elif is_splittable[node]:
                shared.append(
                    (
                        rows * len(self._bins),
                        np.full(len(rows), new_ids[node]),
                        encoded_counts,
                    )
                )
        self._starts, self._nodes, self._tally = map(
            np.concatenate, zip(*shared, strict=True)
        )
        self._crowds = large_nodes

    def count(self, candidates: CandidateFeatures) -> np.ndarray:
        """Build the flat histogram of encoded counts for all nodes in the level."""
        histogram = np.zeros(candidates.widths.sum())
        feature_slots = list(
            zip(candidates.features.T.copy(), candidates.starts.T.copy(), strict=True)
        )
        for batch_start in range(0, len(self._nodes), _ROWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _ROWS_AT_ONCE)
            nodes = self._nodes[batch]
            for features, offsets in feature_slots:
                bin_ids = take_unchecked(
                    self._by_row, take_unchecked(features, nodes) + self._starts[batch]
                )
                np.add.at(
                    histogram,
                    take_unchecked(offsets, nodes) + bin_ids,
                    self._tally[batch],
                )
        for node, (rows, encoded_counts) in self._crowds.items():
            node_histogram = build_node_histogram(
                candidates, node, self._bins, rows, encoded_counts
            )
            offset = candidates.starts[node, 0]
            histogram[offset : offset + len(node_histogram)] = node_histogram
        return histogram

    def descend(self, splits: Splits, n_nodes: int) -> None:
        """Route rows to child nodes. Rows of unsplit nodes get the two IDs after the last child."""
        feature, last_bin, child = np.zeros((3, n_nodes), int) + [
            [0],
            [0],
            [2 * len(splits.node)],
        ]
        feature[splits.node], last_bin[splits.node] = splits.feature, splits.last_bin
        child[splits.node] = 2 * np.arange(len(splits.node))
        last_bin = last_bin.astype(self._bins.dtype)
        nodes = self._nodes
        large_nodes = {}
        goes_right = take_unchecked(
            self._by_row, take_unchecked(feature, nodes) + self._starts
        ) > take_unchecked(last_bin, nodes)
        self._nodes = take_unchecked(child, nodes) + goes_right
        for node, (rows, encoded_counts) in self._crowds.items():
            if child[node] < 2 * len(splits.node):
                goes_right = (
                    take_unchecked(self._bins[feature[node]], rows) > last_bin[node]
                )
                for side, (idx,) in enumerate(
                    ((~goes_right).nonzero(), goes_right.nonzero())
                ):
                    large_nodes[child[node] + side] = take_unchecked(
                        rows, idx
                    ), take_unchecked(encoded_counts, idx)
        self._crowds = large_nodes


def grow_subtree(
    rules: SplitRules,
    tree: int,
    key: int,
    bins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Grow the subtree at ``key`` and return its node columns, indexed from 0 in preorder."""
    level = _Level(bins, encode_counts(labels, sample_counts))
    keys, levels, splits, n_nodes = np.array([key]), [], [], 0
    counts = np.array([[sample_counts.sum()], [(sample_counts * labels).sum()]], float)
    while len(keys):
        is_splittable = rules.may_split(keys, *counts)
        level.keep(is_splittable)
        candidates = rules.candidates(tree, keys[is_splittable])
        best_splits = rules.best_splits(
            candidates, *decode_nonempty_cells(level.count(candidates))
        )
        parents = np.flatnonzero(is_splittable)[best_splits.node]
        # Keys padded to the same bit length sort in preorder, provided ties keep parents first.
        levels.append((keys << (rules.depth + 1 - int(keys[0]).bit_length()), *counts))
        splits.append(best_splits._replace(node=n_nodes + parents))
        n_nodes += len(keys)

        level.descend(best_splits, len(candidates.widths))
        left_counts = np.array([best_splits.left_rows, best_splits.left_good])
        counts = np.stack(
            [left_counts, counts[:, parents] - left_counts], axis=2
        ).reshape(2, -1)
        keys = (2 * keys[parents, None] + [0, 1]).ravel()

    sort_keys, n_rows, n_good = map(np.concatenate, zip(*levels, strict=True))
    all_splits = Splits(*map(np.concatenate, zip(*splits, strict=True)))
    order = np.argsort(sort_keys, kind="stable")
    node_ids = np.empty(n_nodes, int)
    node_ids[order] = np.arange(n_nodes)

    def build_column(split_values: np.ndarray, leaf_value: float) -> np.ndarray:
        column = np.full(n_nodes, leaf_value)
        column[node_ids[all_splits.node]] = split_values
        return column

    return {
        "node": np.arange(n_nodes),
        "left_child": build_column(node_ids[1::2], -1),
        "right_child": build_column(node_ids[2::2], -1),
        "feature_index": build_column(all_splits.feature, -1),
        "threshold": build_column(
            rules.cut_points[all_splits.feature, all_splits.last_bin], np.nan
        ),
        "n_rows": n_rows[order].astype(int),
        "good_share": rules.good_share(n_rows, n_good)[order],
        "impurity_drop": build_column(all_splits.impurity_drop, 0.0),
    }


def _left_right_counts(counts: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return left and right counts for a split after each cell of its (node, feature) segment."""
    cumulative = counts.cumsum()
    boundaries = np.append(0, np.bincount(segments, counts).cumsum())
    return np.array(
        [
            cumulative - boundaries.take(segments),
            boundaries.take(segments + 1) - cumulative,
        ]
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash the values with SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
