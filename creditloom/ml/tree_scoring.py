"""Score rows against several pruned variants of a forest in a single pass.

Nodes are broadcast in fixed-size blocks. A multi-block forest takes one pass per block, writing
only each row's key and partial sums; these are then aggregated and joined back once.
Packed trees stay compressed until a task traverses them, so a block fits several times more nodes.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.batches import group_batches
from creditloom.functions.expressions import nested_literal
from creditloom.ml.gini import take_unchecked
from creditloom.ml.packed_nodes import unpack_routes
from creditloom.ml.preprocessing import prepared_columns
from creditloom.sources.scratch import materialize, scratch_path

# About 70 MB.
MAX_BROADCAST_NODES = 2_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Each tree is unpacked once per _ROWS_AT_ONCE rows and traversed in batches of _ROWS_PER_WALK.
_ROWS_AT_ONCE, _ROWS_PER_WALK = 100_000, 5000
# Probabilities are rounded to multiples of this step so their sums are exact in any order.
_SHARE_STEP = 2.0**-42
_ROW_KEY = "_row_key"

# Pickle by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TreeArrays = dict[str, np.ndarray]


class PruningLimits(NamedTuple):
    """Use the first ``n_trees`` trees, stopping at ``depth`` or nodes under ``min_split`` rows."""

    n_trees: int
    depth: int
    min_split: int


def add_leaf_probabilities(
    df: DataFrame,
    nodes_df: DataFrame,
    limits: Sequence[PruningLimits],
    output_col: str,
    packed_df: DataFrame | None = None,
) -> DataFrame:
    """Add an array column with each row's mean good-class leaf probability per pruning limit."""
    spark = df.sparkSession
    features = F.array(*prepared_columns(df))
    n_blocks, blocks = _split_into_blocks(nodes_df, packed_df)
    broadcasts = map(spark.sparkContext.broadcast, blocks)
    if n_blocks == 1:
        # The result is lazy; Spark cleans up the broadcast once no plan references it.
        summed_df = df.withColumn(
            output_col, _make_probability_sum_udf(next(broadcasts), limits)(features)
        )
    else:
        keyed_df = materialize(
            df.withColumn(_ROW_KEY, F.monotonically_increasing_id()), "keyed"
        )
        path = scratch_path(spark, "partial-sums")
        for block_id, broadcast in enumerate(broadcasts):
            partial_sums = _make_probability_sum_udf(broadcast, limits)(features).alias(
                output_col
            )
            keyed_df.select(_ROW_KEY, partial_sums).write.parquet(
                f"{path}/block={block_id}"
            )
            broadcast.destroy()
        sums = F.expr(
            f"array({', '.join(f'sum({output_col}[{i}])' for i in range(len(limits)))})"
        )
        totals_df = (
            spark.read.parquet(path).groupBy(_ROW_KEY).agg(sums.alias(output_col))
        )
        summed_df = keyed_df.join(totals_df, _ROW_KEY).drop(_ROW_KEY)
    means = ", ".join(
        f"{output_col}[{i}] / {limit.n_trees}" for i, limit in enumerate(limits)
    )
    return summed_df.withColumn(output_col, F.expr(f"array({means})"))


def _split_into_blocks(
    nodes_df: DataFrame, packed_df: DataFrame | None
) -> tuple[int, Iterator[dict]]:
    """Return the block count and blocks, keeping trees packed if a task can unpack each in full."""
    if packed_df is None:
        tree_sizes = [
            size for _, size in sorted(nodes_df.groupBy("tree").count().collect())
        ]
    else:
        sizes = sorted(packed_df.groupBy("tree").sum("n_nodes", "n_bytes").collect())
        _, tree_sizes, tree_bytes = map(list, zip(*sizes, strict=True))
        if max(tree_sizes) <= MAX_BROADCAST_NODES:
            trees_per_block = max(MAX_BROADCAST_BYTES // max(tree_bytes), 1)
            starts = range(0, len(sizes), trees_per_block)
            return len(starts), (
                _collect_packed_block(packed_df, start, start + trees_per_block - 1)
                for start in starts
            )
    return math.ceil(sum(tree_sizes) / MAX_BROADCAST_NODES), _iter_node_blocks(
        nodes_df, tree_sizes
    )


def _collect_packed_block(
    packed_df: DataFrame, first: int, last: int
) -> dict[int, list[dict]]:
    """Collect the packed rows for an inclusive range of trees, grouped by tree and in preorder."""
    parts = packed_df.filter(F.col("tree").between(first, last)).drop("drops").toArrow()
    block = {}
    for part in sorted(parts.to_pylist(), key=lambda part: part["first"]):
        block.setdefault(part["tree"], []).append(part)
    return block


def _unpack_tree(parts: Sequence[dict]) -> _TreeArrays:
    """Unpack a complete tree into the format returned by ``_reindex_tree``."""
    tree = unpack_routes(parts)
    node_ids = np.arange(len(tree["distance"]))
    right_offsets = tree.pop("distance")
    tree["feature_index"] = np.maximum(tree["feature_index"], 0, dtype=np.intp)
    tree["good_share"] = np.round(tree["good_share"] / _SHARE_STEP) * _SHARE_STEP
    tree["children"] = np.column_stack(
        [node_ids + right_offsets, node_ids + (right_offsets > 0)]
    )
    return tree


def _iter_node_blocks(
    nodes_df: DataFrame, tree_sizes: list[int]
) -> Iterator[dict[int, _TreeArrays]]:
    """Collect consecutive nodes one block at a time, grouped by tree. A tree may span blocks.

    Nodes are numbered in preorder, so prepending the ancestors of a block's first node makes all
    its nodes reachable. Those ancestors get a probability of 0 to avoid double counting.
    """
    tree_offsets = np.cumsum([0, *tree_sizes])
    piece = {}
    global_index = nested_literal(tree_offsets.tolist(), "array<long>")[
        F.col("tree")
    ] + F.col("node")
    for block_start in range(0, tree_offsets[-1], MAX_BROADCAST_NODES):
        bounds = block_start, block_start + MAX_BROADCAST_NODES - 1
        # Filtering on the tree range enables file skipping; the computed global index does not.
        tree_filter = F.col("tree").between(
            *(np.searchsorted(tree_offsets, bounds, "right") - 1).tolist()
        )
        routing_df = nodes_df.filter(
            tree_filter & global_index.between(*bounds)
        ).selectExpr(
            "tree",
            "node",
            "if(left_child < 0, node, left_child) AS left_child",
            "if(left_child < 0, node, right_child) AS right_child",
            "greatest(feature_index, 0) AS feature_index",
            "coalesce(threshold, 0D) AS threshold",
            "n_rows",
            "good_share",
        )
        table, block = (
            routing_df.toArrow().sort_by(
                [("tree", "ascending"), ("node", "ascending")]
            ),
            {},
        )
        tree_ranges = np.unique(
            table["tree"].to_numpy(), return_index=True, return_counts=True
        )
        for tree_id, start, size in zip(*tree_ranges, strict=True):
            columns = {
                name: table[name].slice(start, size).to_numpy()
                for name in routing_df.columns[1:]
            }
            piece = _with_ancestors(columns, piece) if columns["node"][0] else columns
            block[int(tree_id)] = _reindex_tree(piece)
        yield block


def _with_ancestors(piece: _TreeArrays, previous: _TreeArrays) -> _TreeArrays:
    first_node, node, path = piece["node"][0], 0, []
    while node != first_node:
        path.append(np.searchsorted(previous["node"], node))
        right = previous["right_child"][path[-1]]
        node = right if right <= first_node else previous["left_child"][path[-1]]
    combined = {
        name: np.concatenate([previous[name][path], piece[name]]) for name in piece
    }
    combined["good_share"][: len(path)] = 0
    return combined


def _reindex_tree(piece: _TreeArrays) -> _TreeArrays:
    """Convert child node IDs to array indices.

    Leaves point to themselves, and missing children point to an empty sentinel leaf at the end.
    """
    node_ids = piece["node"]
    tree = {
        name: np.pad(values, (0, 1)) for name, values in piece.items() if name != "node"
    }
    tree["good_share"] = np.round(tree["good_share"] / _SHARE_STEP) * _SHARE_STEP
    for side in ("left_child", "right_child"):
        is_present = np.append(np.isin(piece[side], node_ids), False)
        tree[side][:] = np.where(
            is_present, np.searchsorted(node_ids, tree[side]), len(node_ids)
        )
    tree["children"] = np.column_stack(
        [tree.pop("right_child"), tree.pop("left_child")]
    )
    return tree


def _make_probability_sum_udf(
    trees: Broadcast, limits: Sequence[PruningLimits]
) -> Callable[..., Column]:
    @F.arrow_udf("array<double>")
    def sum_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in map(pa.concat_arrays, group_batches(batches, _ROWS_AT_ONCE)):
            values = features.flatten().to_numpy().reshape(len(features), -1)
            totals = np.zeros((len(limits), len(values)))
            for tree_id, tree_data in trees.value.items():
                tree = (
                    _unpack_tree(tree_data)
                    if isinstance(tree_data, list)
                    else tree_data
                )
                for start in range(0, len(values), _ROWS_PER_WALK):
                    batch = slice(start, start + _ROWS_PER_WALK)
                    _accumulate_probabilities(
                        totals[:, batch], limits, tree_id, tree, values[batch]
                    )
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(limits)
            yield pa.ListArray.from_arrays(offsets, totals.T.ravel())

    return sum_probabilities


def _accumulate_probabilities(
    totals: np.ndarray,
    limits: Sequence[PruningLimits],
    tree_id: int,
    tree: _TreeArrays,
    values: np.ndarray,
) -> None:
    """Add one tree's predicted probabilities to the totals of each pruned forest that uses it."""
    paths = _trace_decision_paths(tree, values)
    probabilities = {}
    row_idx = np.arange(len(values))
    # Row counts decrease along a path, so the nodes that satisfy min_split form a prefix.
    node_sizes = take_unchecked(tree["n_rows"], paths[:-1])
    n_splits = {
        n: (node_sizes >= n).sum(axis=0, dtype="u1")
        for n in {limit.min_split for limit in limits}
    }
    for total, (n_trees, depth, min_split) in zip(totals, limits, strict=True):
        if tree_id < n_trees:
            if (depth, min_split) not in probabilities:
                level = np.minimum(n_splits[min_split], depth, dtype=np.intp)
                leaves = paths.take(level * len(row_idx) + row_idx)
                probabilities[depth, min_split] = tree["good_share"].take(leaves)
            total += probabilities[depth, min_split]


def _trace_decision_paths(tree: _TreeArrays, values: np.ndarray) -> np.ndarray:
    """Return each row's node index at every level, until all rows have reached a leaf."""
    row_offsets = np.arange(len(values)) * values.shape[1]
    levels = [np.zeros(len(values), dtype=np.intp)]
    while True:
        node = levels[-1]
        value = take_unchecked(
            values, row_offsets + take_unchecked(tree["feature_index"], node)
        )
        goes_left = value <= take_unchecked(tree["threshold"], node)
        child = take_unchecked(tree["children"], 2 * node + goes_left).astype(
            np.intp, copy=False
        )
        if np.array_equal(child, node):
            return np.array(levels)
        levels.append(child)
