"""Serialize consecutive tree nodes into a single compressed table row.

A hyperparameter search produces many millions of nodes that are only used for traversal. Packing
reduces each to a few bytes and lets Spark process one row per subtree instead of one per node.
Nodes are in preorder, so a left child directly follows its parent, and a right child is stored as
an offset from its parent.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NODES_SCHEMA = (
    "tree int, node int, left_child int, right_child int, feature_index int, threshold double, "
    "n_rows bigint, good_share double, impurity_drop double"
)
# Scoring only needs the routes payload, not the impurity drops.
PACKED_SCHEMA = "n_nodes int, n_bytes int, routes binary, drops binary"
_ROUTE_DTYPES = {
    "threshold": np.dtype("f8"),
    "good_share": np.dtype("f8"),
    "n_rows": np.dtype("i8"),
    "feature_index": np.dtype("i4"),
    "distance": np.dtype("i4"),
}

# Pickle by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_nodes(nodes: Mapping[str, np.ndarray]) -> dict[str, int | bytes]:
    """Compress the columns of consecutive nodes into a ``PACKED_SCHEMA`` record."""
    columns = {**nodes, "distance": np.maximum(nodes["right_child"] - nodes["node"], 0)}
    buffer = b"".join(
        columns[name].astype(dtype).tobytes() for name, dtype in _ROUTE_DTYPES.items()
    )
    routes = pa.compress(buffer, "zstd", asbytes=True)
    impurity_drops = pa.compress(
        nodes["impurity_drop"].astype("f8").tobytes(), "zstd", asbytes=True
    )
    return {
        "n_nodes": len(nodes["node"]),
        "n_bytes": len(routes),
        "routes": routes,
        "drops": impurity_drops,
    }


def unpack_routes(records: Sequence[Mapping]) -> dict[str, np.ndarray]:
    """Decode the ``routes`` of consecutive packed rows into columns. Leaves have ``distance`` 0."""
    columns = {name: [] for name in _ROUTE_DTYPES}
    bytes_per_node = sum(dt.itemsize for dt in _ROUTE_DTYPES.values())
    for record in records:
        buffer = pa.decompress(
            record["routes"], record["n_nodes"] * bytes_per_node, "zstd"
        )
        offset = 0
        for name, dtype in _ROUTE_DTYPES.items():
            columns[name].append(
                np.frombuffer(buffer, dtype, record["n_nodes"], offset)
            )
            offset += record["n_nodes"] * dtype.itemsize
    return {name: np.concatenate(chunks) for name, chunks in columns.items()}


def unpack_node_table(packed_df: DataFrame) -> DataFrame:
    """Expand packed rows to one row per node. Each needs its ``tree`` and ``first`` node IDs."""
    schema = to_arrow_schema(StructType.fromDDL(NODES_SCHEMA))

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (record for batch in batches for record in batch.to_pylist()):
            nodes, node_ids = unpack_routes([record]), record["first"] + np.arange(
                record["n_nodes"]
            )
            nodes |= {
                "tree": np.full_like(node_ids, record["tree"]),
                "node": node_ids,
                "left_child": np.where(nodes["distance"] > 0, node_ids + 1, -1),
                "right_child": np.where(
                    nodes["distance"] > 0, node_ids + nodes["distance"], -1
                ),
                "impurity_drop": np.frombuffer(
                    pa.decompress(record["drops"], 8 * len(node_ids), "zstd")
                ),
            }
            columns = [
                pa.array(nodes[f.name], f.type, from_pandas=True) for f in schema
            ]
            yield pa.record_batch(columns, schema=schema)

    return packed_df.mapInArrow(unpack_batches, NODES_SCHEMA)
