"""Size-balanced sharding with a k-d tree, where each shard covers one box of the metadata space.

The tree is built level by level. Each node is split along its widest dimension at the byte-weighted
median, or at the corresponding quantile if it must produce an odd number of shards. The exact
medians for a whole level are computed together by iteratively refining pre-aggregated histograms,
so no task has to hold an entire node. Ties between documents with equal coordinates are broken by a
hash, which allows a source larger than one shard to be split.

Only built-in DataFrame operations are used, and the texts are read once and never shuffled. Each
node's histogram has a fixed number of buckets, and only a few values per node reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from creditloom.llm.corpus import deduplicate_by_id, to_utf8_bytes
from creditloom.operators.ordering import add_row_numbers
from creditloom.operators.small import create_local_table
from creditloom.sources.scratch import materialize, store_result

ROW_OVERHEAD_BYTES = 8
_COORDINATE_BITS = 22
_TIE_BITS = 40
_BUCKETS = 4096
_WHOLE_GROUP_SHARE = 0.01
_SPLIT_KEY_SQL = f"shiftleft(coordinates[dimension], {_TIE_BITS}) + tie"


class _SplitSearch(NamedTuple):
    """Search state for a node: its split is ``goal`` bytes into the keys ``low`` to ``high``."""

    shard: int
    dimension: int
    low: int
    high: int
    goal: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document a shard and a zero-based slot within it, ordered by doc_id.

    Returns doc_id, size, text_crc32, shard and slot. Pass either ``n_shards`` or ``target_bytes``
    per shard. A document's size is its UTF-8 byte length plus 8. Numeric and temporal dimensions
    are min-max scaled; other dimensions are treated as categorical and hashed. Null and non-finite
    values map to the lowest coordinate.

    Identical texts share a shard unless their total size exceeds both the largest document and 1%
    of a shard. Shard sizes differ from the mean by at most the greater of those two, so shards may
    be empty if documents are very few or very large. Null texts have zero bytes and checksum 0.
    Rows with a null id are dropped, and duplicate ids are counted once.
    """
    if (n_shards is None) == (target_bytes is None) or (
        n_shards or target_bytes or 0
    ) < 1:
        raise ValueError("give either a positive n_shards or a positive target_bytes")
    if not dimensions:
        raise ValueError("name at least one dimension")

    def build_assignment() -> DataFrame:
        text = to_utf8_bytes(text_column)
        types = [field.dataType for field in docs.select(*dimensions).schema]
        doc_stats = deduplicate_by_id(docs, id_column, text_column).select(
            F.col(id_column).cast("long").alias("doc_id"),
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
            F.array(*map(_as_number, dimensions, types)).alias("values"),
        )
        doc_stats = materialize(doc_stats, "sizes")
        total_bytes, max_doc_bytes = (
            doc_stats.agg(F.sum("size"), F.max("size")).fillna(0).first()
        )
        shard_count = n_shards or max(1, -(-total_bytes // target_bytes))
        points = _map_to_grid(
            doc_stats,
            len(dimensions),
            max(max_doc_bytes, _WHOLE_GROUP_SHARE * total_bytes / shard_count),
        )

        # Maps each node, identified by its first shard id, to the number of shards it covers.
        nodes = {0: shard_count}
        while total_bytes and len(nodes) < shard_count:
            points = _split_level(materialize(points, "level"), nodes, total_bytes)
            for first_shard, n in list(nodes.items()):
                nodes.update({first_shard: n // 2, first_shard + n // 2: n - n // 2})
        assigned = points.select("doc_id", "size", "text_crc32", "shard")
        numbered = add_row_numbers(assigned, ["shard"], [F.col("doc_id")], "slot")
        return numbered.withColumn("slot", F.col("slot") - 1)

    return store_result(docs.sparkSession, "shards", build_assignment)


def write_shards(
    docs: DataFrame,
    assignment: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write Parquet partitioned by shard and sorted by slot, replacing columns of those names."""
    shard_slots = assignment.select(F.col("doc_id").alias(id_column), "shard", "slot")
    docs = deduplicate_by_id(docs, id_column, text_column)
    assigned = docs.drop("shard", "slot").join(shard_slots, id_column)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _as_number(name: str, kind: DataType) -> Column:
    if isinstance(kind, DateType | TimestampType | TimestampNTZType):
        return F.col(name).cast("timestamp").cast("double")
    if isinstance(kind, NumericType):
        number = F.col(name).cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    return F.when(F.col(name).isNotNull(), F.hash(name).cast("double"))


def _map_to_grid(
    doc_stats: DataFrame, n_dimensions: int, max_group_bytes: float
) -> DataFrame:
    """Quantize rows to a grid, co-locating small duplicate groups with their lowest doc_id."""
    values = [F.col("values")[dimension] for dimension in range(n_dimensions)]
    extents = doc_stats.agg(
        *[F.array(F.min(value), F.max(value)) for value in values]
    ).first()
    normalized = [
        F.try_divide(value - (low or 0.0), F.lit((high or 0.0) - (low or 0.0)))
        for value, (low, high) in zip(values, extents, strict=True)
    ]
    grid = [
        F.floor(F.coalesce(value, F.lit(0)) * (2**_COORDINATE_BITS - 1))
        for value in normalized
    ]

    doc_values = F.struct("doc_id", "values")
    groups = doc_stats.groupBy("content").agg(
        F.min(doc_values).alias("leader"),
        F.count("*").alias("n"),
        F.sum("size").alias("weight"),
    )
    small_groups = groups.filter(
        (F.col("n") > 1) & (F.col("weight") <= max_group_bytes)
    )
    joined = doc_stats.join(
        materialize(small_groups.select("content", "leader"), "groups"),
        "content",
        "left",
    )
    representative = F.coalesce("leader", doc_values)
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64(representative["doc_id"]), 64 - _TIE_BITS
    )
    return joined.withColumns(
        {"tie": tiebreaker, "values": representative["values"]}
    ).select(
        *("doc_id", "size", "text_crc32", "tie"),
        F.array(*grid).alias("coordinates"),
        F.lit(0).alias("shard"),
    )


def _split_level(
    points: DataFrame, nodes: dict[int, int], total_bytes: int
) -> DataFrame:
    """Split every multi-shard node, assigning rows above the split key to a new node."""
    boxes = (
        points.select(
            "shard", "size", F.posexplode("coordinates").alias("dimension", "at")
        )
        .groupBy("shard", "dimension")
        .agg(
            F.sum("size").alias("weight"),
            F.min("at").alias("low"),
            F.max("at").alias("high"),
        )
        .collect()
    )
    by_width = sorted(
        boxes, key=lambda box: (box.shard, box.high - box.low, -box.dimension)
    )
    widest_by_node = {box.shard: box for box in by_width}

    # Targets are relative to the start of the whole tree, so errors do not accumulate over levels.
    searches = []
    preceding_bytes = 0
    n_shards = sum(nodes.values())
    for shard, dimension, weight, low, high in widest_by_node.values():
        if nodes[shard] > 1:
            target = (
                total_bytes * (shard + nodes[shard] // 2) // n_shards - preceding_bytes
            )
            key_range = (low << _TIE_BITS, (high + 1 << _TIE_BITS) - 1)
            searches.append(
                _SplitSearch(shard, dimension, *key_range, min(max(target, 1), weight))
            )
        preceding_bytes += weight

    rows = [
        (*split, split[0] + nodes[split[0]] // 2)
        for split in _find_weighted_splits(points, searches)
    ]
    splits = create_local_table(
        points.sparkSession, rows, "shard int, dimension int, cut long, upper int"
    )
    new_shard = F.expr(f"if({_SPLIT_KEY_SQL} > cut, upper, shard)")
    reassigned = points.join(F.broadcast(splits), "shard", "left").withColumn(
        "shard", new_shard
    )
    return reassigned.select(*points.columns)


def _find_weighted_splits(
    points: DataFrame, searches: list[_SplitSearch]
) -> list[tuple[int, int, int]]:
    """Return (shard, dimension, split key) per node, using the key closest to its byte target."""
    splits = []
    while searches:
        schema = "shard int, dimension int, low long, high long, goal long"
        buckets = (
            points.join(
                F.broadcast(create_local_table(points.sparkSession, searches, schema)),
                "shard",
            )
            .withColumn("key", F.expr(_SPLIT_KEY_SQL))
            .filter("key BETWEEN low AND high")
            .withColumn(
                "bucket", F.expr(f"(key - low) DIV ((high - low) DIV {_BUCKETS} + 1)")
            )
            .groupBy("shard", "dimension", "goal", "bucket")
            .agg(
                *map(
                    F.expr,
                    ("min(key) AS low", "max(key) AS high", "sum(size) AS weight"),
                )
            )
        )
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy("shard").orderBy("bucket")
        )
        rebased = buckets.withColumn(
            "goal", F.col("goal") - cumulative_weight + F.col("weight")
        )
        target_buckets = rebased.filter("goal BETWEEN 1 AND weight").select(
            *_SplitSearch._fields, "weight"
        )
        searches = []
        for row in target_buckets.collect():
            if row.low < row.high:
                searches.append(_SplitSearch(*row[:-1]))
            else:
                splits.append(
                    (row.shard, row.dimension, row.low - (2 * row.goal < row.weight))
                )
    return splits
