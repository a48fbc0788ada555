"""Exact selection of the k-th smallest key in each group, without sorting the table.

Each pass builds an equal-width histogram of a key range and keeps only the buckets that contain
a target rank. Buckets are pre-aggregated in every task, so the input rows are never shuffled. Each
pass narrows a range about 4,000-fold: a trillion uniformly distributed keys take three passes.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from creditloom.functions.expressions import nested_literal
from creditloom.functions.sql_text import double_sql
from creditloom.operators.small import collect_small

BUCKETS_PER_PASS = 4096
# A range with at most this many rows is resolved by sorting its keys.
MAX_ORDERED_ROWS = 200_000

Group = tuple
Key = int | float


@dataclass(frozen=True)
class _KeyRange:
    """A group's keys in ``[low, high]``, where the lowest key has rank ``first_rank``."""

    group: Group
    low: Key
    high: Key
    n_rows: int
    first_rank: int
    wanted: tuple[int, ...]


class OrderStatistics:
    """Finds numeric keys by rank within a small number of groups, such as classes or columns.

    Ranks are zero-based and exclude null and NaN keys. ``weight`` is a frequency weight: a row
    counts as that many equal keys. ``sizes`` holds the number of keys in each group.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        key: Column,
        weight: Column | None = None,
    ) -> None:
        weight = F.lit(1) if weight is None else weight
        self._by = list(by)
        keys = df.select(*by, key.alias("_key"), weight.alias("_weight"))
        self._keys = keys.dropna(subset="_key")
        extents = collect_small(
            self._keys.groupBy(*by).agg(*_range_aggregates()), "groups to rank in"
        )
        self._extents = {tuple(row[: len(by)]): row for row in extents if row["_rows"]}
        self.sizes: dict[Group, int] = {
            g: row["_size"] for g, row in self._extents.items()
        }

    def keys_at(
        self, ranks: Mapping[Group, Iterable[int]]
    ) -> dict[Group, dict[int, Key]]:
        """Return the key at each requested rank for each group."""
        ranges = []
        for group, group_ranks in ranks.items():
            extent, targets = self._extents[group], tuple(set(group_ranks))
            if not all(0 <= rank < extent["_size"] for rank in targets):
                raise ValueError(
                    f"group {group} has {extent['_size']} keys, not ranks {targets}"
                )
            if targets:
                low, high = extent["_low"], extent["_high"]
                ranges.append(_KeyRange(group, low, high, extent["_rows"], 0, targets))

        result: dict[Group, dict[int, Key]] = {group: {} for group in ranks}
        while ranges:
            for resolved in (r for r in ranges if r.low == r.high):
                result[resolved.group].update(
                    dict.fromkeys(resolved.wanted, resolved.low)
                )
            ranges = self._narrow([r for r in ranges if r.low != r.high])
        return result

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> dict[Group, tuple[float, ...]]:
        """Return each group's quantiles, linearly interpolated at rank ``(size - 1) * p``."""
        positions = {
            g: [(size - 1) * p for p in probabilities] for g, size in self.sizes.items()
        }
        keys = self.keys_at(
            {
                g: [*map(math.floor, ranks), *map(math.ceil, ranks)]
                for g, ranks in positions.items()
            }
        )
        return {
            g: tuple(_interpolate(keys[g], r) for r in ranks)
            for g, ranks in positions.items()
        }

    def _narrow(self, ranges: list[_KeyRange]) -> list[_KeyRange]:
        """Split each range into buckets and return those that contain a target rank."""
        if not ranges:
            return []
        buckets = (
            self._keys_within(ranges)
            .groupBy("_range", _bucket())
            .agg(*_range_aggregates())
        )
        offsets = [[rank - r.first_rank for rank in r.wanted] for r in ranges]
        cumulative_size = F.sum("_size").over(
            Window.partitionBy("_range").orderBy("_low")
        )
        target_buckets = (
            buckets.withColumn("_start", cumulative_size - F.col("_size"))
            .withColumn(
                "_wanted",
                nested_literal(offsets, "array<array<bigint>>")[F.col("_range")],
            )
            .filter("exists(_wanted, rank -> rank >= _start AND rank < _start + _size)")
            .drop("_wanted")
        )

        narrowed = []
        # Each target rank falls in one bucket, which bounds the number of rows collected.
        for row in target_buckets.collect():
            parent = ranges[row["_range"]]
            start = parent.first_rank + row["_start"]
            targets = tuple(
                rank for rank in parent.wanted if start <= rank < start + row["_size"]
            )
            low, high = row["_low"], row["_high"]
            narrowed.append(
                _KeyRange(parent.group, low, high, row["_rows"], start, targets)
            )
        return narrowed

    def _keys_within(self, ranges: list[_KeyRange]) -> DataFrame:
        """Return the keys within the given ranges, each with its range's index and bounds."""
        bounds_by_group = defaultdict(list)
        for index, r in enumerate(ranges):
            is_small = r.n_rows <= MAX_ORDERED_ROWS
            bounds = {
                "_range": index,
                "_is_short": is_small,
                "_from": r.low,
                "_to": r.high,
            }
            bounds_by_group[r.group].append(bounds)

        schema = self._keys.schema
        group_type = StructType([schema[name] for name in self._by])
        bounds_type = StructType().add("_range", "integer").add("_is_short", "boolean")
        bounds_type.add("_from", schema["_key"].dataType).add(
            "_to", schema["_key"].dataType
        )

        groups = [dict(zip(self._by, group, strict=True)) for group in bounds_by_group]
        group_pos = F.array_position(
            nested_literal(groups, ArrayType(group_type)), F.struct(*self._by)
        )
        all_bounds = nested_literal(
            list(bounds_by_group.values()), ArrayType(ArrayType(bounds_type))
        )
        bounded_df = self._keys.select(
            "*", F.inline(F.get(all_bounds, group_pos.cast("int") - 1))
        )
        return bounded_df.filter("_key >= _from AND _key <= _to")


def _range_aggregates() -> list[Column]:
    return [
        F.min("_key").alias("_low"),
        F.max("_key").alias("_high"),
        F.count("*").alias("_rows"),
        F.sum("_weight").alias("_size"),
    ]


def _bucket() -> Column:
    """Return a bucket id that is non-decreasing in the key. Small ranges use one bucket per key."""
    # Clamp and halve the values so that differences stay finite, even between -inf and +inf.
    limit = double_sql(sys.float_info.max)
    key, low, high = (
        f"greatest(least({name}, {limit}), -{limit}) / 2"
        for name in ("_key", "_from", "_to")
    )
    bucket_sql = (
        f"floor(try_divide({key} - {low}, {high} - {low}) * {BUCKETS_PER_PASS})"
    )
    return F.expr(f"coalesce(if(_is_short, NULL, {bucket_sql}), _key) AS _bucket")


def _interpolate(keys: Mapping[int, Key], position: float) -> float:
    lower = keys[math.floor(position)]
    upper = keys[math.ceil(position)]
    fraction = position - math.floor(position)
    return float(lower) if lower == upper else lower * (1 - fraction) + upper * fraction
