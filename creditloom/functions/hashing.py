"""Hash expressions for deterministic sampling and for fingerprinting rows and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numeric import to_wide_decimal


def seeded_hash(key: Column, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash that depends only on the key and seed.

    Unlike ``rand``, it is deterministic across repartitioning and task retries. The hash is a
    bijection on 64-bit integers, so distinct integer keys never collide.
    """
    return F.xxhash64(F.lit(seed).cast("long"), key)


def row_hash(columns: Sequence[Column], seed: int = 0) -> Column:
    """Return a 64-bit row hash that is sensitive to the position of nulls."""
    return F.xxhash64(
        F.lit(seed), *[part for col in columns for part in (F.isnull(col), col)]
    )


def content_fingerprint(columns: Sequence[Column], context: str = "") -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent fingerprint.

    Two independent row hashes are summed exactly, so partial sums merge in any order and
    duplicate rows do not cancel out. ``context``, such as a schema, is included in the hash.
    """
    hash_sums = [F.sum(to_wide_decimal(row_hash(columns, seed))) for seed in (1, 2)]
    parts = [part.cast("string") for part in (F.lit(context), F.count("*"), *hash_sums)]
    return F.sha2(F.concat_ws("|", *parts), 256)
