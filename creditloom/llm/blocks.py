"""Partition a corpus into evenly sized blocks and compute global key counts.

Texts produce too many keys (such as shingles) to shuffle one row per key, and most occur only once.
Each block therefore pre-aggregates its keys and sends them in packed form, without positions, to
the tasks that own them. Owners respond only for duplicate keys. Even a hot key reaches its owner
at most once per block.

With very many blocks, an all-to-all exchange would produce tiny messages. In that case blocks and
owners are grouped, and one relay per pair of groups merges the requests and forwards the
responses. This adds two shuffles and produces the same counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    counts_to_offsets,
    pack_lists,
    concat_ranges,
    release_memory,
    row_sums,
    run_offsets,
    unpack_lists,
)

BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64
_MAX_DIRECT_BLOCKS = 50_000
_MAX_TASKS = 20_000
# A key's address is owner * 2 ** 32 + fingerprint. The "marks" column holds the fingerprints.
_COUNTS_SCHEMA = "owner int, block int, marks array<int>, counts array<long>"
_RELAYED_COUNTS_SCHEMA = "owner int, block int, marks array<long>, counts array<long>"


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned by id. All steps of a query reuse the same document shuffle.

    Each relay connects ``group`` blocks to ``group`` receivers. If it is 1, no relays are used.
    """

    rows: DataFrame
    count: int
    group: int

    @classmethod
    def deal(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Partition texts into blocks of about ``block_bytes``, or smaller to avoid idle cores."""
        n_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        n_blocks = max(
            df.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // block_bytes)
        )
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
        group_size = 1 if n_blocks <= _MAX_DIRECT_BLOCKS else math.isqrt(n_blocks)
        return cls(df.withColumn("block", block_id), n_blocks, group_size)

    def gather(self, df: DataFrame, key: str) -> GroupedData:
        """Repartition and group by a small integer key. With very many groups, some share a task."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(self.count, max(n_partitions, _MAX_TASKS))
        return df.repartitionById(n_tasks, key).groupBy(key)

    def gather_at_relays(self, messages_df: DataFrame, receiver: str) -> GroupedData:
        """Group messages by ``relay``, which serves a group of blocks and a group of receivers."""
        n_groups = -(-self.count // self.group)
        relay_id = F.expr(
            f"int({receiver} DIV {self.group} * {n_groups} + block DIV {self.group})"
        )
        return self.gather(messages_df.withColumn("relay", relay_id), "relay")

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup documents (sorted by doc_id) and messages by ``block``, then apply ``func``."""
        cogrouped = self.gather(self.rows, "block").cogroup(
            self.gather(messages_df, "block")
        )
        return cogrouped.applyInArrow(
            lambda docs, messages: func(_sort_by_doc_id(docs), messages), schema
        )

    def count_keys(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return global key counts as per-block messages, decoded by ``get_global_key_counts``.

        ``extract_keys`` maps a block, sorted by doc_id, to uniformly distributed uint64 keys.
        """
        n_owners, group_size = self.count, self.group

        def count_local_keys(docs: pa.Table) -> pa.Table:
            addresses = _keys_to_addresses(
                extract_keys(_sort_by_doc_id(docs)), n_owners
            )
            return _build_count_messages(
                docs["block"][0], *np.unique(addresses, return_counts=True), group_size
            )

        def aggregate_by_owner(tallies: DataFrame) -> DataFrame:
            return self.gather(tallies, "owner").applyInArrow(
                _answer_count_requests, _COUNTS_SCHEMA
            )

        blocks = self.gather(self.rows, "block")
        if group_size == 1:
            return aggregate_by_owner(
                blocks.applyInArrow(count_local_keys, _COUNTS_SCHEMA)
            )
        relays = self.gather_at_relays(
            blocks.applyInArrow(count_local_keys, _RELAYED_COUNTS_SCHEMA), "owner"
        )
        responses = self.gather(
            aggregate_by_owner(
                relays.applyInArrow(_merge_count_requests, _COUNTS_SCHEMA)
            ),
            "block",
        )
        return relays.cogroup(responses).applyInArrow(
            _relay_responses, _RELAYED_COUNTS_SCHEMA
        )


def get_global_key_counts(
    keys: np.ndarray, answers: pa.Table, n_blocks: int
) -> np.ndarray:
    """Return the corpus-wide count of each key in a block.

    Counts are never underestimated. A few keys in ten thousand collide on both owner and 32-bit
    fingerprint; these are overestimated by the same amount in every block.
    """
    return _lookup_counts(_keys_to_addresses(keys, n_blocks), answers)


def _sort_by_doc_id(docs: pa.Table) -> pa.Table:
    release_memory()
    return docs.sort_by("doc_id")


def _keys_to_addresses(keys: np.ndarray, n_owners: int) -> np.ndarray:
    return (keys % np.uint64(n_owners << 32)).view(np.int64)


def _decode_addresses(messages: pa.Table) -> np.ndarray:
    fingerprints, offsets = unpack_lists(messages["marks"])
    owners = np.repeat(messages["owner"].to_numpy().astype(np.int64), np.diff(offsets))
    return (owners << 32) + (
        fingerprints.view(np.uint32) if fingerprints.dtype == np.int32 else fingerprints
    )


def _lookup_counts(addresses: np.ndarray, answers: pa.Table) -> np.ndarray:
    duplicate_addresses = pa.array(_decode_addresses(answers))
    indices = pc.index_in(addresses, value_set=duplicate_addresses).fill_null(
        len(duplicate_addresses)
    )
    return np.append(unpack_lists(answers["counts"])[0], 1)[indices.to_numpy()]


def _build_count_messages(
    sender: pa.Scalar, addresses: np.ndarray, counts: np.ndarray, group: int
) -> pa.Table:
    """Pack ascending addresses into one message per owner group, keyed by its first owner."""
    owners = (addresses >> 32) // group * group
    offsets = run_offsets(owners)
    fingerprints = (addresses - (owners << 32)).astype(
        np.int32 if group == 1 else np.int64
    )
    # Sort locally duplicated keys first; only they need an explicit count.
    order = np.argsort(2 * owners + (counts == 1), kind="stable")
    return pa.table(
        {
            "owner": owners[offsets[:-1]].astype(np.int32),
            "block": pa.repeat(sender, len(offsets) - 1),
            "marks": pack_lists(fingerprints[order], offsets),
            "counts": pack_lists(
                counts[counts > 1], counts_to_offsets(counts > 1)[offsets]
            ),
        }
    )


def _sum_counts(tallies: pa.Table) -> np.ndarray:
    """Return each fingerprint's total count across all messages to one owner, in input order."""
    fingerprints, offsets = unpack_lists(tallies["marks"])
    explicit_counts, count_offsets = unpack_lists(tallies["counts"])
    counts = np.ones(len(fingerprints), np.int64)
    counts[concat_ranges(offsets[:-1], np.diff(count_offsets))] = explicit_counts
    order = np.argsort(fingerprints)
    key_offsets = run_offsets(fingerprints[order])
    counts[order] = np.repeat(
        row_sums(counts[order], key_offsets), np.diff(key_offsets)
    )
    return counts


def _build_responses(tallies: pa.Table, totals: np.ndarray) -> pa.Table:
    fingerprints, offsets = unpack_lists(tallies["marks"])
    is_duplicate = totals > 1
    offsets = counts_to_offsets(is_duplicate)[offsets]
    responses = {
        "owner": tallies["owner"],
        "block": tallies["block"],
        "marks": pack_lists(fingerprints[is_duplicate], offsets),
        "counts": pack_lists(totals[is_duplicate], offsets),
    }
    return pa.table(responses).filter(np.diff(offsets) > 0)


def _answer_count_requests(tallies: pa.Table) -> pa.Table:
    return _build_responses(tallies, _sum_counts(tallies))


def _merge_count_requests(tallies: pa.Table) -> pa.Table:
    addresses, first_indices = np.unique(_decode_addresses(tallies), return_index=True)
    return _build_count_messages(
        tallies["relay"][0], addresses, _sum_counts(tallies)[first_indices], group=1
    )


def _relay_responses(tallies: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        tallies, _lookup_counts(_decode_addresses(tallies), answers)
    )
