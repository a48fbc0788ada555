"""Partition sorted suffixes into front-coded runs for the shuffle, and merge them afterwards.

Each run is one row, routed to the task that merges its partition (``part``) of the suffix array.
With very many partitions, each block-to-partition run would hold only a single suffix. In that case
a block sends one run per group of partitions to a relay task, which merges runs from many blocks
and repartitions them. This is the multi-level sort of Kurpicz, Mehnert, Sanders and Schimek,
"Scalable distributed string sorting" (2024).
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from creditloom.llm.arrays import (
    counts_to_offsets,
    pack_bytes,
    pack_lists,
    run_offsets,
    unpack_bytes,
    unpack_lists,
)
from creditloom.llm.string_runs import front_code, front_decode, merge_runs
from creditloom.llm.suffix_sampling import WindowSpans, seed_length

RUNS_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("doc_id", pa.list_(pa.int64())),
        *[(name, pa.list_(pa.int32())) for name in ("parts", "blocks", "first")],
        *[
            (name, pa.binary())
            for name in ("count", "lead", "shared", "tails", "before")
        ],
    ]
)


class Suffixes(NamedTuple):
    """Columnar suffix metadata: target partition, source location and preceding bytes."""

    part: np.ndarray
    block: np.ndarray
    doc_id: np.ndarray
    before: np.ndarray
    stretches: WindowSpans

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given indices."""
        *columns, spans = self
        return Suffixes(*(column[indices] for column in columns), spans.take(indices))


def partition_suffixes(
    suffixes: Suffixes, strings: np.ndarray, group: int = 1
) -> pa.Table:
    """Encode sorted suffixes as one run per ``group`` partitions, keyed by the first partition."""
    order = np.argsort(suffixes.part // group, kind="stable")
    partition_ids, block_ids, doc_ids, left_context, spans = suffixes.take(order)
    offsets = run_offsets(partition_ids // group)
    lengths = spans.suffix_lengths(strings.shape[1])
    lcps, tails, tail_sizes = front_code(strings[order], lengths, offsets)
    left_context = left_context[np.arange(left_context.shape[1]) < spans.lead[:, None]]
    columns = {
        "part": partition_ids[offsets[:-1]] // group * group,
        "doc_id": pack_lists(doc_ids, offsets),
        "parts": pack_lists(partition_ids, offsets),
        "blocks": pack_lists(block_ids, offsets),
        "first": pack_lists(spans.first, offsets),
        "count": pack_bytes(spans.count.astype(np.uint8), offsets),
        "lead": pack_bytes(spans.lead.astype(np.uint8), offsets),
        "shared": pack_bytes(lcps.astype(np.uint8), offsets),
        "tails": _compress(tails, counts_to_offsets(tail_sizes)[offsets]),
        "before": _compress(left_context, counts_to_offsets(spans.lead)[offsets]),
    }
    return pa.table(columns, schema=RUNS_SCHEMA)


def merge_suffixes(runs: pa.Table, window: int) -> tuple[Suffixes, np.ndarray]:
    """Merge runs, returning the sorted suffixes and their longest common prefix (LCP) array."""
    suffixes = _unpack(runs, window)
    order, lcps = _merge(runs, suffixes.stretches.suffix_lengths(window), window)
    return suffixes.take(order), lcps


def relay_suffixes(runs: pa.Table, window: int) -> pa.Table:
    """Merge multi-partition runs and split the result into one run per partition.

    Ties between equal suffixes are broken by origin, not arrival, so retries are deterministic.
    """
    origins = [
        pc.list_element(runs[name], 0).to_numpy() for name in ("first", "blocks")
    ]
    runs = runs.take(np.lexsort(origins))
    suffixes = _unpack(runs, window)
    lengths = suffixes.stretches.suffix_lengths(window)
    order, _ = _merge(runs, lengths, window)
    strings = front_decode(
        _sizes(runs, "shared"), _decompress(runs["tails"]), lengths, window
    )
    return partition_suffixes(suffixes.take(order), strings[order])


def _compress(text: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each run with zstd; text fragments have too few long repeats for the shuffle codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(text[start:end]) for start, end in pairwise(offsets.tolist())]


def _decompress(frames: pa.ChunkedArray) -> np.ndarray:
    texts = map(zstandard.ZstdDecompressor().decompress, frames.to_pylist())
    return np.frombuffer(b"".join(texts), np.uint8)


def _sizes(runs: pa.Table, column: str) -> np.ndarray:
    return unpack_bytes(runs[column])[0].astype(np.int16)


def _unpack(runs: pa.Table, window: int) -> Suffixes:
    partition_ids, block_ids, doc_ids, starts = (
        unpack_lists(runs[name])[0] for name in ("parts", "blocks", "doc_id", "first")
    )
    spans = WindowSpans(starts, _sizes(runs, "count"), _sizes(runs, "lead"))
    left_context = np.zeros((len(starts), window - seed_length(window)), np.uint8)
    left_context[np.arange(left_context.shape[1]) < spans.lead[:, None]] = _decompress(
        runs["before"]
    )
    return Suffixes(partition_ids, block_ids, doc_ids, left_context, spans)


def _merge(
    runs: pa.Table, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    lcps = _sizes(runs, "shared")
    tails = _decompress(runs["tails"]).tobytes()
    tail_offsets = counts_to_offsets(np.maximum(lengths - lcps, 0))
    offsets = unpack_lists(runs["first"])[1]
    return merge_runs(
        lcps.tolist(), tails, tail_offsets.tolist(), offsets.tolist(), window
    )
