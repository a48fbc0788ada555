"""NumPy views of Arrow columns. Ragged arrays are represented as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[offsets] = True
    distinct_indices = np.flatnonzero(is_run_start[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def unpack_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column, which must not contain nulls."""
    return pc.list_flatten(column).to_numpy(), counts_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def release_memory() -> None:
    """Release unused Arrow memory to the OS so reused workers do not retain it between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``n_bytes`` of ``text`` each to bound memory usage."""
    for batch in batches:
        release_memory()
        offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for row_slice in slices_by_size(offsets, n_bytes):
            yield batch[row_slice]
    release_memory()


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte flagged in ``split_mask`` and dictionary-encode the segments.

    Return the distinct segments, followed by each text's dictionary indices as a ragged array.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = pack_bytes(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
