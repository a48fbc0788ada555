"""Minimizer-based suffix sampling, sufficient to find every repeated byte window.

A window's anchor is the position of its minimizer: the seed (a substring of about half the window
length) with the lowest hash. This depends only on the window's bytes, so equal windows select the
same position and adjacent windows usually share an anchor. A span is a run of windows with the same
anchor. It is represented by the suffix at the anchor plus the few preceding bytes (left context).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.arrays import (
    ODD_MULTIPLIER,
    run_start_mask,
    sliding_uint64,
    splitmix64,
    concat_ranges,
)

_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)


def seed_length(window: int) -> int:
    """Return the seed length. Longer seeds give fewer chance matches, shorter ones fewer spans."""
    return max(8, window // 2 - 1)


class WindowSpans(NamedTuple):
    """Spans of ``count`` windows starting at byte ``first`` and anchored at ``first + lead``."""

    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray

    def take(self, rows: np.ndarray | slice) -> WindowSpans:
        """Return the spans selected by an index array, boolean mask or slice."""
        return WindowSpans(*(column[rows] for column in self))

    def single_windows(self) -> WindowSpans:
        """Explode into one span per window, each anchored at its first byte."""
        first = concat_ranges(self.first, self.count).astype(np.int32)
        return WindowSpans(
            first, np.ones(len(first), np.int16), np.zeros(len(first), np.int16)
        )

    def suffix_lengths(self, window: int) -> np.ndarray:
        """Return the number of bytes from each span's anchor to the end of its last window."""
        return self.count - self.lead + (window - 1)

    def spell(self, data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's suffix and reversed left context as zero-padded byte matrices."""
        max_lead = window - seed_length(window)
        contexts = sliding_window_view(
            np.pad(data, (max_lead, window)), max_lead + window
        )
        left_context, suffixes = np.hsplit(contexts[self.first + self.lead], [max_lead])
        column = np.arange(window, dtype=np.int16)
        return (
            suffixes * (column < self.suffix_lengths(window)[:, None]),
            left_context[:, ::-1] * (column[:max_lead] < self.lead[:, None]),
        )


def find_window_spans(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[WindowSpans, np.ndarray]:
    """Return spans that cover every window within a text exactly once, and their seed hashes."""
    lengths = np.diff(offsets)
    n_invalid_starts = np.minimum(lengths, window - 1)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[concat_ranges(offsets[1:] - n_invalid_starts, n_invalid_starts)] = (
        False
    )
    words64 = sliding_uint64(data)

    dtypes = (np.int32, np.int16, np.int16, np.uint64)
    batches = [[np.empty(0, dtype) for dtype in dtypes]]
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        end = min(start + _WINDOWS_PER_STEP, len(data) - window + 1)
        seeds = _seed_hashes(words64[start : end + window - 8], seed_length(window))
        anchors = _minimizer_positions(seeds, end - start)
        valid = is_valid_start[start:end]
        run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(valid))
        first = run_starts[valid[run_starts]]
        count = np.diff(run_starts, append=end - start)[valid[run_starts]]
        columns = (
            start + first,
            count,
            anchors[first] - first,
            splitmix64(seeds[anchors[first]]),
        )
        batches.append(
            [
                column.astype(dtype)
                for column, dtype in zip(columns, dtypes, strict=True)
            ]
        )
    *span_columns, hashes = (
        np.concatenate(chunks) for chunks in zip(*batches, strict=True)
    )
    return WindowSpans(*span_columns), hashes


def _seed_hashes(words64: np.ndarray, seed_size: int) -> np.ndarray:
    mixed = words64 * ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    hashes = np.zeros(len(words64) - seed_size + 8, np.uint64)
    for offset in (*range(0, seed_size - 8, 8), seed_size - 8):
        hashes += mixed[offset : offset + len(hashes)]
        hashes *= ODD_MULTIPLIER
    return hashes


def _minimizer_positions(seeds: np.ndarray, n_windows: int) -> np.ndarray:
    """Compute a sliding argmin by doubling, packing positions in the low bits so ties go left."""
    minima = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
    while len(minima) > n_windows:
        step = min(len(seeds) - len(minima) + 1, len(minima) - n_windows)
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & _POSITION_MASK).view(np.int64)
