"""Vectorized word splitting and 64-bit hashing of words and word shingles."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import (
    ODD_MULTIPLIER,
    run_start_mask,
    sliding_uint64,
    splitmix64,
    counts_to_offsets,
    pack_bytes,
    concat_ranges,
    row_sums,
    unpack_bytes,
)

# Matches digits, lowercase letters and all non-ASCII characters.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Matches everything except ASCII whitespace.
NON_BLANK = r"[^\x20\x09-\x0D]"
# Sized so that the working arrays for one batch fit in the CPU cache.
WORD_BATCH_BYTES = 1 << 19


def build_byte_class_table(*char_classes: str) -> bytes:
    """Map each byte to the 1-based index of its first matching character class, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(char_classes, 1)
                if re.match(pattern, chr(byte))
            ),
            0,
        )
        for byte in range(256)
    )


class Words(NamedTuple):
    """Ordered word spans for a batch of texts. The words of text i start at ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
            return splitmix64(
                (windows[starts] << unused_bits)
                + lengths.view(np.uint64) * ODD_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_hashes = hash_blocks(
            self.starts[word_indices] + block_offsets,
            self.lengths[word_indices] - block_offsets,
        )
        hashes[long_word_indices] += row_sums(
            extra_hashes, counts_to_offsets(n_extra_blocks)
        )
        return hashes

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        lengths = self.lengths[indices]
        return pack_bytes(
            self.data[concat_ranges(self.starts[indices], lengths)],
            counts_to_offsets(lengths),
        )


def split_words(texts: pa.Array | pa.ChunkedArray, byte_class_table: bytes) -> Words:
    """Lowercase A-Z and split texts into maximal runs of bytes with the same nonzero class."""
    raw, offsets = unpack_bytes(texts)
    lowercased = raw.tobytes().lower()
    class_ids = np.frombuffer(lowercased.translate(byte_class_table) + b"\0", np.uint8)
    is_boundary = run_start_mask(class_ids)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries] != 0)
    starts = boundaries[word_runs]
    data = np.frombuffer(lowercased, np.uint8)
    return Words(
        data,
        starts,
        boundaries[word_runs + 1] - starts,
        np.searchsorted(starts, offsets),
    )


def hash_shingles(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    shingle_size: int,
    keep_short: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ordered hashes of each text's ``shingle_size``-word shingles and their offsets.

    With ``keep_short``, a non-empty text with fewer words than that produces a single shingle.
    A text with no words never produces one.
    """
    n_words = np.diff(offsets)
    rolling_hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(shingle_size):
        shifted_hashes = np.roll(word_hashes, -shift)
        n_past_end = np.minimum(n_words, shift)
        shifted_hashes[concat_ranges(offsets[1:] - n_past_end, n_past_end)] = 0
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes += shifted_hashes
    n_shingles = np.maximum(n_words - shingle_size + 1, (n_words > 0) & keep_short)
    return splitmix64(
        rolling_hashes[concat_ranges(offsets[:-1], n_shingles)]
    ), counts_to_offsets(n_shingles)
