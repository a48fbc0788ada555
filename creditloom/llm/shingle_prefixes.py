"""Adaptive prefix filtering over each document's shingle set, ordered by ascending frequency.

If two sets must have ``o`` shingles in common, the first ``m`` of those lie within the first
``size - o + m`` shingles of both. A prefix extended by ``m - 1`` shingles can therefore require
``m`` matches, which scans longer posting lists but leaves fewer candidate pairs to verify. The
trade-off is made per document, following Wang, Li and Feng, "Can we beat the prefix filtering?"
(2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    distinct_per_row,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    row_sums,
    split_text_batches,
)
from creditloom.llm.blocks import BLOCK_BYTES, DocumentBlocks, get_global_key_counts
from creditloom.llm.words import (
    NON_BLANK,
    WORD_BATCH_BYTES,
    build_byte_class_table,
    hash_shingles,
    split_words,
)

# Cost of verifying one shingle of a candidate pair, relative to joining one pair of postings.
_VERIFICATION_COST = 0.1
_PROFILES_SCHEMA = (
    "doc_id long, size long, set_key binary, matches long, prefix array<long>, "
    "frequencies array<long>, shared array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join and partitioning settings. Only the first two fields affect results.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. The prefix filter requires up to ``max_matches`` shared shingles, and
    posting lists are joined in tiles of about ``tile_rows`` by ``tile_rows`` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 6
    tile_rows: int = 256
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (
            min(self.shingle_words, self.max_matches, self.tile_rows, self.block_bytes)
            < 1
        ):
            raise ValueError("sizes must be at least 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def profile_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set ``size``, 128-bit ``set_key`` and similarity join inputs.

    ``shared`` lists the shingles that also occur in other documents, rarest first. Unique shingles
    sort before them and are only counted. ``prefix`` is the start of that list, ``frequencies``
    holds its document frequencies, and ``matches`` is the required prefix overlap. The lists are
    empty for documents with too few shared shingles to reach the threshold.
    """
    blocks = DocumentBlocks.deal(texts, similarity.block_bytes)
    frequencies = blocks.count_keys(
        lambda docs: _shingle_sets(docs, similarity.shingle_words)[0]
    )
    return blocks.receive(
        frequencies, partial(_profile_block, similarity, blocks.count), _PROFILES_SCHEMA
    )


def choose_match_counts(
    frequencies: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Choose each document's lowest-cost match count, given its frequencies in ascending order.

    Each prefix shingle joins with one posting per other document that contains it. A candidate
    needs ``m`` such postings, which bounds the candidate count, and extending the prefix never adds
    candidates. The estimate assumes candidates of the same size as the document, for which the
    positional filter truncates the prefix. This keeps avoidable frequent shingles out of prefixes.
    """
    ratio = similarity.ratio
    n_shared = np.diff(offsets)[:, None]
    match_counts = np.arange(1, similarity.max_matches + 1)
    same_size_overlap = _ceil_fraction(sizes, 2 * ratio / (1 + ratio))
    lengths = np.clip(n_shared - same_size_overlap[:, None] + match_counts, 0, n_shared)
    cum_postings = counts_to_offsets(frequencies - 1)
    n_postings = (
        cum_postings[offsets[:-1, None] + lengths] - cum_postings[offsets[:-1, None]]
    )
    n_candidates = np.minimum.accumulate(n_postings // match_counts, axis=1)
    cost = n_postings + _VERIFICATION_COST * n_shared * n_candidates
    return 1 + np.where(
        match_counts <= _ceil_fraction(sizes, ratio)[:, None], cost, np.inf
    ).argmin(axis=1)


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _shingle_sets(docs: pa.Table, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    byte_classes = build_byte_class_table(NON_BLANK)
    shingles = []
    sizes = []
    for batch in split_text_batches(docs.to_batches(), WORD_BATCH_BYTES):
        words = split_words(batch["text"], byte_classes)
        hashed_shingles = hash_shingles(
            words.hashes(), words.offsets, shingle_words, keep_short=True
        )
        distinct, offsets = distinct_per_row(*hashed_shingles)
        shingles.append(distinct)
        sizes.append(np.diff(offsets))
    return np.concatenate(shingles), counts_to_offsets(np.concatenate(sizes))


def _profile_block(
    similarity: SimilarityConfig, n_blocks: int, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    shingles, offsets = _shingle_sets(docs, similarity.shingle_words)
    size = np.diff(offsets)
    frequency = get_global_key_counts(shingles, answers, n_blocks)
    set_keys = np.column_stack(
        [row_sums(shingles, offsets), row_sums(splitmix64(shingles), offsets)]
    )

    min_overlap = _ceil_fraction(size, similarity.ratio)
    n_shared = row_sums(frequency > 1, offsets)
    n_shared[n_shared < min_overlap] = 0
    shared_offsets = counts_to_offsets(n_shared)
    rows = np.flatnonzero((frequency > 1) & np.repeat(n_shared > 0, size))
    # The sort is stable, so shingles with the same frequency stay in hash order.
    rows = rows[np.lexsort((frequency[rows], offsets_to_row_indices(shared_offsets)))]
    shared = shingles[rows].view(np.int64)
    frequency = frequency[rows]

    match_counts = choose_match_counts(frequency, shared_offsets, size, similarity)
    prefix_length = np.clip(n_shared - min_overlap + match_counts, 0, n_shared)
    prefix_indices = concat_ranges(shared_offsets[:-1], prefix_length)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": size,
            "set_key": pack_bytes(set_keys.ravel(), 2 * np.arange(len(offsets))),
            "matches": match_counts,
            "prefix": pack_lists(
                shared[prefix_indices], counts_to_offsets(prefix_length)
            ),
            "frequencies": pack_lists(
                frequency[prefix_indices], counts_to_offsets(prefix_length)
            ),
            "shared": pack_lists(shared, shared_offsets),
        }
    )
