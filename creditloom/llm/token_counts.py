"""Count unigram tokenizer tokens using dynamic programming over a trie of pre-tokens.

A unigram tokenizer splits each pre-token into the pieces with the highest total log-probability.
The best score of a prefix does not depend on what follows it, so the distinct pre-tokens of a
batch are inserted into a trie, each node's Viterbi score is computed once, and a pre-token's count
is read from its terminal node. Segmentations are never materialized and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    dictionary_encode_segments,
    counts_to_offsets,
    row_sums,
    split_text_batches,
    unpack_bytes,
)
from creditloom.llm.corpus import deduplicate_by_id, prepare_texts

UNKNOWN_PENALTY = 10.0
_BATCH_BYTES = 12 << 20
_MAX_TRIE_NODES = 200_000
_TOKEN_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_pre_tokens long, n_tokens long, log_probability double"


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the log-probability of each non-special piece in a SentencePiece model.

    Whitespace markers are replaced with plain spaces. A unigram model stores log-probabilities
    directly. A BPE model only ranks its pieces, so ranks are converted to probabilities using
    Zipf's law; token counts are then those of a unigram tokenizer with the same vocabulary.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(
    docs: DataFrame,
    piece_scores: Mapping[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, n_bytes, n_pre_tokens, n_tokens and log_probability for each document.

    Each text is prefixed with a space and split into pre-tokens before every space and around
    every newline. An out-of-vocabulary character counts as one token per UTF-8 byte. Ties between
    segmentations are broken in favor of the longer last piece.

    Null and empty texts have 0 tokens. Rows with a null id are dropped and ids are deduplicated.
    """
    count_fn = partial(_count_batches, dict(piece_scores))
    return prepare_texts(docs, id_column, text_column).mapInArrow(
        count_fn, _TOKEN_COUNTS_SCHEMA
    )


def aggregate_token_counts(
    docs: DataFrame, counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate the output of ``count_tokens`` by document columns, such as the source."""
    doc_groups = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", F.struct(*by).alias("group")
    )
    totals = (
        counts.join(doc_groups, "doc_id")
        .groupBy("group")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    return totals.select("group.*", "n_documents", "n_bytes", "n_tokens")


class ScoreTrie:
    """Trie of pre-tokens in which each node stores its prefix's best score and token count."""

    def __init__(self, piece_scores: Mapping[str, float]) -> None:
        self._unknown = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index every suffix of each piece so that the search for longer pieces can stop early.
        suffixes = (
            piece[start:] for piece in piece_scores for start in range(1, len(piece))
        )
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **piece_scores}
        self.clear()

    def clear(self) -> None:
        """Remove all nodes except the root (the empty prefix)."""
        self._children: dict[int, int] = {}
        self.scores = [0.0]
        self.counts = [0]

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, creating any missing nodes, and return its terminal node."""
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge_key = node << 21 | ord(character)
            node = children.get(edge_key)
            if node is None:
                node = children[edge_key] = self._add_node(pre_token, path)
            path.append(node)
        return node

    def _add_node(self, pre_token: str, ancestors: list[int]) -> int:
        """Add a node for the next prefix, scored by the best transition from any ancestor."""
        scores = self.scores
        counts = self.counts
        suffix_scores = self._endings
        end = len(ancestors)
        best_score = scores[ancestors[-1]] + self._unknown
        n_tokens = counts[ancestors[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            score = scores[ancestors[start]] + piece_score
            if score >= best_score:
                best_score = score
                n_tokens = counts[ancestors[start]] + 1
        scores.append(best_score)
        counts.append(n_tokens)
        return len(scores) - 1


def _count_batches(
    piece_scores: dict[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = ScoreTrie(piece_scores)
    for batch in split_text_batches(batches, _BATCH_BYTES):
        data, offsets = unpack_bytes(batch["text"])
        n_bytes = np.diff(offsets)
        data = np.insert(data, offsets[:-1][n_bytes > 0], ord(" "))
        is_newline = data == ord("\n")
        split_before = (data == ord(" ")) | is_newline | np.roll(is_newline, 1)
        prefixed_offsets = counts_to_offsets(n_bytes + (n_bytes > 0))
        dictionary, codes, doc_offsets = dictionary_encode_segments(
            data, prefixed_offsets, split_before
        )
        pre_tokens = dictionary.to_numpy(zero_copy_only=False).tolist()

        counts = np.zeros(len(pre_tokens), np.int64)
        scores = np.zeros(len(pre_tokens))
        # Sorted insertion never revisits a finished branch, so a clear only forces one path rebuild.
        for index in sorted(range(len(pre_tokens)), key=pre_tokens.__getitem__):
            if len(trie.scores) > _MAX_TRIE_NODES:
                trie.clear()
            terminal = trie.insert(pre_tokens[index].decode(errors="replace"))
            counts[index], scores[index] = trie.counts[terminal], trie.scores[terminal]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_pre_tokens": np.diff(doc_offsets),
                "n_tokens": row_sums(counts[codes], doc_offsets),
                "log_probability": row_sums(scores[codes], doc_offsets),
            }
        )
