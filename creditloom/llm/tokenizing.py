"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across the boundaries of its pre-tokenization regex. Texts are
therefore split at positions guaranteed to be such boundaries, and each distinct segment is encoded
once. This gives the same ids as encoding the full text at a fraction of the cost. With any other
type of tokenizer, texts are encoded without splitting.
"""

from __future__ import annotations

import os
import string
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from creditloom.llm.arrays import (
    dictionary_encode_segments,
    counts_to_offsets,
    pack_bytes,
    unpack_bytes,
)

ID_TYPE = np.dtype("<u4")
ENCODING_BATCH_BYTES = 2 << 20
_ENCODED_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.binary()})
_MAX_CACHE_BYTES = 24 << 20
_MAX_CACHED_SEGMENT_LENGTH = 40
_SEGMENTS_PER_CALL = 4096
_WORDS_PER_ROW = 32


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, file_name)


class Encoder:
    """Encodes texts on executors, appending ``end_id`` to each and no other special tokens."""

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, end_id: int = 0
    ) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(end_id, *vocabulary.values())
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cuts_at_words = _is_plain_byte_level(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._reserved = [token.content.encode() for token in added_tokens]
        # Each worker process deserializes its own copy and uses the list to cache encoded segments.
        self._shared = spark.sparkContext.broadcast((tokenizer, token_lengths, []))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, including end ids, and each text's offset in them."""
        data, offsets = unpack_bytes(texts)
        segments, codes, doc_offsets = dictionary_encode_segments(
            data, offsets, self._boundaries(data, offsets)
        )
        id_bytes, byte_offsets = unpack_bytes(self._ids_of(segments).take(codes))
        ends = byte_offsets[doc_offsets] // ID_TYPE.itemsize
        return np.insert(
            id_bytes.view(ID_TYPE), ends[1:], self.end_id
        ), ends + np.arange(len(ends))

    def _boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_before = np.zeros(len(data), bool)
        if not self._cuts_at_words:
            return split_before
        raw = data.tobytes()

        def match_bytes(charset: bytes) -> np.ndarray:
            return np.frombuffer(
                raw.translate(bytes(byte in charset for byte in range(256))), bool
            )

        # Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
        non_space = np.append(
            ~match_bytes(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"), False
        )
        non_space[offsets] = False
        non_space = non_space[1:-1]
        line_start = (data[:-1] == ord("\n")) & non_space
        split_before[:-1] = line_start | (data[:-1] == ord(" ")) & non_space
        after_letter = match_bytes(string.ascii_letters.encode())[:-1]
        split_before[1:] |= (
            line_start | after_letter & match_bytes(string.punctuation.encode())[1:]
        )

        # Added tokens are matched before pre-tokenization, so don't split texts that contain one.
        for token in self._reserved:
            match_pos = raw.find(token)
            while match_pos >= 0:
                next_row = np.searchsorted(offsets, match_pos, "right")
                split_before[offsets[next_row - 1] : offsets[next_row]] = False
                match_pos = raw.find(token, offsets[next_row])
        return split_before

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, encoding only cache misses.

        Frequent segments tend to appear early, so the cache fills to its limit and never evicts.
        """
        *_, cache = self._shared.value
        cache_table = pa.Table.from_batches(cache, _ENCODED_SCHEMA)
        hits = cache_table.filter(pc.is_in(cache_table["segment"], segments))
        misses = segments.filter(pc.invert(pc.is_in(segments, hits["segment"])))
        new_batches = [
            self._encode_segments(misses.slice(start, _SEGMENTS_PER_CALL))
            for start in range(0, len(misses), _SEGMENTS_PER_CALL)
        ]
        if new_batches and cache_table.get_total_buffer_size() < _MAX_CACHE_BYTES:
            new_entries = pa.concat_batches(new_batches)
            lengths = pc.binary_length(new_entries["segment"])
            cache.append(
                new_entries.filter(pc.less_equal(lengths, _MAX_CACHED_SEGMENT_LENGTH))
            )
        encoded = pa.Table.from_batches(
            [*hits.to_batches(), *new_batches], _ENCODED_SCHEMA
        )
        return (
            encoded["ids"]
            .take(pc.index_in(segments, encoded["segment"]))
            .combine_chunks()
        )

    def _encode_segments(self, segments: pa.Array) -> pa.RecordBatch:
        tokenizer, token_lengths, _ = self._shared.value
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        is_word = np.array(list(map(self._is_word, texts)))
        token_ids = [
            pack_bytes(
                *_encode_words(tokenizer, token_lengths, list(compress(texts, is_word)))
            ),
            pack_bytes(*_encode(tokenizer, list(compress(texts, ~is_word)))),
        ]
        reordered_segments = segments.take(np.argsort(~is_word, kind="stable"))
        return pa.record_batch(
            [reordered_segments, pa.concat_arrays(token_ids)], _ENCODED_SCHEMA
        )

    def _is_word(self, text: str) -> bool:
        return self._cuts_at_words and text[0] == " " and text[1:].isalnum()


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), counts_to_offsets(
        list(map(len, id_lists))
    )


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode space-prefixed words in joined rows, recovering offsets from token byte lengths."""
    rows = ["".join(row) for row in batched(words, _WORDS_PER_ROW)]
    token_ids, _ = _encode(tokenizer, rows)
    is_space = np.frombuffer("".join([*rows, " "]).encode(), np.uint8) == ord(" ")
    return token_ids, np.searchsorted(
        counts_to_offsets(token_lengths[token_ids]), np.flatnonzero(is_space)
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE that uses the standard split regex and preserves the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(set(token) & set(string.punctuation) for token in added_tokens)
    )
