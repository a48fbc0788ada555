"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a set of shingles with their offsets. A document contains
the window if enough shingles match at those offsets from some start position. Any match must then
include one of the window's rarest shingles: its prefix, a single shingle for full containment.

The first pass over the corpus counts the benchmark's shingles to rank them by frequency. The second
emits the positions of prefix shingles with their context words. These are joined with the prefixes,
filtered by length and position, and verified word by word. The texts are never shuffled, and the
only benchmark data sent to every task is a Bloom filter of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    counts_to_offsets,
    pack_lists,
    concat_ranges,
    split_text_batches,
)
from creditloom.llm.corpus import (
    deduplicate_by_id,
    materialize_step,
    prepare_texts,
    to_utf8_bytes,
    exclude_ids,
)
from creditloom.llm.words import (
    ALPHANUMERIC,
    WORD_BATCH_BYTES,
    Words,
    build_byte_class_table,
    hash_shingles,
    split_words,
)
from creditloom.sources.scratch import store_result

_FILTER_BITS_PER_KEY = 64
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 36, 18, 27)
_WINDOWS_SCHEMA = "item_id string, words array<binary>, shingles array<long>"
_PROBES_SCHEMA = (
    "doc_id long, n_words long, probes array<struct<"
    "shingle: long, position: long, context_start: long, context: array<binary>>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage.

    A window is ``window_words`` consecutive words of an item; a shorter, non-empty item forms a
    single window. A window matches where the fraction of its shingles (``shingle_words`` words
    each) found at their expected offsets is at least ``containment``.
    """

    window_words: int = 10
    containment: float = 1.0
    shingle_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError(
                "a shingle must have at least one word and fit in a window"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, n_words, n_hit, matched word ``spans`` and sorted ``item_ids`` per document.

    ``benchmark`` has item_id and text columns. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased. ``n_hit`` counts the words covered by any window match. Null
    texts have no words. Documents and items with a null id are dropped. Documents are deduplicated
    by doc_id, while all texts sharing an item_id count for that item. Item ids are cast to strings.
    """

    def build_report() -> DataFrame:
        texts = prepare_texts(docs, id_column, text_column)
        items = benchmark.select(
            F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
        )
        windows = items.dropna().mapInArrow(
            partial(_extract_windows, overlap), _WINDOWS_SCHEMA
        )
        windows = materialize_step(
            windows.withColumn("window", F.xxhash64("words")), "windows"
        )
        window_shingles = _get_window_shingles(windows, overlap)
        sizes = [
            size
            for (size,) in window_shingles.select("shingle_words").distinct().collect()
        ]

        count_fn = partial(_count_shingles, ShingleFilter(window_shingles, sizes))
        counts = texts.select("text").mapInArrow(count_fn, "shingle long, n long")
        prefixes = materialize_step(
            _select_prefix_shingles(window_shingles, counts), "prefixes"
        )
        probe_fn = partial(_probe_documents, ShingleFilter(prefixes, sizes), overlap)
        doc_probes = materialize_step(
            texts.mapInArrow(probe_fn, _PROBES_SCHEMA), "probes"
        )
        return _summarize_contamination(
            doc_probes,
            materialize_step(_find_occurrences(doc_probes, prefixes), "hits"),
            windows,
        )

    return store_result(docs.sparkSession, "contamination", build_report)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that match no benchmark window, preserving all columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    contamination = find_contamination(docs, benchmark, overlap, id_column, text_column)
    return exclude_ids(
        docs, contamination.filter("n_hit > 0").select("doc_id"), id_column
    )


class ShingleFilter:
    """A Bloom filter over a ``shingle`` column. Saturation only sends more shingles to the join."""

    def __init__(self, keys: DataFrame, sizes: list[int]) -> None:
        self._sizes = sizes
        n_bits = min(
            _FILTER_BITS_PER_KEY << keys.count().bit_length(), _MAX_FILTER_BITS
        )
        bit_indices = [
            F.expr(f"(shingle >> {shift}) & {n_bits - 1}") for shift in _FILTER_SHIFTS
        ]
        bits = keys.select(F.explode(F.array(*bit_indices)).alias("bit"))
        cells = bits.groupBy(F.expr("bit >> 6")).agg(
            F.expr("bit_or(1L << int(bit & 63))")
        )
        cell_indices, bitmasks = cells.toArrow().columns
        self._cells = np.zeros(n_bits // 64, np.int64)
        self._cells[cell_indices.to_numpy()] = bitmasks.to_numpy()

    def scan(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the hashes, text indices, positions and sizes of shingles that pass the filter."""
        word_hashes = words.hashes()
        candidates = [np.empty((4, 0), np.int64)]
        for size in self._sizes:
            hashes, offsets = hash_shingles(word_hashes, words.offsets, size)
            hashes = hashes.view(np.int64)
            rows = np.flatnonzero(self._is_set(hashes, _FILTER_SHIFTS[0]))
            for shift in _FILTER_SHIFTS[1:]:
                rows = rows[self._is_set(hashes[rows], shift)]
            text_idx = np.searchsorted(offsets, rows, "right") - 1
            candidates.append(
                [
                    hashes[rows],
                    text_idx,
                    rows - offsets[text_idx],
                    np.full(len(rows), size),
                ]
            )
        columns = np.hstack(candidates)
        return tuple(columns[:, np.argsort(columns[1], kind="stable")].copy())

    def _is_set(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        bit = hashes >> shift & 64 * len(self._cells) - 1
        return self._cells[bit >> 6] >> (bit & 63) & 1 == 1


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    byte_classes = build_byte_class_table(ALPHANUMERIC)
    for batch in split_text_batches(batches, WORD_BATCH_BYTES):
        yield batch, split_words(batch["text"], byte_classes)


def _extract_windows(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_batches(batches):
        n_words = np.diff(words.offsets)
        word_hashes = words.hashes()
        for size in range(1, overlap.shingle_words + 1):
            item_rows = np.flatnonzero(
                np.minimum(n_words, overlap.shingle_words) == size
            )
            n_windows = np.maximum(n_words[item_rows] - overlap.window_words + 1, 1)
            item_idx = np.repeat(item_rows, n_windows)
            start = concat_ranges(0, n_windows)
            length = np.minimum(n_words[item_idx], overlap.window_words)
            window_tokens = words.spell(
                concat_ranges(words.offsets[item_idx] + start, length)
            )
            hashes, offsets = hash_shingles(word_hashes, words.offsets, size)
            shingles = hashes[
                concat_ranges(offsets[item_idx] + start, length - size + 1)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_idx),
                    "words": pack_lists(window_tokens, counts_to_offsets(length)),
                    "shingles": pack_lists(
                        shingles, counts_to_offsets(length - size + 1)
                    ),
                }
            )


def _get_window_shingles(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Explode each distinct window into shingles, with offsets and the required match count."""
    n_shingles = F.size("shingles")
    return windows.dropDuplicates(["window"]).select(
        "window",
        "words",
        n_shingles.alias("n_shingles"),
        (F.size("words") - n_shingles + 1).alias("shingle_words"),
        F.ceil(n_shingles * F.lit(overlap.containment).cast("decimal(10, 9)")).alias(
            "n_needed"
        ),
        F.posexplode("shingles").alias("place", "shingle"),
    )


def _count_shingles(
    wanted: ShingleFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, words in _tokenize_batches(batches):
        shingle_counts = np.unique(wanted.scan(words)[0], return_counts=True)
        yield pa.record_batch(list(shingle_counts), ["shingle", "n"])


def _select_prefix_shingles(window_shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's prefix of rarest shingles, dropping those absent from the corpus."""
    frequencies = counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "place"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    return ranked.filter("rank <= n_shingles - n_needed + 1 AND frequency > 0")


def _probe_documents(
    wanted: ShingleFilter, overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words in _tokenize_batches(batches):
        n_words = np.diff(words.offsets)
        hashes, text_idx, position, size = wanted.scan(words)
        # A shingle shorter than the configured size covers a whole item, so it needs no context.
        context_radius = np.where(
            size < overlap.shingle_words, 0, overlap.window_words - size
        )
        start = np.maximum(position - context_radius, 0)
        length = np.minimum(position + size + context_radius, n_words[text_idx]) - start
        context_tokens = words.spell(
            concat_ranges(words.offsets[text_idx] + start, length)
        )
        probes = pa.StructArray.from_arrays(
            [
                hashes,
                position,
                start,
                pack_lists(context_tokens, counts_to_offsets(length)),
            ],
            ["shingle", "position", "context_start", "context"],
        )
        doc_probes = pack_lists(
            probes, np.searchsorted(text_idx, np.arange(len(batch) + 1))
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": n_words, "probes": doc_probes}
        )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    candidates = (
        doc_probes.select("doc_id", "n_words", F.inline("probes"))
        .join(prefixes, "shingle")
        .withColumn("start", F.expr("position - place"))
        .withColumn("end", F.expr("start + size(words)"))
        .filter("start >= 0 AND end <= n_words")
    )
    context_offset = F.greatest(F.expr("int(start - context_start)"), F.lit(0))
    size = F.col("shingle_words")
    matched_positions = F.filter(
        F.sequence(F.lit(1), "n_shingles"),
        lambda pos: F.slice("context", context_offset + pos, size)
        == F.slice("words", pos, size),
    )
    verified = candidates.filter(F.size(matched_positions) >= F.col("n_needed"))
    return verified.select("doc_id", "start", "end", "window")


def _summarize_contamination(
    doc_probes: DataFrame, occurrences: DataFrame, windows: DataFrame
) -> DataFrame:
    by_position = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        occurrences.select(
            "doc_id", "start", "end", (F.col("start") > prev_max_end).alias("is_apart")
        )
        .withColumn("span", F.count_if("is_apart").over(by_position))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.expr("sum(end - start)").alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
    matched_items = (
        occurrences.select("doc_id", "window")
        .distinct()
        .join(windows.select("window", "item_id").distinct(), "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return doc_probes.join(
        spans.join(matched_items, "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
