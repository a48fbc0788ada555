"""Exact substring deduplication against earlier documents, using a distributed suffix merge sort.

1. Each block of documents samples its suffixes (``suffix_sampling``). Seed frequencies are counted
   across the corpus, and suffixes with a unique seed are dropped because they cannot match.
2. Each block sorts the remaining suffixes and emits them as front-coded runs (``suffix_runs``).
   Only suffixes that start with the same seed can match, so they are partitioned by seed hash.
3. Each merge task combines its runs with a loser tree (``string_runs``) into one partition of the
   sparse suffix array, with its longest common prefix (LCP) lengths. The LCPs and the bytes before
   the anchors identify equal windows. Hashes are only used for routing; matches compare bytes.
4. Matches are shuffled back to their blocks, which remove the repeated passages.

Identical window spans are deduplicated within each block before the shuffle. To limit skew, windows
with a hot seed are sorted as individual suffixes and partitioned by a hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions.sql_text import quoted
from creditloom.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    row_sums,
    run_offsets,
    slices_by_size,
    find_true_runs,
    unpack_bytes,
    unpack_lists,
)
from creditloom.llm.blocks import BLOCK_BYTES, DocumentBlocks, get_global_key_counts
from creditloom.llm.corpus import deduplicate_by_id, prepare_texts, to_utf8_bytes
from creditloom.llm.string_runs import as_strings, common_prefix_lengths
from creditloom.llm.suffix_runs import (
    RUNS_SCHEMA,
    Suffixes,
    partition_suffixes,
    merge_suffixes,
    relay_suffixes,
)
from creditloom.llm.suffix_sampling import WindowSpans, find_window_spans, seed_length

_SUFFIXES_PER_SORT = 1 << 18
# Sentinel source for windows known to occur in an earlier document in another block.
_EARLIER_DOCUMENT = -1

_INT_LIST_TYPE = pa.list_(pa.int32())
# Within a block, the ``count`` windows starting at ``first`` match those starting at ``source``.
_MATCHES_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "first": _INT_LIST_TYPE,
        "count": pa.binary(),
        "source": _INT_LIST_TYPE,
    }
)
# Either a suffix run for merge task ``part``, or pass-through matches (non-null ``source``).
_MESSAGES_SCHEMA = pa.unify_schemas([_MATCHES_SCHEMA, RUNS_SCHEMA])
_DEDUPLICATED_TEXTS_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Matching and partitioning settings. Only the first two fields affect results.

    ``window`` is the minimum length in bytes of a repeated substring to remove. With
    ``whole_characters``, removed spans are extended to UTF-8 character boundaries. Suffixes whose
    seed occurs more than ``hot_seed_count`` times are spread across tasks to limit skew.
    """

    window: int = 50
    whole_characters: bool = False
    block_bytes: int = BLOCK_BYTES
    hot_seed_count: int = 20_000

    def __post_init__(self) -> None:
        if not 9 <= self.window <= 255:
            raise ValueError("the window must have from 9 to 255 bytes")


def find_repeated_passages(
    docs: DataFrame,
    rule: PassageDedupConfig = PassageDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all bytes covered by a window that also occurs in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, the maximal removed ``spans`` (start and end in UTF-8 bytes)
    and the ``kept`` bytes. Windows are matched against the original input and never cross document
    boundaries; repeats confined to one document are preserved. Null texts are treated as empty, and
    texts shorter than the window are unchanged. Rows with a null id are dropped, and rows sharing
    an id are treated as one document, not as duplicates of each other.
    """
    return _deduplicate_passages(prepare_texts(docs, id_column, text_column), rule)


def strip_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated passages at character boundaries, preserving all input columns.

    Documents whose entire text is removed are dropped. Null or empty input texts are unchanged.
    """
    other_columns = [quoted(name) for name in docs.columns if name != text_column]
    passthrough = F.struct(
        F.isnull(text_column).alias("no_text"), F.struct(*other_columns).alias("others")
    )
    texts = deduplicate_by_id(docs, id_column, text_column).select(
        F.col(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
        passthrough.alias("row"),
    )
    deduplicated = _deduplicate_passages(
        texts, PassageDedupConfig(window, whole_characters=True)
    )
    text = F.when(~F.col("row.no_text"), F.col("kept").cast("string")).alias(
        text_column
    )
    retained = deduplicated.where("n_removed = 0 OR n_removed < n_bytes")
    return retained.select("row.others.*", text).select(*map(quoted, docs.columns))


def _deduplicate_passages(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    blocks = DocumentBlocks.deal(texts, rule.block_bytes)
    seed_counts = blocks.count_keys(
        lambda docs: find_window_spans(*unpack_bytes(docs["text"]), rule.window)[1]
    )
    sort_block = partial(_sort_block_suffixes, rule, blocks.count, blocks.group)
    runs = blocks.receive(seed_counts, sort_block, from_arrow_schema(_MESSAGES_SCHEMA))
    if blocks.group > 1:
        runs = blocks.gather_at_relays(runs, "part").applyInArrow(
            lambda messages: _relay_messages(rule.window, messages), runs.schema
        )
    matches = blocks.gather(runs, "part").applyInArrow(
        lambda messages: _merge_partition(rule.window, messages),
        from_arrow_schema(_MATCHES_SCHEMA),
    )
    schema = StructType(
        [
            *StructType.fromDDL(_DEDUPLICATED_TEXTS_SCHEMA),
            *texts.drop("doc_id", "text").schema,
        ]
    )
    return blocks.receive(matches, partial(_deduplicate_block, rule), schema)


def _sort_block_suffixes(
    rule: PassageDedupConfig,
    n_blocks: int,
    group: int,
    docs: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Return sorted runs of a block's candidate suffixes, plus matches found within the block."""
    data, offsets = unpack_bytes(docs["text"])
    spans, seeds = find_window_spans(data, offsets, rule.window)
    seed_counts = get_global_key_counts(seeds, answers, n_blocks)
    buffer = _MessageBuffer(
        docs["block"][0].as_py(), docs["doc_id"].to_numpy(), data, offsets, rule.window
    )

    # Single windows outnumber spans, so they get more partitions, numbered after the span ones.
    n_window_partitions = n_blocks * (rule.window - seed_length(rule.window))
    candidates = np.flatnonzero(seed_counts > 1)
    for start in range(0, len(candidates), _SUFFIXES_PER_SORT):
        rows = candidates[start : start + _SUFFIXES_PER_SORT]
        rows = rows[buffer.sort_distinct(spans.take(rows))]
        is_hot = seed_counts[rows] > rule.hot_seed_count
        buffer.send_runs(
            spans.take(rows[~is_hot]), seeds[rows[~is_hot]] % n_blocks, group
        )
        hot_spans = spans.take(np.sort(rows[is_hot]))
        for batch_slice in slices_by_size(
            counts_to_offsets(hot_spans.count), _SUFFIXES_PER_SORT
        ):
            windows = hot_spans.take(batch_slice).single_windows()
            windows = windows.take(buffer.sort_distinct(windows))
            hashes = np.zeros(len(windows.first), np.uint64)
            for byte_offset in range(rule.window):
                hashes = splitmix64(hashes + data[windows.first + byte_offset])
            buffer.send_runs(windows, n_blocks + hashes % n_window_partitions, group)
    return pa.concat_tables(buffer.tables, promote_options="default")


class _MessageBuffer:
    """Buffer for one block's outgoing suffix runs and matches."""

    def __init__(
        self,
        block: int,
        doc_ids: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        window: int,
    ) -> None:
        self._block = block
        self._doc_ids = doc_ids
        self._window = window
        self._data, self._offsets = data, offsets
        self.tables = [_MESSAGES_SCHEMA.empty_table()]

    def sort_distinct(self, spans: WindowSpans) -> np.ndarray:
        """Return each distinct span's first index in suffix order; buffer duplicates as matches."""
        span_metadata = np.column_stack([spans.count, spans.lead]).astype(np.uint8)
        sort_keys = as_strings(
            np.hstack([*spans.spell(self._data, self._window), span_metadata])
        )
        order = np.argsort(sort_keys, kind="stable")
        group_offsets = run_offsets(sort_keys[order])
        source = np.empty_like(spans.first)
        source[order] = np.repeat(
            spans.first[order[group_offsets[:-1]]], np.diff(group_offsets)
        )
        is_duplicate = source != spans.first
        block = np.full(is_duplicate.sum(), self._block, np.int32)
        matches = _build_matches_table(
            block, *spans.take(is_duplicate)[:2], source[is_duplicate]
        )
        self.tables.append(matches.append_column("part", matches["block"]))
        return order[group_offsets[:-1]]

    def send_runs(
        self, spans: WindowSpans, partition_ids: np.ndarray, group: int
    ) -> None:
        """Buffer sorted spans as one front-coded run per ``group`` partitions."""
        strings, left_context = spans.spell(self._data, self._window)
        doc_ids = self._doc_ids[
            np.searchsorted(self._offsets, spans.first, "right") - 1
        ]
        block = np.full(len(partition_ids), self._block, np.int32)
        suffixes = Suffixes(
            partition_ids.astype(np.int32), block, doc_ids, left_context, spans
        )
        runs = partition_suffixes(suffixes, strings, group)
        self.tables.append(runs.append_column("block", pa.array(block[: len(runs)])))


def _build_matches_table(
    block: np.ndarray, starts: np.ndarray, counts: np.ndarray, sources: np.ndarray
) -> pa.Table:
    order = np.lexsort((starts, block))
    offsets = run_offsets(block[order])
    columns = [
        block[order[offsets[:-1]]],
        pack_lists(starts[order].astype(np.int32), offsets),
        pack_bytes(counts[order].astype(np.uint8), offsets),
        pack_lists(sources[order].astype(np.int32), offsets),
    ]
    return pa.table(columns, schema=_MATCHES_SCHEMA)


def _select_runs(messages: pa.Table) -> pa.Table:
    return messages.filter(messages["source"].is_null())


def _select_matches(messages: pa.Table, schema: pa.Schema) -> pa.Table:
    return (
        messages.filter(messages["source"].is_valid()).select(schema.names).cast(schema)
    )


def _relay_messages(window: int, messages: pa.Table) -> pa.Table:
    forwarded = [
        _select_matches(messages, _MESSAGES_SCHEMA),
        relay_suffixes(_select_runs(messages), window),
    ]
    return pa.concat_tables(forwarded, promote_options="default")


def _merge_partition(window: int, messages: pa.Table) -> pa.Table:
    """Merge a partition's runs and report the windows that occur in an earlier document."""
    suffixes, lcps = merge_suffixes(_select_runs(messages), window)
    is_repeat = _flag_repeats(suffixes, lcps, window)
    starts, ends = find_true_runs(is_repeat.ravel())
    row, window_index = np.divmod(starts, is_repeat.shape[1])
    first = suffixes.stretches.first[row] + window_index
    source = np.full(len(row), _EARLIER_DOCUMENT)
    matches = _build_matches_table(suffixes.block[row], first, ends - starts, source)
    return pa.concat_tables([_select_matches(messages, _MATCHES_SCHEMA), matches])


def _flag_repeats(suffixes: Suffixes, lcps: np.ndarray, window: int) -> np.ndarray:
    """Flag windows that also occur in an earlier document, one row per span in suffix order."""
    doc_ids = suffixes.doc_id
    left_context = suffixes.before
    spans = suffixes.stretches
    is_repeat = np.zeros((len(doc_ids), left_context.shape[1] + 2), bool)
    for lookback, class_ids in enumerate(_window_classes(lcps, left_context, window)):
        window_index = spans.lead - lookback
        rows = np.flatnonzero((window_index >= 0) & (window_index < spans.count))
        rows = rows[np.argsort(class_ids[rows], kind="stable")]
        offsets = run_offsets(class_ids[rows])
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[rows], offsets[:-1]), np.diff(offsets)
        )
        is_repeat[rows, window_index[rows]] = doc_ids[rows] > min_doc_ids
    return is_repeat


def _window_classes(
    lcps: np.ndarray, left_context: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield byte-equality class ids for windows starting 0, 1, 2, ... bytes before the anchors."""
    backward_order = np.argsort(as_strings(left_context))
    backward_lcps = common_prefix_lengths(left_context[backward_order])
    backward_rank = np.argsort(backward_order)
    for lookback in range(left_context.shape[1] + 1):
        forward_class = np.cumsum(lcps < window - lookback)
        backward_class = np.cumsum(backward_lcps < lookback)[backward_rank]
        yield forward_class * (len(lcps) + 1) + backward_class


def _deduplicate_block(
    rule: PassageDedupConfig, docs: pa.Table, findings: pa.Table
) -> pa.Table:
    data, offsets = unpack_bytes(docs["text"])
    starts, ends = find_true_runs(_repeated_window_mask(offsets, findings))
    ends = ends + rule.window - 1
    doc_index = np.searchsorted(offsets, starts, "right") - 1
    if rule.whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_index[1:] > doc_index[:-1])
    starts = starts[is_boundary[:-1]]
    doc_index = doc_index[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    span_offsets = np.searchsorted(doc_index, np.arange(len(offsets)))
    n_removed = row_sums(ends - starts, span_offsets)
    boundaries = np.column_stack([starts, ends]).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_index], ends - offsets[doc_index]], ["start", "end"]
    )
    passthrough = docs.drop_columns(["doc_id", "text", "block"])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": pack_lists(spans, span_offsets),
            "kept": pack_bytes(data[keep_mask], offsets - counts_to_offsets(n_removed)),
            **dict(zip(passthrough.column_names, passthrough.columns, strict=True)),
        }
    )


def _repeated_window_mask(offsets: np.ndarray, findings: pa.Table) -> np.ndarray:
    """Flag each byte in a block that starts a window also found in an earlier document."""
    first, source = (unpack_lists(findings[name])[0] for name in ("first", "source"))
    count = unpack_bytes(findings["count"])[0]
    is_cross_doc = source < offsets[np.searchsorted(offsets, first, "right") - 1]
    is_repeat = np.zeros(offsets[-1], bool)
    is_repeat[concat_ranges(first[is_cross_doc], count[is_cross_doc])] = True
    # A duplicate within a document inherits its source's flag. This takes two passes because the
    # source's individual windows may themselves be duplicates.
    duplicates, originals = (
        concat_ranges(starts[~is_cross_doc], count[~is_cross_doc])
        for starts in (first, source)
    )
    for _ in range(2):
        is_repeat[duplicates] = is_repeat[originals]
    return is_repeat
