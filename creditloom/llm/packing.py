"""Pack tokenized documents into fixed-length training sequences.

Spark counts the pieces of each length, ``packing_plan`` turns that histogram into layouts, and
each piece is assigned a slot by its rank among pieces of the same length. The plan is global, so
partition boundaries add no padding and the result is the same on any cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    counts_to_offsets,
    pack_bytes,
    concat_ranges,
    split_text_batches,
)
from creditloom.llm.corpus import prepare_texts
from creditloom.llm.packing_plan import Layout, plan_layouts
from creditloom.llm.tokenizing import ENCODING_BATCH_BYTES, Encoder
from creditloom.operators.ordering import add_row_numbers
from creditloom.operators.small import create_local_table
from creditloom.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, offset long"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces that fit a sequence.

    Only documents longer than ``capacity`` are split, and only the first piece can be partial.
    Returns doc_id, piece (zero-based), start (offset in the document), length and ids (little-endian
    uint32). A null or empty text yields one piece containing only the EOS token. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    chunk_fn = partial(
        _chunk_batches, Encoder(docs.sparkSession, tokenizer_path, eos_id), capacity
    )
    return prepare_texts(docs, id_column, text_column).mapInArrow(
        chunk_fn, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 48,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    ``pieces`` must have doc_id, piece and length. Other columns are preserved, but any existing
    sequence_id or offset is overwritten. Lengths above ``small_fraction`` of ``capacity`` are
    rounded up in ``n_groups`` groups and packed optimally; the rest are added by best fit.
    Pieces of equal length are assigned in doc_id and piece order, and duplicate rows each get
    their own slot. Raises ValueError if a length is null or outside 1 to ``capacity``.
    """
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("key"),
        "length",
        F.struct("*").alias("row"),
    )
    keyed_pieces = materialize(keyed_pieces, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layouts = plan_layouts(histogram, capacity, n_groups, small_fraction)
    # Safe to broadcast: there are only a few layouts per distinct length, regardless of piece count.
    slots = F.broadcast(
        create_local_table(pieces.sparkSession, _iter_slots(layouts), _SLOTS_SCHEMA)
    )

    # Rank only the keys so that wide columns such as the token ids are shuffled once.
    keys = keyed_pieces.select("key", "length", "row.doc_id", "row.piece")
    ranked = add_row_numbers(
        keys, ["length"], [*map(F.col, ("doc_id", "piece", "key"))], "rank"
    )
    matched = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assignments = matched.selectExpr(
        "key",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "offset + (rank - first_rank) % each * length AS offset",
    )
    return keyed_pieces.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by sequence_id into doc_ids, offsets and concatenated ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement of the pieces of each length in each layout."""
    n_assigned, first_sequence = Counter(), 0
    for lengths, copies in layouts:
        offset = 0
        for length, count in Counter(lengths).items():
            first_rank = n_assigned[length] + 1
            yield length, first_rank, first_rank + count * copies, first_sequence, count, offset
            n_assigned[length] += count * copies
            offset += count * length
        first_sequence += copies


def _chunk_batches(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, ENCODING_BATCH_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        piece_index = concat_ranges(0, n_pieces)
        end = (
            np.repeat(n_tokens - (n_pieces - 1) * capacity, n_pieces)
            + piece_index * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_pieces),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": pack_bytes(token_ids, counts_to_offsets(end - start)),
            }
        )
