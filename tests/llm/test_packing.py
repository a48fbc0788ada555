"""Test that packing places every token exactly once in a near-optimal number of sequences."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from creditloom.llm.packing_plan import (
    best_fit_decreasing,
    plan_layouts,
    round_up_in_groups,
)
from creditloom.operators.small import create_local_table
from tests.llm import made_up


def n_sequences(layouts):
    return sum(layout.copies for layout in layouts)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 40) | st.integers(1, 10**11), max_size=25
    ),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_places_each_piece_once_within_capacity(
    histogram, n_groups, small_fraction
):
    placed_counts = Counter()
    for lengths, copies in plan_layouts(histogram, 60, n_groups, small_fraction):
        assert 0 < sum(lengths) <= 60 and copies > 0
        for length in lengths:
            placed_counts[length] += copies
    assert placed_counts == histogram


def test_groups_have_equal_cardinality_and_round_up():
    assert round_up_in_groups({5: 1, 6: 2, 7: 2, 9: 1}, 3) == {6: 2, 7: 2, 9: 2}


def test_planner_finds_optimum_missed_by_best_fit_decreasing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert n_sequences(best_fit_decreasing([], histogram, 100)) == 1100
    assert n_sequences(plan_layouts(histogram, 100, 10, 0.2)) == 900


def test_plan_for_billion_pieces_is_near_lower_bound():
    rng = random.Random(1)
    sample = Counter(1 + int(rng.lognormvariate(6.4, 1)) % 2048 for _ in range(50_000))
    histogram = {length: 20_000 * count for length, count in sample.items()}
    layouts = plan_layouts(histogram, 2048, 48, 0.25)
    assert len(layouts) < 4 * 2048
    assert n_sequences(layouts) < 1.001 * sum(map(math.prod, histogram.items())) / 2048


def test_documents_can_be_reconstructed_from_sequences(
    slicing_spark, rng, tokenizer_path, ids_of
):
    boundary_texts = [" a" * 63, " a" * 64, " a" * 127]
    random_texts = [made_up.generate_text(rng, rng.randint(1, 40)) for _ in range(150)]
    texts = made_up.assign_random_ids(
        rng, [*made_up.EDGE_CASE_TEXTS, *boundary_texts, *random_texts, " b" * 30_000]
    )
    pieces = chunk_documents(
        made_up.make_dirty_documents(slicing_spark, texts), tokenizer_path, 64
    )
    packed = pack_pieces(pieces, 64)
    assembled = assemble_sequences(packed).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}

    reconstructed = {doc_id: [] for doc_id in texts}
    for row in sorted(packed.collect()):
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    n_tokens = sum(map(len, reconstructed.values()))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= n_tokens / 64 + 8


def test_handles_duplicates_and_column_collisions_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, rank string, offset string"
    pieces = create_local_table(spark, [(1, 0, 4, "kept", "replaced")] * 3, schema)
    placements = (
        pack_pieces(pieces, 12).select("rank", "sequence_id", "offset").collect()
    )
    assert sorted(placements) == [("kept", 0, 0), ("kept", 0, 4), ("kept", 0, 8)]
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(pieces, 3)


def test_empty_input_produces_no_sequences(spark, tokenizer_path):
    pieces = chunk_documents(made_up.make_documents(spark, {}), tokenizer_path)
    assert pack_pieces(pieces).collect() == []
