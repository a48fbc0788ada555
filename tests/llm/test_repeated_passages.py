"""Compare passage deduplication with a brute-force window lookup, and run merging with a sort."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import blocks
from creditloom.llm.arrays import counts_to_offsets
from creditloom.llm.repeated_passages import (
    PassageDedupConfig,
    find_repeated_passages,
    strip_repeated_passages,
)
from creditloom.llm.string_runs import as_strings, front_code, front_decode, merge_runs
from creditloom.llm.suffix_runs import Suffixes, partition_suffixes, relay_suffixes
from creditloom.llm.suffix_sampling import find_window_spans
from tests.llm import brute_force, made_up

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=5).map(bytes)


def generate_overlapping_texts(rng):
    """Generate periodic texts and excerpts of one source with lengths around the window size."""
    source = made_up.generate_text(rng, 150)

    def sample_excerpt():
        return source[rng.randrange(len(source)) :][: rng.randint(5, 90)]

    spliced = [
        made_up.generate_text(rng, 2).join(sample_excerpt() for _ in range(4))
        for _ in range(200)
    ]
    periodic = [
        unit * n for unit in ("a", "\0", "ab", "line one\n") for n in (49, 50, 51, 400)
    ]
    low_entropy = ["".join(rng.choices("aaaaaab", k=300)) for _ in range(30)]
    intra_doc_repeats = [
        f"{line} {line}|{line}"
        for line in (made_up.generate_text(rng, 30), source[:200])
    ]
    return [
        *made_up.EDGE_CASE_TEXTS,
        *spliced,
        *spliced[:20],
        *periodic,
        *low_entropy,
        *intra_doc_repeats,
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=6).map(sorted), max_size=7))
def test_merging_front_coded_runs_returns_sort_order_and_lcp_array(runs):
    padded = [string.ljust(5, b"\0") for run in runs for string in run]
    matrix = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, 5)
    lengths = np.array([len(string) for run in runs for string in run], int)
    offsets = counts_to_offsets([len(run) for run in runs])
    prefix_lengths, tails, tail_lengths = front_code(matrix, lengths, offsets)
    assert np.array_equal(front_decode(prefix_lengths, tails, lengths, 5), matrix)

    order, lcp = merge_runs(
        prefix_lengths.tolist(),
        tails.tobytes(),
        counts_to_offsets(tail_lengths).tolist(),
        offsets.tolist(),
        5,
    )
    merged = [padded[index] for index in order]
    assert merged == sorted(padded) and len(set(order)) == len(padded)
    assert lcp[1:].tolist() == [len(commonprefix(pair)) for pair in pairwise(merged)]


@pytest.mark.parametrize(
    "rule",
    [
        PassageDedupConfig(),
        PassageDedupConfig(hot_seed_count=3, block_bytes=5000),
        PassageDedupConfig(window=9, hot_seed_count=40),
        PassageDedupConfig(window=73),
    ],
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(spark, rng, rule):
    texts = made_up.assign_random_ids(rng, generate_overlapping_texts(rng))
    actual = made_up.collect_by_id(
        find_repeated_passages(made_up.make_dirty_documents(spark, texts), rule)
    )
    expected = brute_force.remove_repeated_passages(texts, rule.window)
    assert {doc_id: (row.spans, row.kept) for doc_id, row in actual.items()} == expected
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in actual.values())


def test_deduplication_with_relay_merge_matches_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(blocks, "_MAX_DIRECT_BLOCKS", 4)
    texts = made_up.assign_random_ids(rng, generate_overlapping_texts(rng))
    config = PassageDedupConfig(hot_seed_count=20, block_bytes=7000)
    actual = made_up.collect_by_id(
        find_repeated_passages(made_up.make_documents(spark, texts), config)
    )
    expected = brute_force.remove_repeated_passages(texts, config.window)
    assert {doc_id: (row.spans, row.kept) for doc_id, row in actual.items()} == expected


def test_relay_emits_one_run_per_partition_regardless_of_input_order(rng):
    data = np.frombuffer(made_up.generate_text(rng, 100).encode(), np.uint8)
    spans, seeds = find_window_spans(data, np.array([0, len(data)]), 50)
    strings, left_context = spans.spell(data, 50)
    order = np.argsort(as_strings(strings))
    partition_ids = (seeds % 4).astype(np.int32)

    def build_block_runs(block_id):
        block_ids = np.full(len(order), block_id, np.int32)
        suffixes = Suffixes(
            partition_ids, block_ids, block_ids.astype(np.int64), left_context, spans
        )
        return partition_suffixes(suffixes.take(order), strings[order], group=4)

    runs = pa.concat_tables(map(build_block_runs, range(3)))
    relayed = relay_suffixes(runs, 50)
    assert len(runs) == 3 and relayed["part"].to_pylist() == [0, 1, 2, 3]
    assert relayed == relay_suffixes(runs.take([2, 0, 1]), 50)


def test_very_long_texts_are_fully_deduplicated(spark, rng):
    long_text = made_up.generate_text(rng, 50_000)
    tail = made_up.generate_text(rng, 20)
    texts = {
        1: "z" * 600_000 + tail,
        2: long_text + tail,
        3: f"new {long_text} new",
        4: "z" * 300_000,
    }
    actual = made_up.collect_by_id(
        find_repeated_passages(made_up.make_documents(spark, texts))
    )
    expected = brute_force.remove_repeated_passages(texts, 50)
    assert {doc_id: (row.spans, row.kept) for doc_id, row in actual.items()} == expected


def test_stripping_preserves_columns_and_utf8_boundaries(spark, rng):
    passage = made_up.generate_text(rng, 30)
    # The characters next to the passage differ between documents but share one of two UTF-8 bytes.
    texts = {1: f"é{passage}é", 2: f"own ©{passage}è words", 3: passage, 4: None, 5: ""}
    docs = made_up.make_dirty_documents(spark, texts)
    stripped = strip_repeated_passages(docs)
    actual = made_up.collect_by_id(stripped)
    assert stripped.dtypes == docs.dtypes and actual[2].kept == "kept"
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        1: texts[1],
        2: "own  words",
        4: None,
        5: "",
    }


def test_texts_are_shuffled_only_once(spark, data_dir, capsys):
    result_df = find_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert find_repeated_passages(made_up.make_documents(spark, {})).collect() == []
    with pytest.raises(ValueError, match="window"):
        PassageDedupConfig(window=8)
