"""Compare the prefix-filtered similarity join with a brute-force all-pairs comparison."""

from itertools import pairwise

import numpy as np
import pytest

from creditloom.llm import near_duplicates
from creditloom.llm.components import connected_components
from creditloom.llm.near_duplicates import near_duplicate_groups, similar_pairs
from creditloom.llm.shingle_prefixes import SimilarityConfig, choose_match_counts
from creditloom.operators.small import create_local_table
from tests.llm import brute_force, made_up


def generate_near_duplicates(rng):
    """Generate clusters near the similarity threshold, a sliding-window chain and exact duplicates."""
    variants = []
    for size in (3, 8, 25, 60, 150):
        original = made_up.words(rng, size)
        variants += [
            made_up.apply_random_edits(rng, original, rng.randrange(min(size, 5)))
            for _ in range(25)
        ]
        variants += [
            original[: size - n_removed] for n_removed in range(0, size // 3, 2)
        ]
    source_words = made_up.words(rng, 400)
    variants += [source_words[start : start + 80] for start in range(0, 120, 5)]
    texts = [" ".join(words) for words in variants]
    return [*made_up.EDGE_CASE_TEXTS * 2, "two\twords", *texts, *texts[::9]]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(4, 0.85, tile_rows=4)]
)
def test_groups_match_brute_force_connected_components(spark, rng, similarity):
    long_doc = made_up.words(rng, 40_000)
    texts = made_up.assign_random_ids(
        rng,
        [*generate_near_duplicates(rng), " ".join(long_doc), " ".join(long_doc[900:])],
    )
    shingles = brute_force.shingle_sets(texts, similarity.shingle_words)
    component_ids = brute_force.components(
        texts, brute_force.find_jaccard_pairs(shingles, similarity.threshold)
    )
    actual = made_up.collect_by_id(
        near_duplicate_groups(made_up.make_dirty_documents(spark, texts), similarity)
    )
    assert actual == {
        doc_id: (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in texts
    }


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(2, 0.5, tile_rows=7), SimilarityConfig(3, 0.8)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, rng, monkeypatch, similarity
):
    monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_PAIRS", 0)
    texts = made_up.assign_random_ids(rng, generate_near_duplicates(rng))
    shingles = brute_force.shingle_sets(texts, similarity.shingle_words)
    min_id_by_set = {
        frozenset(shingles[doc_id]): doc_id for doc_id in sorted(texts, reverse=True)
    }
    expected = brute_force.find_jaccard_pairs(
        {n: shingles[n] for n in min_id_by_set.values()}, similarity.threshold
    )

    pairs_df, members_df = similar_pairs(
        made_up.make_documents(spark, texts), similarity
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, score) for pair, score in expected.items()
    )
    representatives = {
        n: min_id_by_set[frozenset(shingles[n])] if shingles[n] else n for n in texts
    }
    assert dict(members_df.collect()) == representatives


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = {1: ("a", 20), 2: ("a", 17), 3: ("b", 19), 4: ("b", 16)}
    texts = {
        n: " ".join(f"{prefix}{i}" for i in range(size))
        for n, (prefix, size) in doc_specs.items()
    }
    groups = near_duplicate_groups(
        made_up.make_documents(spark, texts), SimilarityConfig(1, 0.85)
    )
    assert [row.component_id for row in sorted(groups.collect())] == [1, 1, 3, 4]


def test_large_near_duplicate_group_avoids_all_pairs_verification(
    spark, rng, monkeypatch
):
    original_verify = near_duplicates._PrefixJoin._verified
    candidate_counts = []

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(near_duplicates._PrefixJoin, "_verified", verify_spy)
    original = made_up.words(rng, 200)
    texts = {
        n: " ".join([*made_up.apply_random_edits(rng, original, 1), f"end{n}"])
        for n in range(1500)
    }
    groups = near_duplicate_groups(made_up.make_documents(spark, texts))
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(candidate_counts) < 3 * len(texts)


def test_prefix_is_extended_only_while_estimated_cost_decreases():
    # Two sets of 90 shingles need an overlap of 80, so the first match is within the first 11.
    uniform = [50] * 90
    skewed = [2] * 11 + [10**6] * 79
    frequencies = np.array(uniform + skewed)
    offsets = np.array([0, 90, 180])
    assert choose_match_counts(
        frequencies, offsets, np.array([90, 90]), SimilarityConfig()
    ).tolist() == [6, 1]


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    path_nodes = rng.sample(range(100), 40)
    star_edges = [(999, leaf) for leaf in range(200, 300)]
    random_edges = [
        (rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(70)
    ]
    edges = [
        *pairwise(path_nodes),
        *pairwise(range(100, 140)),
        *star_edges,
        *random_edges,
        *star_edges,
        (7000, 7000),
    ]
    component_ids = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_table(spark, edges, "one long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_groups(made_up.make_documents(spark, {})).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
