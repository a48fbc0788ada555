"""Test forest training on synthetic data against statistics recomputed from bootstrap samples."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from creditloom import LOANS
from creditloom.ml import gini
from creditloom.ml.gini import SplitRules, grow_subtree
from creditloom.ml.training_set import TrainingSet
from creditloom.ml.trees import Forest
from tests import made_up
from tests.support import count_jobs


@pytest.fixture(scope="module")
def training(spark):
    loans_pdf = pd.DataFrame(made_up.generate_loans(random.Random(5), range(600)))[
        ["loan_id", *LOANS.columns]
    ]
    return TrainingSet(spark.createDataFrame(loans_pdf), LOANS)


def test_job_count_does_not_grow_with_tree_count_or_depth(spark, training):
    baseline_job_count = count_jobs(spark, lambda: Forest(1, n_trees=2).fit(training))
    assert (
        count_jobs(spark, lambda: Forest(None, n_trees=60).fit(training))
        <= baseline_job_count
    )


@pytest.mark.parametrize(
    ("weights", "depth", "min_split", "min_leaf"),
    [((1, 1), 30, 2, 1), ((1.7, 0.7), 5, 20, 4)],
)
def test_each_node_selects_best_split_among_candidate_features(
    weights, depth, min_split, min_leaf
):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 4, (6, 500), "u1")
    labels = (bins[0] + bins[1] + rng.integers(0, 5, 500) > 4).astype("u1")
    split_thresholds = np.tile([0.5, 1.5, 2.5], (6, 1))
    seeds = np.array([7], "u8")
    rules = SplitRules(split_thresholds, weights, seeds, depth, min_split, min_leaf)
    bootstrap_counts = rules.draws(0, np.arange(500, dtype="u8"))
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.2
    )
    nodes = grow_subtree(
        rules,
        0,
        1,
        bins[:, bootstrap_counts > 0],
        labels[bootstrap_counts > 0],
        bootstrap_counts[bootstrap_counts > 0],
    )

    def compute_positive_rate(rows):
        return np.average(labels[rows], weights=np.take(weights, labels[rows]))

    def compute_impurity(rows):
        return (
            np.take(weights, labels[rows]).sum()
            * compute_positive_rate(rows)
            * (1 - compute_positive_rate(rows))
        )

    def split_rows(rows, feature, threshold):
        return (
            rows[bins[feature, rows] <= threshold],
            rows[bins[feature, rows] > threshold],
        )

    stack = [(0, 1, np.repeat(np.arange(500), bootstrap_counts))]
    for node in pd.DataFrame(nodes).itertuples():
        node_id, heap_index, rows = stack.pop()
        assert (node.node, node.n_rows) == (node_id, len(rows))
        assert node.good_share == pytest.approx(compute_positive_rate(rows))
        gains = {}
        for feature in rules.candidates(0, np.array([heap_index])).features[0]:
            for threshold in split_thresholds[feature]:
                children = split_rows(rows, feature, threshold)
                if (
                    heap_index < 2**depth
                    and len(rows) >= min_split
                    and min(map(len, children)) >= min_leaf
                ):
                    gains[feature, threshold] = compute_impurity(rows) - sum(
                        map(compute_impurity, children)
                    )
        assert node.impurity_drop == pytest.approx(max(gains.values(), default=0))
        if node.left_child >= 0:
            assert gains[node.feature_index, node.threshold] == pytest.approx(
                node.impurity_drop
            )
            left, right = split_rows(rows, node.feature_index, node.threshold)
            stack += [
                (node.right_child, 2 * heap_index + 1, right),
                (node.left_child, 2 * heap_index, left),
            ]
    assert not stack and len(nodes["node"]) > 20


@pytest.mark.parametrize(("n_bins", "bin_type"), [(32, "u1"), (300, "u2")])
def test_splits_are_independent_of_large_node_threshold(monkeypatch, n_bins, bin_type):
    rng = np.random.default_rng(1)
    cardinalities = [1, 2, 3, 5, 10, n_bins, n_bins]
    bins = np.array(
        [rng.integers(0, cardinality, 6000) for cardinality in cardinalities], bin_type
    )
    labels = (bins[3] + bins[4] + rng.integers(0, 9, 6000) > 9).astype(bin_type)
    bin_indices = np.arange(n_bins - 1.0)
    split_thresholds = np.array(
        [
            np.where(bin_indices < cardinality - 1, bin_indices + 0.5, np.nan)
            for cardinality in cardinalities
        ]
    )
    rules = SplitRules(split_thresholds, (1.7, 0.7), np.array([7], "u8"), 30, 2, 1)
    bootstrap_counts = rng.integers(1, 4, 6000).astype(bin_type)
    trees = []
    for large_node_threshold in (10**9, 200, 1):
        monkeypatch.setattr(gini, "_CROWD", large_node_threshold)
        monkeypatch.setattr(gini, "_ROWS_AT_ONCE", 700)
        trees.append(
            pd.DataFrame(grow_subtree(rules, 0, 1, bins, labels, bootstrap_counts))
        )
    assert len(trees[0]) > 500 and all(nodes.equals(trees[0]) for nodes in trees)
