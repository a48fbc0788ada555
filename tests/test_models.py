"""Test model fitting and tuning against brute-force references on synthetic edge-case loans."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from creditloom import LOANS
from creditloom.ml import training_set, tree_scoring
from creditloom.ml.training_set import TrainingSet
from creditloom.ml.trees import Forest, Tree
from creditloom.operators.roc import compute_auc
from tests import made_up
from tests.support import (
    fit_preprocessing,
)

# Use low-cardinality features so that MLlib evaluates every possible split threshold.
LOW_CARDINALITY_SPEC = replace(
    LOANS,
    features=("checking_account", "duration", "purpose"),
    continuous=(),
    allowed_codes={},
)


@pytest.fixture(scope="module")
def table():
    return pd.DataFrame(made_up.generate_loans(random.Random(3), range(600)))[
        ["loan_id", *LOANS.columns]
    ]


@pytest.fixture(scope="module")
def loans(spark, table):
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def training(loans):
    return TrainingSet(loans, LOANS, n_folds=3)


@pytest.fixture(scope="module")
def forest(training):
    return Forest(n_trees=6, max_depth=6, min_split=10).fit(training)


def extract_features_and_labels(table, spec=LOANS):
    return table[list(spec.features)].to_numpy(float), table.credit_risk.to_numpy()


def predict_probabilities(model, loans):
    return (
        model.transform(loans).toPandas().sort_values("loan_id").probability.to_numpy()
    )


def fit_predict_reference_tree(features, labels, weights, depth, min_split, min_leaf):
    """Fit a Gini tree by exhaustive split search and return each training row's probability."""

    def compute_impurity(mask):
        positive_rate = np.average(labels[mask], weights=weights[mask])
        return weights[mask].sum() * positive_rate * (1 - positive_rate)

    probabilities = np.full(len(labels), np.average(labels, weights=weights))
    splits = [column <= value for column in features.T for value in np.unique(column)]
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf]
    if depth and splits and len(labels) >= min_split:
        left = min(
            splits, key=lambda left: compute_impurity(left) + compute_impurity(~left)
        )
        for mask in (left, ~left):
            child_data = features[mask], labels[mask], weights[mask]
            probabilities[mask] = fit_predict_reference_tree(
                *child_data, depth - 1, min_split, min_leaf
            )
    return probabilities


@pytest.mark.parametrize(
    "tree",
    [
        Tree(3, min_split=130),
        Tree(None, min_split=100, min_leaf=35, class_weight="balanced"),
    ],
)
def test_tree_matches_exhaustive_gini_reference(table, loans, tree):
    features, labels = extract_features_and_labels(table, LOW_CARDINALITY_SPEC)
    balanced = tree.class_weight == "balanced"
    weights = 1 / np.bincount(labels)[labels] if balanced else np.ones(len(labels))
    preprocessed = fit_preprocessing(features)(features)
    expected = fit_predict_reference_tree(
        preprocessed, labels, weights, *tree.cut()[1:], tree.min_leaf
    )
    assert predict_probabilities(
        tree.fit(TrainingSet(loans, LOW_CARDINALITY_SPEC)), loans
    ) == pytest.approx(expected)


def test_forest_variant_predictions_match_manual_tree_traversal(loans, forest):
    preprocessor, classifier = forest.stages
    nodes = {(node.tree, node.node): node for node in classifier.nodes.collect()}

    def predict_tree(tree_id, row, variant):
        node = nodes[tree_id, 0]
        for _ in range(variant.max_depth):
            if node.left_child >= 0 and node.n_rows >= variant.min_split:
                goes_left = row[f"_prepared_{node.feature_index}"] <= node.threshold
                node = nodes[
                    tree_id, node.left_child if goes_left else node.right_child
                ]
        return node.good_share

    variants = [
        Forest(6, n_trees=6),
        Forest(2, n_trees=5),
        Forest(6, min_split=80, n_trees=1),
    ]
    for row in classifier.add_probabilities(
        preprocessor.transform(loans), "p", variants
    ).collect():
        expected = [
            np.mean([predict_tree(t, row, v) for t in range(v.n_trees)])
            for v in variants
        ]
        assert row.p == pytest.approx(expected)


@pytest.mark.parametrize(("n_trees", "limit"), [(6, 150), (1, 12)])
def test_blockwise_scoring_matches_single_broadcast(
    loans, training, monkeypatch, n_trees, limit
):
    model = Forest(n_trees=n_trees, max_depth=6, min_split=10).fit(training)
    expected = predict_probabilities(model, loans)
    nodes_df = model.stages[1].nodes
    monkeypatch.setattr(tree_scoring, "MAX_BROADCAST_NODES", limit)
    assert list(predict_probabilities(model, loans)) == list(expected)

    tree_sizes = nodes_df.toPandas().groupby("tree").size().tolist()
    blocks = tree_scoring._iter_node_blocks(nodes_df, tree_sizes)
    block_sizes = [
        sum(len(tree["n_rows"]) - 1 for tree in block.values()) for block in blocks
    ]
    assert len(block_sizes) > 2 and max(block_sizes) <= limit + 6


def test_forest_is_deterministic_across_parallelism_settings(spark, table, monkeypatch):
    monkeypatch.setattr(training_set, "_MAX_ROWS_PER_PARTITION", 150)
    results = []
    for n_read_partitions, n_concurrent_fits in ((1, 1), (8, 8)):
        session = spark.newSession()
        session.conf.set("spark.sql.files.minPartitionNum", n_read_partitions)
        monkeypatch.setattr(training_set, "MAX_CONCURRENT_FITS", n_concurrent_fits)
        loans = session.createDataFrame(table).repartition(n_read_partitions)
        model = Forest(4, n_trees=5, trees_per_part=2).fit(TrainingSet(loans, LOANS))
        results.append(list(predict_probabilities(model, loans)))
    assert results[0] == results[1]


def test_forest_depends_on_seed_but_not_partitioning_or_row_order(loans, forest):
    estimator = Forest(n_trees=6, max_depth=6, min_split=10)
    reordered_training = TrainingSet(
        loans.repartition(7).sortWithinPartitions("amount"), LOANS
    )
    assert list(
        predict_probabilities(estimator.fit(reordered_training), loans)
    ) == list(predict_probabilities(forest, loans))
    reseeded_model = replace(estimator, seed=0).fit(reordered_training)
    assert list(predict_probabilities(reseeded_model, loans)) != list(
        predict_probabilities(forest, loans)
    )
