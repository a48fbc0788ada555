"""Tests that fits in a hyperparameter search reuse intermediate results, using synthetic loans."""

import random
from unittest.mock import Mock

import pandas as pd
import pytest

from creditloom import LOANS
from creditloom.ml import training_set, trees
from creditloom.ml.training_set import TrainingSet
from creditloom.sources.scratch import scratch_scope
from tests import made_up
from tests.support import count_jobs, collect_sorted_rows


@pytest.fixture(scope="module")
def loans(spark):
    loans_pdf = pd.DataFrame(made_up.generate_loans(random.Random(9), range(600)))[
        ["loan_id", *LOANS.columns]
    ]
    return spark.createDataFrame(loans_pdf)


@pytest.fixture(scope="module")
def training(loans):
    return TrainingSet(loans, LOANS, n_folds=2)


def test_forests_reuse_binned_rows_within_fold(training, monkeypatch):
    cut_points_spy = Mock(wraps=trees.find_cut_points)
    monkeypatch.setattr(trees, "find_cut_points", cut_points_spy)
    unweighted, weighted = (
        trees.Forest(3, class_weight=w, n_trees=2) for w in ("none", "balanced")
    )
    models = trees.Forest.fit_folds(
        training, [(unweighted, 0), (weighted, 0), (unweighted, 1)]
    )
    assert cut_points_spy.call_count == 2
    assert collect_sorted_rows(models[0].nodes) == collect_sorted_rows(
        unweighted.fit_classifier(training.without(0)).nodes
    )


def test_trees_and_forests_reuse_sample_within_fold(loans, monkeypatch):
    split_spy = Mock(wraps=training_set.exact_split)
    monkeypatch.setattr(training_set, "exact_split", split_spy)
    examples = TrainingSet(loans, LOANS, n_folds=2).without(0)
    with scratch_scope(loans.sparkSession):
        trees.Tree(1, max_fit_rows=100).fit_classifier(examples)
    trees.Forest(1, n_trees=2, max_fit_rows=100).fit_classifier(examples)
    assert split_spy.call_count == 1
    assert collect_sorted_rows(examples.at_most(100, 1).rows) != collect_sorted_rows(
        examples.at_most(100, 2).rows
    )


def test_large_training_set_is_split_into_files_without_shuffle(
    spark, loans, monkeypatch
):
    datasets, df = [], loans.coalesce(1)
    n_jobs_with_shuffle = count_jobs(
        spark, lambda: datasets.append(TrainingSet(df, LOANS))
    )
    monkeypatch.setattr(training_set, "_MAX_ROWS_PER_PARTITION", 150)
    assert (
        count_jobs(spark, lambda: datasets.append(TrainingSet(df, LOANS)))
        < n_jobs_with_shuffle
    )
    small, large = datasets
    assert len(large.rows.inputFiles()) == 4 and collect_sorted_rows(
        large.rows
    ) == collect_sorted_rows(small.rows)
