"""Test packed forests against their node tables using synthetic loans."""

import random

import pandas as pd
import pytest

from creditloom import LOANS
from creditloom.ml import tree_scoring
from creditloom.ml.training_set import TrainingSet
from creditloom.ml.trees import Forest
from tests import made_up
from tests.support import count_jobs

FOREST_VARIANTS = [
    Forest(None, n_trees=6),
    Forest(1, n_trees=5),
    Forest(9, min_split=500, n_trees=2),
]


@pytest.fixture(scope="module")
def training(spark):
    loans_pdf = pd.DataFrame(made_up.generate_loans(random.Random(8), range(600)))[
        ["loan_id", *LOANS.columns]
    ]
    return TrainingSet(spark.createDataFrame(loans_pdf), LOANS)


def predict_probabilities_by_loan(training, classifier):
    preprocessed_df = training.without().preparer.transform(training.rows)
    return dict(
        classifier.add_probabilities(preprocessed_df, "p", FOREST_VARIANTS)
        .select("loan_id", "p")
        .collect()
    )


def test_packed_forest_over_broadcast_node_limit_is_scored_in_one_pass(
    spark, training, monkeypatch
):
    classifier = FOREST_VARIANTS[0].fit(training).stages[1]
    baseline_job_count = count_jobs(
        spark, lambda: predict_probabilities_by_loan(training, classifier)
    )
    monkeypatch.setattr(
        tree_scoring, "MAX_BROADCAST_NODES", classifier.nodes.count() // 3
    )
    assert (
        count_jobs(spark, lambda: predict_probabilities_by_loan(training, classifier))
        == baseline_job_count
    )
