"""The classifier, judged on held-out documents. The spam is made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm.quality import (
    NgramFeatures,
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_documents,
)
from creditloom.operators.small import create_local_table
from tests.llm import made_up

SHARDED_TRAINING = TrainingConfig(shard_rows=100)


def make_labels(spark, rows):
    return create_local_table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def texts():
    """Generate texts where even IDs are spam, distinguishable only by the order of two words."""
    rng = random.Random(2)
    bigrams = ("buy now ", "now buy ")
    return {
        n: "".join(made_up.generate_text(rng, 3) + bigrams[n % 2] for _ in range(8))
        for n in range(400)
    }


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels(spark, [(n, n % 2) for n in range(300)])


@pytest.fixture(scope="module")
def model(spark, texts, labels):
    return fit_quality_model(
        made_up.make_documents(spark, texts), labels, SHARDED_TRAINING
    )


def test_classifies_held_out_documents_using_bigrams(spark, texts, model):
    scores = made_up.collect_by_id(
        score_documents(made_up.make_documents(spark, texts), model)
    )
    assert [scores[n].predicted for n in range(300, 400)] == [0, 1] * 50


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, texts, labels, model
):
    invalid_labels = make_labels(
        spark, [(None, 1), (301, None), (302, 7), (9999, 0), (1, 0), (2, 0)]
    )
    retrained = fit_quality_model(
        made_up.make_dirty_documents(spark, texts),
        labels.union(invalid_labels),
        SHARDED_TRAINING,
    )
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-9)


def test_scores_edge_case_texts_and_reloaded_model_agrees(spark, rng, model, out):
    texts = dict(
        enumerate(
            [*made_up.EDGE_CASE_TEXTS, "now buy ka " * 100_000, "buy now ka " * 9]
        )
    )
    docs = made_up.make_dirty_documents(spark, texts)
    scores = made_up.collect_by_id(score_documents(docs, model))
    assert scores.keys() == texts.keys() and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    assert (
        scores[0].score
        == scores[1].score
        == pytest.approx(1 / (1 + np.exp(-model.weights[0])))
    )

    model.save(spark, out)
    filtered = drop_low_quality(docs, QualityModel.load(spark, out))
    assert filtered.dtypes == docs.dtypes
    assert (
        made_up.collect_by_id(filtered).keys()
        == {n for n, row in scores.items() if row.predicted}
        != set()
    )


def test_first_update_matches_ftrl_formula(spark):
    config = TrainingConfig(
        max_rows=1, rounds=1, max_passes=1, alpha=2, beta=1, l1=0.1, l2=0.5
    )
    docs = made_up.make_documents(spark, {1: "word", 2: "other"})
    weights = fit_quality_model(
        docs, make_labels(spark, [(1, 1), (2, 1)]), config
    ).weights
    assert weights[weights != 0] == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.5)] * 2
    )


def test_features_are_l2_normalized_and_independent_of_adjacent_texts():
    ((features, values, offsets),) = NgramFeatures().rows(
        pa.array(["A b!! a", "", "a B!! a"])
    )
    first, empty, last = np.split(features, offsets[1:-1])
    assert (
        first.tolist() == last.tolist()
        and len(first) == 1 + 3 + 3
        and empty.tolist() == [0]
    )
    assert np.square(values[1 : offsets[1]]).sum() == pytest.approx(1)


def test_repetition_feature_is_shared_across_words():
    texts = pa.array(["so so so so so", "No. No. No. No.", "yes yes", "yes yes"])
    ((features, _, offsets),) = NgramFeatures().rows(texts)
    first, second, *short_runs = map(set, np.split(features, offsets[1:-1]))
    assert (
        len(first & second) == 2
        and short_runs[0] == short_runs[1]
        and short_runs[0] & first == {0}
    )


def test_empty_training_set_yields_neutral_model_that_drops_nothing(
    spark, labels, model
):
    docs = made_up.make_documents(spark, {1: "text"})
    untrained_model = fit_quality_model(docs.limit(0), labels)
    assert score_documents(docs, untrained_model).collect() == [(1, 0.5, 0)]
    assert drop_low_quality(docs, untrained_model).count() == 1
    assert score_documents(docs.limit(0), model).collect() == []
