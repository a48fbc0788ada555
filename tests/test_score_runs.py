"""Compare AUC computed from sorted runs with row-based AUC on synthetic scores."""

import math
import random

import pytest

from creditloom.operators import score_runs
from creditloom.operators.roc import compute_auc


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(1)
    edge_cases = [0.0, -0.0, 1.0, 5e-324, None, math.nan, 1.5, *[0.5] * 9]
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([0, 1, 1, 2, None]), probability)
        for _ in range(2000)
        for probability in (
            rng.random(),
            round(rng.random(), 2),
            rng.choice(edge_cases),
        )
    ]
    schema = "run string, true_label int, probability double"
    return spark.createDataFrame([*rows, ("only good", 1, 0.3)], schema).repartition(8)


@pytest.mark.parametrize("at_once", [300, 1_000_000])
def test_sorted_run_auc_matches_row_based_auc(scores, monkeypatch, at_once):
    monkeypatch.setattr(score_runs, "_SCORES_AT_ONCE", at_once)
    monkeypatch.setattr(score_runs, "_SCORES_PER_MARK", 5)
    expected = set(compute_auc(scores, ["run"]).collect())
    assert set(compute_auc(scores, ["run"], few_groups=True).collect()) == expected


def test_constant_scores_are_distributed_evenly_across_tasks(spark):
    df = spark.range(4000, numPartitions=4)
    constant_df = df.selectExpr(
        "1 AS run", "id % 2 AS true_label", "0.5D AS probability"
    )
    totals = score_runs.compute_slice_totals(constant_df, ["run"]).collect()
    assert [row.n_good + row.n_bad for row in totals] == [1000] * 4


def test_auc_returns_no_rows_for_empty_input(scores):
    assert compute_auc(scores.limit(0), ["run"], few_groups=True).collect() == []


def test_each_score_is_computed_once(spark, scores):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    compute_auc(
        scores.mapInArrow(count_rows, scores.schema), ["run"], few_groups=True
    ).collect()
    assert row_count.value == scores.count()
