"""Test metrics, ROC curves and model selection on cases that can be verified by hand."""

from decimal import Decimal

import numpy as np
import pytest

from creditloom import LOANS
from creditloom.operators import metrics, roc
from creditloom.operators.scorecards import apply_scorecards, compute_rejection_reasons
from creditloom.operators.small import create_local_table
from creditloom.queries import runs
from creditloom.sources.tables import SCHEMAS, read_table
from tests.support import compute_pairwise_auc, collect_sorted_rows


def make_predictions_df(spark, labels, probabilities):
    rows = [
        (label, int(p > 0.5), p) for label, p in zip(labels, probabilities, strict=True)
    ]
    return create_local_table(
        spark, rows, "true_label int, predicted_label int, probability double"
    )


def make_model_results_df(spark, auc_fractions):
    rows = [
        (name, num / denom, Decimal(num), Decimal(denom))
        for name, (num, denom) in auc_fractions.items()
    ]
    fraction_schema = "auc_numerator decimal(38,0), auc_denominator decimal(38,0)"
    return create_local_table(
        spark, rows, f"model_name string, auc_roc double, {fraction_schema}"
    )


@pytest.fixture
def counts(spark):
    predictions_df = make_predictions_df(
        spark, [0] * 51 + [1] * 119, [0.2] * 42 + [0.8] * 9 + [0.2] * 39 + [0.8] * 80
    )
    return metrics.compute_confusion_counts(predictions_df)


def test_computes_metrics_from_known_confusion_matrix(counts):
    assert collect_sorted_rows(counts) == [(42, 9, 39, 80)]
    (actual,) = collect_sorted_rows(
        metrics.add_metrics(counts), *metrics.DECISION_METRICS
    )
    assert actual == pytest.approx((0.717647, 0.898876, 0.672269, 0.769231), abs=1e-6)
    assert ("bad", 42 / 81, 42 / 51, 84 / 132, 51) in collect_sorted_rows(
        metrics.build_classification_report(counts)
    )
    assert collect_sorted_rows(metrics.compute_lending_rates(counts)) == [
        (51, 119, 42 / 51, 9 / 51, 80 / 119, 39 / 119)
    ]


def test_error_costs_use_default_and_custom_parameters(counts):
    assert collect_sorted_rows(metrics.compute_error_costs(counts)) == [
        (9, 39, 16_704, 4_524, 21_228)
    ]
    custom_costs = metrics.ErrorCosts(
        loan_value=100, default_loss_rate=1, lost_profit_rate=0.5
    )
    assert collect_sorted_rows(
        metrics.compute_error_costs(counts, costs=custom_costs), "total_cost"
    ) == [(900 + 1950,)]


def test_auc_counts_ties_as_half_and_threshold_ties_use_highest_value(spark):
    predictions_df = make_predictions_df(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    assert roc.compute_auc(predictions_df).first().auc_roc == 0.875
    points_df = roc.compute_operating_points(predictions_df)
    assert collect_sorted_rows(roc.find_youden_threshold(points_df)) == [
        (0.9, 0.5, 0, 0.5)
    ]
    equal_costs = metrics.ErrorCosts(1, 1, 1)
    assert collect_sorted_rows(
        roc.find_min_cost_threshold(points_df, costs=equal_costs)
    ) == [(0.9, 0, 1, 1, 1, 0)]


def test_auc_across_range_slices_matches_pairwise_auc(slicing_spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 6000)
    probabilities = np.where(
        rng.random(6000) < 0.4, 0.5, (rng.random(6000) + labels / 4) / 1.25
    )
    predictions_df = make_predictions_df(
        slicing_spark, labels.tolist(), probabilities.tolist()
    )
    actual = roc.compute_auc(predictions_df).first()
    assert actual.auc_roc == pytest.approx(
        compute_pairwise_auc(labels, probabilities), abs=1e-12
    )


def test_approx_auc_bounds_contain_exact_auc_with_width_limited_by_near_ties(
    spark, larger_data_dir
):
    valid_df = metrics.filter_valid_probabilities(
        read_table(spark, larger_data_dir, "test_scores")
    )
    scores_by_run = valid_df.toPandas().groupby("run_id")
    bounds = runs.approx_roc_auc(spark, larger_data_dir).collect()
    assert len(bounds) == (scores_by_run.true_label.nunique() == 2).sum()
    for run in bounds:
        run_pdf = scores_by_run.get_group(run.run_id)
        good_scores, bad_scores = (
            run_pdf.probability[run_pdf.true_label == label].to_numpy()
            for label in (1, 0)
        )
        exact_auc = compute_pairwise_auc(run_pdf.true_label, run_pdf.probability)
        assert (run.n_good, run.n_bad) == (len(good_scores), len(bad_scores))
        assert run.auc_low - 1e-9 <= exact_auc <= run.auc_high + 1e-9
        assert (
            run.auc_high - run.auc_low
            <= (abs(good_scores[:, None] - bad_scores) <= 0.001).mean() + 1e-9
        )
        assert run.auc_estimate == (run.auc_low + run.auc_high) / 2


def test_apply_scorecards_enforces_max_scorecards(spark, data_dir):
    loans_df, scorecards_df = (
        read_table(spark, data_dir, name) for name in ("holdout_loans", "saved_models")
    )
    with pytest.raises(ValueError, match="at most 2 scorecards"):
        apply_scorecards(loans_df, scorecards_df, LOANS.features, max_scorecards=2)


def test_rejection_reasons_rank_by_most_negative_contribution_then_feature_order(spark):
    scorecard = ("m", 1.0, [0, 0, 0, -4], [0, 0, 1, 0], [1, 2, 1, 1], [1, 1, -1, 1])
    loans = [(1, -1, -2, 2, None), (2, -1, 0, 1, 0), (3, -1, 1, 1, 0)]
    reasons_df = compute_rejection_reasons(
        create_local_table(
            spark, loans, "id int, z double, y double, x double, w double"
        ),
        create_local_table(spark, [scorecard], SCHEMAS["saved_models"]),
        ["z", "y", "x", "w"],
    )
    assert collect_sorted_rows(
        reasons_df, "id", "place", "feature", "value_used", "contribution"
    ) == [
        (1, 1, "w", -4, -4),
        (1, 2, "z", -1, -1),
        (1, 3, "y", -2, -1),
        (2, 1, "z", -1, -1),
    ]
