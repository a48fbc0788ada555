"""Exact ROC curves, AUC and threshold selection.

Each group's scores are split into slices, and tied scores are pre-aggregated or salted, so neither
a very large group nor a constant score causes task skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import to_wide_decimal
from creditloom.operators import metrics
from creditloom.operators.ordering import (
    SALT,
    SLICE,
    add_running_totals,
    add_quantile_slices,
)
from creditloom.operators.score_runs import compute_slice_totals
from creditloom.sources.scratch import materialize
from creditloom.spec import APPROVAL_CUTOFF


def compute_auc(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    mostly_tied: bool = False,
    few_groups: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Return ``n_good``, ``n_bad`` and the exact ``auc_roc`` (null without both classes) per group.

    The AUC is the fraction of good-bad pairs in which the good loan scores higher, with ties counting
    as half. It is also returned as the exact fraction ``auc_numerator / auc_denominator``.
    With ``mostly_tied``, equal scores are aggregated map-side and only the counts are shuffled.
    Otherwise, with ``few_groups``, each group's scores are shuffled as sorted runs instead of rows.
    The same applies to ``packed`` input, with many scores per row (``score_runs.PACKED_SCORES_SCHEMA``).
    """
    if packed:
        return _merge_slices(compute_slice_totals(scores_df, by, packed), by)
    if mostly_tied:
        counts_df = materialize(
            _count_by_score(scores_df, by, F.col("probability")), "score-counts"
        )
        return _aggregate_auc(add_quantile_slices(counts_df, "score"), by)
    if few_groups and by:
        return _merge_slices(
            compute_slice_totals(metrics.filter_valid_probabilities(scores_df), by), by
        )
    return _aggregate_auc(_count_by_slice_and_score(scores_df, by), by)


def evaluate(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, classification metrics and AUC per group from one scan.

    Only rows with both a valid prediction and a valid probability are included.
    """
    cells = ("fp", "tp")
    auc_df = _aggregate_auc(
        _count_by_slice_and_score(
            metrics.filter_valid_predictions(scores_df), by, cells
        ),
        by,
        cells,
    )
    rejected_counts = {
        "tn": F.col("n_bad") - F.col("fp"),
        "fn": F.col("n_good") - F.col("tp"),
    }
    return metrics.add_metrics(auc_df.withColumns(rejected_counts))


def compute_auc_bounds(
    scores_df: DataFrame, by: Sequence[str] = (), n_bins: int = 1024
) -> DataFrame:
    """Compute guaranteed AUC bounds from binned scores for each group with both classes.

    Only pairs in the same bin have an unknown order: the lower bound counts them as discordant
    and the upper bound as concordant. Each task shuffles at most one row per group and bin.
    """
    bins_df = _count_by_score(scores_df, by, F.floor(F.col("probability") * n_bins))
    n_good = to_wide_decimal(F.col("n_good"))
    totals_df = (
        bins_df.withColumn("_bad_below", _count_bad_below(by, "score"))
        .groupBy(*by)
        .agg(
            *_sums("n_good", "n_bad"),
            F.sum(n_good * F.col("_bad_below")).alias("_won"),
            F.sum(n_good * F.col("n_bad")).alias("_undecided"),
        )
    )
    n_pairs = n_good * F.col("n_bad")
    low = _safe_divide(F.col("_won"), n_pairs)
    high = _safe_divide(F.expr("_won + _undecided"), n_pairs)
    return totals_df.filter(n_pairs > 0).select(
        *by,
        "n_good",
        "n_bad",
        low.alias("auc_low"),
        high.alias("auc_high"),
        ((low + high) / 2).alias("auc_estimate"),
    )


def compute_operating_points(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC operating points per group, approving rows at or above each threshold.

    The thresholds are the distinct probabilities plus infinity, which approves nothing. Each point
    has ``fp`` and ``tp``, the group's ``n_bad`` and ``n_good``, and ``is_corner``, which is false
    where the curve's next step equals the previous one.
    """
    counts_df = _count_by_score(scores_df, by, F.col("probability"))
    cumulative_df = add_running_totals(
        counts_df, by, [-F.col("score")], ["n_bad", "n_good"]
    )
    is_highest = F.expr("n_bad_running = n_bad AND n_good_running = n_good")
    step_repeats = F.expr("n_bad <=> n_bad_next AND n_good <=> n_good_next")

    def build_point(
        threshold: Column, fp: Column, tp: Column, is_corner: Column
    ) -> Column:
        fields = {"threshold": threshold, "fp": fp, "tp": tp, "is_corner": is_corner}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    origin = build_point(F.lit(math.inf), F.lit(0), F.lit(0), F.lit(True))
    fp = F.col("n_bad_running")
    tp = F.col("n_good_running")
    point = build_point(F.col("score"), fp, tp, is_highest | ~step_repeats)
    return cumulative_df.select(
        *by,
        F.col("n_bad_total").alias("n_bad"),
        F.col("n_good_total").alias("n_good"),
        F.inline(F.when(is_highest, F.array(origin, point)).otherwise(F.array(point))),
    )


def compute_curve(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the corner points of the ROC curve with their false and true positive rates."""
    return points_df.filter("is_corner").select(
        *by, "fp", "tp", "threshold", *_roc_rates()
    )


def find_youden_threshold(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest threshold that maximizes Youden's J for each group with both classes."""
    n_good, n_bad = F.col("n_good"), F.col("n_bad")
    # Scaling J by the number of pairs gives an integer, so ties are detected exactly.
    scaled_j = (
        to_wide_decimal(F.col("tp")) * n_bad - to_wide_decimal(F.col("fp")) * n_good
    )
    fpr, tpr = _roc_rates()
    best_point = F.max(F.struct(scaled_j.alias("_index"), "threshold", "fp", "tp"))
    return (
        points_df.filter((n_good > 0) & (n_bad > 0))
        .groupBy(*by, "n_good", "n_bad")
        .agg(best_point.alias("_best"))
        .select(*by, "n_good", "n_bad", "_best.*")
        .withColumn(
            "youden_j", _safe_divide(F.col("_index"), to_wide_decimal(n_good) * n_bad)
        )
        .select(*by, "threshold", tpr, fpr, "youden_j")
    )


def find_min_cost_threshold(
    points_df: DataFrame,
    by: Sequence[str] = (),
    costs: metrics.ErrorCosts = metrics.DEFAULT_COSTS,
) -> DataFrame:
    """Return the highest minimum-cost threshold per group and its saving over the default cutoff."""
    threshold = F.col("threshold")
    fn = F.col("n_good") - F.col("tp")
    cost = costs.of_approving(F.col("fp")) + costs.of_rejecting(fn)
    outcome = F.struct(threshold, "fp", fn.alias("fn"), cost.alias("total_cost"))
    return (
        points_df.groupBy(*by)
        .agg(
            F.min_by(outcome, F.struct(cost, -threshold)).alias("_best"),
            F.min_by(cost, F.when(threshold > APPROVAL_CUTOFF, threshold)).alias(
                "default_cost"
            ),
        )
        .select(*by, "_best.*", "default_cost")
        .withColumn("saving", F.col("default_cost") - F.col("total_cost"))
    )


def _count_by_score(
    scores_df: DataFrame, by: Sequence[str], score: Column, cells: Sequence[str] = ()
) -> DataFrame:
    """Count good rows, bad rows and the given confusion matrix cells at each distinct score."""
    return (
        metrics.filter_valid_probabilities(scores_df)
        .groupBy(*by, score.alias("score"))
        .agg(
            F.expr("count_if(true_label = 1) AS n_good"),
            F.expr("count_if(true_label = 0) AS n_bad"),
            *[
                F.count_if(metrics.in_confusion_cell(cell)).alias(cell)
                for cell in cells
            ],
        )
    )


def _count_by_slice_and_score(
    scores_df: DataFrame, by: Sequence[str], cells: Sequence[str] = ()
) -> DataFrame:
    """Count rows per slice and score, with a single shuffle on group, slice and salt."""
    partition_keys = [*by, SLICE, SALT]
    sliced_df = add_quantile_slices(
        metrics.filter_valid_probabilities(scores_df), "probability"
    )
    return _count_by_score(
        sliced_df.repartition(*partition_keys),
        partition_keys,
        F.col("probability"),
        cells,
    )


def _aggregate_auc(
    counts_df: DataFrame, by: Sequence[str], cells: Sequence[str] = ()
) -> DataFrame:
    """Aggregate score counts by slice, then by group, weighting concordant pairs 2 and ties 1."""
    n_good = to_wide_decimal(F.col("n_good"))
    sums = _sums("n_good", "n_bad", *cells)
    partition_keys = [*by, SLICE, SALT]
    slice_totals_df = (
        counts_df.withColumn(
            "_points",
            n_good * (2 * _count_bad_below(partition_keys, "score") + F.col("n_bad")),
        )
        .groupBy(*partition_keys)
        .agg(*sums, F.sum("_points").alias("_points"))
    )
    return _merge_slices(slice_totals_df, by, cells)


def _merge_slices(
    slice_totals_df: DataFrame, by: Sequence[str], cells: Sequence[str] = ()
) -> DataFrame:
    """Merge slice totals into an AUC per group, adding the pairs that span two slices or salts."""
    n_good = to_wide_decimal(F.col("n_good"))
    sums = _sums("n_good", "n_bad", *cells)
    group_window = Window.partitionBy(*by).orderBy(SLICE)
    n_bad_in_slice = F.sum("n_bad").over(group_window.rangeBetween(0, 0))
    n_bad_below = F.sum("n_bad").over(group_window) - n_bad_in_slice
    # All salts of a slice share one score, so pairs across salts are ties.
    cross_pair_weight = n_good * (2 * n_bad_below + n_bad_in_slice - F.col("n_bad"))
    group_totals_df = (
        slice_totals_df.withColumn("_points", F.col("_points") + cross_pair_weight)
        .groupBy(*by)
        .agg(*sums, F.sum("_points").alias("auc_numerator"))
    )
    denominator = n_good * (2 * F.col("n_bad"))
    return group_totals_df.withColumns(
        {
            "auc_denominator": denominator,
            "auc_roc": _safe_divide(F.col("auc_numerator"), denominator),
        }
    )


def _count_bad_below(partition_keys: Sequence[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_bad").over(running_window) - F.col("n_bad")


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _roc_rates() -> tuple[Column, Column]:
    return F.try_divide("fp", "n_bad").alias("fpr"), F.try_divide("tp", "n_good").alias(
        "tpr"
    )
