"""Confusion counts of a scored table, and the metrics, rates and costs derived from them.

A scored table has ``true_label``, ``predicted_label`` and ``probability``. Class 1, a good loan,
is the positive class, so a false positive is a bad loan that was approved. The ``by`` columns
are grouping keys, such as run, model, fold or branch; each group is evaluated separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import percent, ratio_or_zero
from creditloom.spec import APPROVAL_CUTOFF

# Maps each confusion matrix cell to its (true label, predicted label).
CONFUSION_CELL_LABELS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
DECISION_METRICS = ("accuracy", "precision", "recall", "f1_score")
METRICS = (*DECISION_METRICS, "auc_roc")


@dataclass(frozen=True)
class ErrorCosts:
    """Misclassification costs, assuming every loan has the same value.

    Attributes:
        loan_value: the amount of a typical loan.
        default_loss_rate: the fraction of the loan value lost when a bad loan is approved.
        lost_profit_rate: the fraction of the loan value forgone when a good loan is rejected.
    """

    loan_value: float = 2320.0
    default_loss_rate: float = 0.80
    lost_profit_rate: float = 0.05

    def of_approving(self, n_bad_loans: Column) -> Column:
        """Return the loss from approving the given number of bad loans."""
        return n_bad_loans * float(self.loan_value * self.default_loss_rate)

    def of_rejecting(self, n_good_loans: Column) -> Column:
        """Return the profit lost by rejecting the given number of good loans."""
        return n_good_loans * float(self.loan_value * self.lost_profit_rate)


DEFAULT_COSTS = ErrorCosts()


def predict_label(probability: Column) -> Column:
    """Convert a repayment probability to a predicted label using ``APPROVAL_CUTOFF``."""
    return (probability > APPROVAL_CUTOFF).cast("int")


def filter_valid_predictions(scores: DataFrame) -> DataFrame:
    """Keep the rows whose true and predicted labels are both 0 or 1."""
    return scores.filter("true_label IN (0, 1) AND predicted_label IN (0, 1)")


def filter_valid_probabilities(scores: DataFrame) -> DataFrame:
    """Keep the rows whose true label is 0 or 1 and whose probability is in [0, 1]."""
    return scores.filter(
        "true_label IN (0, 1) AND probability >= 0 AND probability <= 1"
    )


def in_confusion_cell(cell: str) -> Column:
    """Return whether a row belongs to the given confusion matrix cell."""
    true_label, predicted_label = CONFUSION_CELL_LABELS[cell]
    return F.expr(f"true_label = {true_label} AND predicted_label = {predicted_label}")


def compute_confusion_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate scores to ``(*by, tn, fp, fn, tp)``, the input to the operators below."""
    counts = [
        F.count_if(in_confusion_cell(cell)).alias(cell)
        for cell in CONFUSION_CELL_LABELS
    ]
    return filter_valid_predictions(scores).groupBy(*by).agg(*counts)


def add_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n_rows``, accuracy, precision, recall and F1; an undefined ratio is 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELL_LABELS)
    n_rows = tn + fp + fn + tp
    accuracy = ratio_or_zero(tn + tp, n_rows)
    return counts.withColumns(
        {"n_rows": n_rows, "accuracy": accuracy, **_class_metrics(tp, fp, fn)}
    )


def build_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and cell, with its percentage of the true class and of all rows."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELL_LABELS)
    class_counts = {0: tn + fp, 1: fn + tp}
    cells = [
        F.struct(
            F.lit(true_label).alias("true_label"),
            F.lit(predicted_label).alias("predicted_label"),
            F.col(cell).alias("n_rows"),
            percent(F.col(cell), class_counts[true_label]).alias("pct_of_class"),
            percent(F.col(cell), class_counts[0] + class_counts[1]).alias("pct_of_all"),
        )
        for cell, (true_label, predicted_label) in CONFUSION_CELL_LABELS.items()
    ]
    return counts.select(*by, F.inline(F.array(*cells)))


def build_classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows per group: one per class, accuracy, and the macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELL_LABELS)
    n_bad, n_good = tn + fp, fn + tp
    n_rows = n_bad + n_good
    bad = _class_metrics(tn, fn, fp)
    good = _class_metrics(tp, fp, fn)
    accuracy = dict.fromkeys(good, F.lit(None)) | {
        "f1_score": ratio_or_zero(tn + tp, n_rows)
    }
    macro_avg = {name: (bad[name] + good[name]) / 2 for name in good}
    weighted_avg = {
        name: ratio_or_zero(bad[name] * n_bad + good[name] * n_good, n_rows)
        for name in good
    }

    def build_row(title: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return F.struct(
            F.lit(title).alias("report_line"), *metric_cols, support.alias("support")
        )

    report_rows = F.array(
        build_row("bad", bad, n_bad),
        build_row("good", good, n_good),
        build_row("accuracy", accuracy, n_rows),
        build_row("macro_avg", macro_avg, n_rows),
        build_row("weighted_avg", weighted_avg, n_rows),
    )
    return counts.select(*by, F.inline(report_rows))


def compute_lending_rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute specificity, recall, FPR and FNR. Rates for an absent class are null."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELL_LABELS)
    n_bad, n_good = tn + fp, fn + tp
    return counts.select(
        *by,
        n_bad.alias("n_bad"),
        n_good.alias("n_good"),
        F.try_divide(tn, n_bad).alias("bad_caught"),
        F.try_divide(fp, n_bad).alias("fpr"),
        F.try_divide(tp, n_good).alias("good_approved"),
        F.try_divide(fn, n_good).alias("fnr"),
    )


def compute_error_costs(
    counts: DataFrame, by: Sequence[str] = (), costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Compute the cost of approved bad loans and rejected good loans."""
    fp_cost = costs.of_approving(F.col("fp"))
    fn_cost = costs.of_rejecting(F.col("fn"))
    return counts.select(
        *by,
        "fp",
        "fn",
        fp_cost.alias("fp_cost"),
        fn_cost.alias("fn_cost"),
        (fp_cost + fn_cost).alias("total_cost"),
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
