"""Streaming jobs that score incoming loan requests and monitor decision quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import utc_date
from creditloom.operators import metrics
from creditloom.operators.scorecards import apply_scorecards, get_latest_revisions
from creditloom.spec import LOANS
from creditloom.streaming.merged_table import MergedTable


class CurrentDecisions(MergedTable):
    """Each scorecard's decision on the highest revision of each request."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorecards_df: DataFrame,
        features: Sequence[str] = LOANS.features,
    ) -> None:
        super().__init__(spark, folder, ["request_id", "model_key"])
        self._scorecards = scorecards_df
        self._features = features

    def updates(self, stream_df: DataFrame) -> DataFrame:
        scored_df = apply_scorecards(stream_df, self._scorecards, self._features)
        return scored_df.select(
            *self.keys, "revision", "submitted_at", "probability", "predicted_label"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_revisions(df, self.keys)


class DailyRunMetrics(MergedTable):
    """Confusion matrix counts and classification metrics per run and UTC date of ``scored_at``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ["run_id", "scored_on"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return metrics.filter_valid_predictions(stream_df).select(
            "run_id",
            utc_date(F.col("scored_at")).alias("scored_on"),
            *[
                metrics.in_confusion_cell(cell).cast("long").alias(cell)
                for cell in metrics.CONFUSION_CELL_LABELS
            ],
        )

    def merge(self, df: DataFrame) -> DataFrame:
        count_exprs = [
            F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELL_LABELS
        ]
        return metrics.add_metrics(df.groupBy(*self.keys).agg(*count_exprs)).drop(
            "n_rows"
        )
