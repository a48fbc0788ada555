"""The first stage of every model: impute missing values with exact medians, then standardise.

MLlib's built-in stages would give different results: its imputer uses an approximate median, and
its scaler uses the sample rather than the population standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql_text import double_sql, finite_sql
from creditloom.operators.distribution import value_counts
from creditloom.operators.order_statistics import OrderStatistics
from creditloom.operators.profiling import weighted_moments
from creditloom.operators.sampling import FOLD
from creditloom.operators.small import create_local_table
from creditloom.sources.scratch import materialize

# Sentinel fold number meaning that no fold is held out.
NO_FOLD = -1
_PREFIX = "_prepared_"
_SIGNIFICANT_BITS = 30


def prepared_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns added by ``FeaturePreparer``, in feature order."""
    return [name for name in df.columns if name.startswith(_PREFIX)]


class FeaturePreparer(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds an imputed and standardised copy of each input column.

    A column that was entirely missing in training is excluded from the model: its copy is always 0.
    """

    statistics = Param(
        Params._dummy(), "statistics", "fill value, center and scale by column"
    )

    def __init__(
        self,
        columns: Sequence[str] = (),
        statistics: dict[str, list[float]] | None = None,
    ) -> None:
        super().__init__()
        self._set(inputCols=list(columns), statistics=statistics or {})

    def statistics_of(self, name: str) -> list[float] | None:
        """Return a column's fill value, center and scale, or ``None`` if it is excluded."""
        return self.getOrDefault(self.statistics).get(name)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = map(self._prepared_sql, self.getInputCols())
        return dataset.selectExpr(
            "*", *[f"{sql} AS {_PREFIX}{i}" for i, sql in enumerate(exprs)]
        )

    def _prepared_sql(self, name: str) -> str:
        statistics = self.statistics_of(name)
        if statistics is None:
            return "0D"
        fill, center, scale = statistics
        imputed_sql = f"coalesce({finite_sql(name)}, {double_sql(fill)})"
        return f"({imputed_sql} - {double_sql(center)}) * {double_sql(1 / scale)}"


def fit_preparers(
    df: DataFrame, features: Sequence[str], held_out: Sequence[int]
) -> dict[int, FeaturePreparer]:
    """Fit one preparer per fold in ``held_out``, using the rows of all other folds.

    The input is scanned once: all statistics are derived from per-fold value counts.
    """
    keys = ["held_out", "column_name"]
    counts_df = (
        materialize(value_counts(df, features, by=[FOLD]), "fold-value-counts")
        .withColumn("held_out", F.explode(F.lit(list(held_out))))
        .filter(F.col("held_out") != F.col(FOLD))
    )
    quantiles = OrderStatistics(
        counts_df, keys, F.col("value"), F.col("n_rows")
    ).quantiles([0.5])
    medians_df = create_local_table(
        df.sparkSession,
        [(*key, median) for key, (median,) in quantiles.items()],
        "held_out int, column_name string, median double",
    )
    mean, sum_squares = weighted_moments(n_values=F.sum("n_rows"))
    scale = F.when(sum_squares > 0, F.sqrt(sum_squares / F.sum("n_rows"))).otherwise(
        1.0
    )
    grouped = counts_df.join(F.broadcast(medians_df), keys).groupBy(*keys)

    statistics: dict[int, dict[str, list[float]]] = {fold: {} for fold in held_out}
    for fold, name, *column_stats in grouped.agg(
        F.first("median"), mean, scale
    ).collect():
        statistics[fold][name] = _round_statistics(*column_stats)
    return {fold: FeaturePreparer(features, statistics[fold]) for fold in held_out}


def _round_statistics(fill: float, center: float, scale: float) -> list[float]:
    """Round the center and scale for reproducibility.

    A sum's low-order bits depend on partitioning and could move a value across a split threshold.
    """
    if not math.isfinite(center + scale):
        return [fill, center, scale]
    step = math.ldexp(1.0, math.frexp(scale)[1] - _SIGNIFICANT_BITS)
    return [fill, *(value - math.remainder(value, step) for value in (center, scale))]
