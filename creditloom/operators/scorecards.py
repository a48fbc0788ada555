"""Loan scoring with logistic regression models stored as table rows.

A scorecard has a ``model_key``, an ``intercept``, and ``fill_values``, ``centers``, ``scales``
and ``weights`` in feature order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.expressions import nested_literal
from creditloom.functions.numeric import sigmoid
from creditloom.functions.sql_text import double_sql, finite_sql, quoted
from creditloom.operators.metrics import predict_label
from creditloom.operators.small import collect_small

MAX_SCORECARDS = 100


def apply_scorecards(
    loans_df: DataFrame,
    scorecards_df: DataFrame,
    features: Sequence[str],
    max_scorecards: int = MAX_SCORECARDS,
) -> DataFrame:
    """Score each loan with each scorecard, adding ``model_key``, ``probability`` and ``predicted_label``.

    The scorecards are embedded in the plan as literals, so scoring needs no join and also works on
    streams. Null or non-finite features take the scorecard's fill value. Exceeding
    ``max_scorecards`` raises an error, as it suggests the wrong table was passed.
    """
    scorecards = collect_small(scorecards_df, "scorecards", max_scorecards)
    finite_features = {f"_finite_{name}": F.expr(finite_sql(name)) for name in features}
    log_odds = F.array(
        *[
            F.expr(_log_odds_sql(scorecard, list(finite_features)))
            for scorecard in scorecards
        ]
    )
    model_keys = nested_literal(
        [scorecard["model_key"] for scorecard in scorecards], "array<string>"
    )
    return (
        loans_df.withColumns(finite_features)
        .select("*", F.posexplode(log_odds).alias("_card", "_log_odds"))
        .withColumn("model_key", model_keys[F.col("_card")])
        .withColumn("probability", sigmoid(F.col("_log_odds")))
        .withColumn("predicted_label", predict_label(F.col("probability")))
        .drop(*finite_features, "_card", "_log_odds")
    )


def compute_rejection_reasons(
    loans_df: DataFrame,
    scorecards_df: DataFrame,
    features: Sequence[str],
    n_reasons: int = 3,
    max_scorecards: int = MAX_SCORECARDS,
) -> DataFrame:
    """Return the features that lower the log odds most for each loan that a scorecard rejects.

    Adds ``place`` (a 1-based rank), ``feature``, ``value_used`` and the negative ``contribution``
    to the columns of ``apply_scorecards``. Ties are broken by feature order.
    """
    scored_df = apply_scorecards(loans_df, scorecards_df, features, max_scorecards)
    # Safe to broadcast: apply_scorecards has already checked the number of scorecards.
    lookup_df = F.broadcast(
        scorecards_df.select("model_key", F.struct("*").alias("_card"))
    )
    scorecard = F.col("_card")
    feature_names = nested_literal(list(features), "array<string>")

    def build_term(value: Column, index: Column) -> Column:
        imputed = F.coalesce(value, scorecard["fill_values"][index])
        contribution = (
            scorecard["weights"][index]
            * (imputed - scorecard["centers"][index])
            / scorecard["scales"][index]
        )
        return F.struct(
            contribution.alias("contribution"),
            index.alias("index"),
            imputed.alias("value_used"),
        )

    terms = F.transform(
        F.expr(f"array({', '.join(map(finite_sql, features))})"), build_term
    )
    top_reasons = F.slice(
        F.sort_array(F.filter(terms, lambda t: t["contribution"] < 0)), 1, n_reasons
    )
    rejected_df = scored_df.filter("predicted_label = 0").join(lookup_df, "model_key")
    return rejected_df.select(
        *scored_df.columns, F.posexplode(top_reasons).alias("_rank", "_term")
    ).select(
        *scored_df.columns,
        (F.col("_rank") + 1).alias("place"),
        feature_names[F.col("_term.index")].alias("feature"),
        "_term.value_used",
        "_term.contribution",
    )


def get_latest_revisions(
    requests_df: DataFrame, keys: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the row with the highest ``revision`` for each key, deduplicating redelivered rows."""
    value_columns = [name for name in requests_df.columns if name not in keys]
    return requests_df.groupBy(*keys).agg(
        *[F.max_by(c, "revision").alias(c) for c in value_columns]
    )


def _log_odds_sql(scorecard: Row, columns: Sequence[str]) -> str:
    param_arrays = [
        scorecard[name] for name in ("fill_values", "centers", "scales", "weights")
    ]
    if any(len(values) != len(columns) for values in param_arrays):
        raise ValueError(
            f"{scorecard['model_key']!r} is no model of {len(columns)} features"
        )
    terms = [
        f"(coalesce({quoted(name)}, {double_sql(fill_value)}) - {double_sql(center)})"
        f" * {double_sql(weight / scale)}"
        for name, fill_value, center, scale, weight in zip(
            columns, *param_arrays, strict=True
        )
    ]
    return " + ".join([*terms, double_sql(scorecard["intercept"])])
