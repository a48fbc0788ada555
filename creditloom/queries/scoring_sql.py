"""DuckDB definitions of the queries that apply the saved models."""

from creditloom.queries.shared_sql import (
    CONFUSION_COUNTS,
    DECISION_METRICS,
    cells,
    finite_or_null,
    rank_sum_auc,
    score_with_saved_models,
)
from creditloom.spec import LOANS


def _holdout_results_sql(keys: str) -> str:
    return f"""scored AS (
        SELECT *, credit_risk AS true_label FROM {score_with_saved_models('holdout_loans')}
    ),
    counts AS (SELECT {keys}, count(*) AS n_rows, {CONFUSION_COUNTS} FROM scored GROUP BY {keys}),
    areas AS {rank_sum_auc('scored', keys)}"""


REQUEST_DECISIONS = f"""
SELECT DISTINCT request_id, revision, model_key, probability, predicted_label
FROM {score_with_saved_models('loan_requests')}
"""

REJECTION_REASONS = f"""
WITH current_requests AS (
    SELECT * FROM loan_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY revision DESC) = 1
),
rejected AS (SELECT * FROM {score_with_saved_models('current_requests')} WHERE predicted_label = 0),
terms AS (
    SELECT request_id, model_key, revision, probability, feature,
        list_position({list(LOANS.features)}, feature) AS i,
        coalesce({finite_or_null('value')}, fill_values[i]) AS value_used,
        weights[i] * (value_used - centers[i]) / scales[i] AS contribution
    FROM {cells('rejected', LOANS.features, '*')}
)
SELECT request_id, model_key,
    (row_number() OVER (PARTITION BY request_id, model_key ORDER BY contribution, i))::INT AS place,
    revision, probability, feature, value_used, contribution
FROM terms WHERE contribution < 0 QUALIFY place <= 3
"""

HOLDOUT_METRICS = f"""
WITH {_holdout_results_sql('model_key')},
every_model AS (
    SELECT model_key, count(loan_id) AS n_rows, {CONFUSION_COUNTS}
    FROM saved_models LEFT JOIN scored USING (model_key) GROUP BY model_key
)
SELECT every_model.*, {DECISION_METRICS}, auc_roc FROM every_model LEFT JOIN areas USING (model_key)
"""

HOLDOUT_METRICS_BY_BRANCH = f"""
WITH {_holdout_results_sql('model_key, branch_id')}
SELECT counts.model_key, counts.branch_id, n_rows, fp, fn, (tn + tp) / n_rows AS accuracy,
    auc_roc, auc_roc >= 0.75 AS passes_gate
FROM counts JOIN areas
    ON counts.model_key = areas.model_key AND counts.branch_id IS NOT DISTINCT FROM areas.branch_id
"""
