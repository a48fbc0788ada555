"""DuckDB definitions of each streaming job's expected output after all input is processed."""

from creditloom.queries.shared_sql import (
    CONFUSION_COUNTS,
    DECISION_METRICS,
    FEATURES,
    FIRST_BAD_CODE,
    N_MISSING,
    PARSED,
    count_where,
    score_with_saved_models,
)

APPLICATION_VALIDATION_RESULTS = f"""
WITH {PARSED}
SELECT row_id,
    CASE WHEN bad_column = 'credit_risk' THEN 'bad_target'
        WHEN bad_column IS NOT NULL THEN 'bad_code' ELSE 'accepted' END AS verdict,
    bad_column, {N_MISSING} AS n_missing
FROM (
    SELECT *, if(credit_risk IN (0, 1), {FIRST_BAD_CODE}, 'credit_risk') AS bad_column FROM parsed
)
"""

DISTINCT_APPLICATIONS = f"""
WITH {PARSED}
SELECT min(row_id) AS row_id, {FEATURES}, credit_risk::INT AS credit_risk, count(*) AS n_copies
FROM parsed WHERE credit_risk IN (0, 1) GROUP BY ALL
"""

DAILY_QUALITY = f"""
WITH {PARSED}
SELECT make_timestamp(epoch_us(applied_at))::DATE AS applied_on, count(*) AS n_rows,
    {count_where('credit_risk = 1')} AS n_good, {count_where('credit_risk = 0')} AS n_bad,
    n_rows - n_good - n_bad AS n_bad_target, count({FIRST_BAD_CODE}) AS n_bad_code,
    sum({N_MISSING})::BIGINT AS n_missing_cells
FROM parsed GROUP BY applied_on
"""

CURRENT_DECISIONS = f"""
SELECT request_id, model_key, revision, make_timestamp(epoch_us(submitted_at)) AS submitted_at,
    probability, predicted_label
FROM {score_with_saved_models('loan_requests')}
QUALIFY row_number() OVER (PARTITION BY request_id, model_key ORDER BY revision DESC) = 1
"""

DAILY_RUN_METRICS = f"""
SELECT *, {DECISION_METRICS}
FROM (
    SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, {CONFUSION_COUNTS}
    FROM test_scores WHERE true_label IN (0, 1) AND predicted_label IN (0, 1) GROUP BY ALL
)
"""
