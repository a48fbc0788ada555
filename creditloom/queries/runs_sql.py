"""DuckDB definitions of the queries on tracked runs."""

from creditloom.operators.tracking import METRIC_KEYS
from creditloom.queries.shared_sql import (
    CONFUSION_COUNTS,
    DECISION_METRICS,
    expand_template,
    safe_divide,
    rank_sum_auc,
    count_where,
)

_VALID_PREDICTION = "true_label IN (0, 1) AND predicted_label IN (0, 1)"
# Check NaN explicitly: DuckDB may skip a range filter based on Parquet statistics, which omit NaN.
_VALID_PROBABILITY = (
    "true_label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)"
)

_COUNTS = f"""counts AS (
    SELECT run_id, count(*) AS n_all, {CONFUSION_COUNTS}
    FROM test_scores WHERE {_VALID_PREDICTION} GROUP BY run_id
)"""

_SCORES = f"scores AS (SELECT * FROM test_scores WHERE {_VALID_PROBABILITY})"

_OPERATING_POINTS = f"""{_SCORES},
steps AS (
    SELECT run_id, probability AS threshold,
        {count_where('true_label = 0')} AS bad, {count_where('true_label = 1')} AS good
    FROM scores GROUP BY ALL
    UNION ALL SELECT DISTINCT run_id, 'inf'::DOUBLE, 0, 0 FROM scores
),
points AS (
    SELECT *, (sum(bad) OVER downwards)::BIGINT AS fp, (sum(good) OVER downwards)::BIGINT AS tp,
        (sum(bad) OVER run)::BIGINT AS n_bad, (sum(good) OVER run)::BIGINT AS n_good,
        row_number() OVER downwards > 2 AND bad = lead(bad) OVER downwards
            AND good = lead(good) OVER downwards AS is_omitted
    FROM steps
    WINDOW run AS (PARTITION BY run_id), downwards AS (PARTITION BY run_id ORDER BY threshold DESC)
)"""

_RESULTS = f"""used AS (SELECT * FROM test_scores WHERE {_VALID_PREDICTION} AND {_VALID_PROBABILITY}),
results AS (
    SELECT *, {DECISION_METRICS}, coalesce(auc_roc >= 0.75, false) AS passes_gate
    FROM (SELECT run_id, {CONFUSION_COUNTS} FROM used GROUP BY run_id)
    JOIN {rank_sum_auc('used', 'run_id')} USING (run_id)
    JOIN training_runs USING (run_id)
)"""

CONFUSION_MATRIX = f"""
WITH {_COUNTS}
SELECT run_id, true_label, predicted_label, n_rows,
    {safe_divide('100 * n_rows', 'sum(n_rows) OVER (PARTITION BY run_id, true_label)')}
        AS pct_of_class,
    100 * n_rows / n_all AS pct_of_all
FROM (
    SELECT run_id, n_all, unnest([0, 0, 1, 1]) AS true_label,
        unnest([0, 1, 0, 1]) AS predicted_label, unnest([tn, fp, fn, tp]) AS n_rows
    FROM counts
)
"""

BINARY_METRICS = (
    f"WITH {_COUNTS} SELECT run_id, n_all AS n_rows, {DECISION_METRICS} FROM counts"
)

_CLASS_METRICS = ('"precision"', "recall", "f1_score")

CLASSIFICATION_REPORTS = f"""
WITH {_COUNTS},
classes AS (
    SELECT run_id, report_line, {DECISION_METRICS}, fn + tp AS support
    FROM (
        SELECT run_id, 'good' AS report_line, tn, fp, fn, tp FROM counts
        UNION ALL SELECT run_id, 'bad', tp, fn, fp, tn FROM counts
    )
)
SELECT * EXCLUDE (accuracy) FROM classes
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, max(accuracy), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'macro_avg', {expand_template('avg(@)', _CLASS_METRICS)}, sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted_avg', {expand_template('sum(@ * support) / sum(support)', _CLASS_METRICS)},
    sum(support)::BIGINT
FROM classes GROUP BY run_id
"""

DECISION_RATES = f"""
WITH {_COUNTS}
SELECT run_id, tn + fp AS n_bad, fn + tp AS n_good,
    {safe_divide('tn', 'n_bad')} AS bad_caught, {safe_divide('fp', 'n_bad')} AS fpr,
    {safe_divide('tp', 'n_good')} AS good_approved, {safe_divide('fn', 'n_good')} AS fnr
FROM counts
"""

ERROR_COSTS = f"""
WITH {_COUNTS}
SELECT run_id, fp, fn, (fp * 2320 * 0.80)::DOUBLE AS fp_cost, (fn * 2320 * 0.05)::DOUBLE AS fn_cost,
    fp_cost + fn_cost AS total_cost
FROM counts
"""

ROC_CURVES = f"""
WITH {_OPERATING_POINTS}
SELECT run_id, fp, tp, threshold,
    {safe_divide('fp', 'n_bad')} AS fpr, {safe_divide('tp', 'n_good')} AS tpr
FROM points WHERE is_omitted IS NOT TRUE
"""

ROC_AUC = f"WITH {_SCORES} SELECT * FROM {rank_sum_auc('scores', 'run_id')}"

YOUDEN_THRESHOLDS = f"""
WITH {_OPERATING_POINTS}
SELECT run_id, threshold, tp / n_good AS tpr, fp / n_bad AS fpr, tpr - fpr AS youden_j
FROM points WHERE n_good > 0 AND n_bad > 0
QUALIFY row_number()
    OVER (PARTITION BY run_id ORDER BY tp * n_bad - fp * n_good DESC, threshold DESC) = 1
"""

MIN_COST_THRESHOLDS = f"""
WITH {_OPERATING_POINTS},
usual AS (
    SELECT run_id,
        sum(if(probability > 0.5, 1856 * (1 - true_label), 116 * true_label))::DOUBLE
            AS default_cost
    FROM scores GROUP BY run_id
)
SELECT run_id, threshold, fp, n_good - tp AS fn, (1856 * fp + 116 * fn)::DOUBLE AS total_cost,
    default_cost, default_cost - total_cost AS saving
FROM points JOIN usual USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY total_cost, threshold DESC) = 1
"""

FOLD_AND_TEST_AUC = f"""
WITH {_SCORES}, held_out AS (SELECT * FROM fold_scores WHERE {_VALID_PROBABILITY})
SELECT run_id, count(*)::INT AS n_folds, avg(folds.auc_roc) AS cv_auc_mean,
    stddev_pop(folds.auc_roc) AS cv_auc_std, max(tests.auc_roc) AS test_auc
FROM {rank_sum_auc('held_out', 'run_id, fold')} AS folds
LEFT JOIN {rank_sum_auc('scores', 'run_id')} AS tests USING (run_id)
WHERE folds.auc_roc IS NOT NULL GROUP BY run_id
"""

TUNING_GAINS = f"""
WITH {_RESULTS},
newest AS (
    SELECT * FROM results WHERE auc_roc IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY experiment_id, model_name, tuned ORDER BY started_at DESC, run_id) = 1
)
SELECT experiment_id, model_name,
    plain.run_id AS default_run_id, plain.accuracy AS default_accuracy,
    plain.auc_roc AS default_auc, searched.run_id AS tuned_run_id,
    searched.accuracy AS tuned_accuracy, searched.auc_roc AS tuned_auc,
    100 * (tuned_auc - default_auc) AS improvement
FROM newest AS plain JOIN newest AS searched USING (experiment_id, model_name)
WHERE searched.tuned AND NOT plain.tuned
"""

LEADERBOARD = f"""
WITH {_RESULTS}
SELECT run_id, experiment_id, model_name, accuracy, {expand_template('@', _CLASS_METRICS)}, auc_roc,
    passes_gate, (row_number() OVER best_first)::INT AS place
FROM results
WINDOW best_first AS (PARTITION BY experiment_id ORDER BY auc_roc DESC NULLS LAST, run_id)
"""

SELECTED_RUNS = f"""
WITH {_RESULTS}
SELECT experiment_id, run_id, model_name, auc_roc,
    CASE model_name WHEN 'logistic_regression' THEN 3 WHEN 'decision_tree' THEN 2
        WHEN 'random_forest' THEN 1 ELSE 0 END AS interpretability,
    count(*) OVER (PARTITION BY experiment_id) AS n_candidates,
    {count_where('passes_gate')} OVER (PARTITION BY experiment_id) AS n_passing
FROM results WHERE auc_roc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment_id
    ORDER BY passes_gate DESC, if(passes_gate, interpretability, 0) DESC, auc_roc DESC, run_id
) = 1
"""

_METRIC_COLUMNS = ", ".join(
    f"max(value_num) FILTER (entry_key = '{key}') AS \"{name}\""
    for name, key in METRIC_KEYS.items()
)

LATEST_RUNS = f"""
WITH latest AS (
    SELECT * FROM run_entries WHERE entry_kind = 'metric' AND NOT isnan(value_num)
    QUALIFY row_number()
        OVER (PARTITION BY run_id, entry_key ORDER BY logged_at DESC, value_num DESC) = 1
)
SELECT experiment_id, run_id,
    (row_number() OVER (PARTITION BY experiment_id ORDER BY started_at DESC, run_id))::INT AS place,
    model_name, make_timestamp(epoch_us(started_at)) AS started_at, logged.* EXCLUDE (run_id)
FROM training_runs
LEFT JOIN (SELECT run_id, {_METRIC_COLUMNS} FROM latest GROUP BY run_id) AS logged USING (run_id)
QUALIFY place <= 5
"""

MANIFEST_SUMMARIES = f"""
WITH {_RESULTS},
params AS (
    SELECT run_id, count(DISTINCT entry_key)::INT AS n_params
    FROM run_entries WHERE entry_kind = 'param' GROUP BY run_id
),
folds AS (
    SELECT run_id, {count_where('true_label = 0')} AS class_0,
        {count_where('true_label = 1')} AS class_1, count(DISTINCT fold)::INT AS cv_folds
    FROM fold_scores WHERE {_VALID_PROBABILITY} GROUP BY run_id
)
SELECT run_id, runs.model_name,
    {expand_template('coalesce(@, 0) AS @', ('n_params', 'class_0', 'class_1', 'cv_folds'))},
    {expand_template('coalesce(@, 0) AS @', ('tn', 'fp', 'fn', 'tp'))},
    auc_roc, coalesce(passes_gate, false) AS threshold_met
FROM training_runs AS runs
LEFT JOIN params USING (run_id) LEFT JOIN folds USING (run_id) LEFT JOIN results USING (run_id)
WHERE runs.run_status = 'finished'
"""
