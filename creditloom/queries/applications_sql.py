"""DuckDB definitions of the queries on raw applications."""

from creditloom.queries.shared_sql import (
    COLUMN_STATISTICS,
    FEATURES,
    FIRST_BAD_CODE,
    LOAN_COLUMNS,
    N_MISSING,
    PARSED,
    RAW_TEXT,
    RENAMES,
    cells,
    expand_template,
    iqr_fences,
    impute_table,
    finite_or_null,
    with_null_row,
    safe_divide,
    count_where,
    strip_text,
)
from creditloom.spec import LOANS

_TEXT_LABEL = """CASE WHEN target_text IN ('0', '0.0') THEN 0
    WHEN target_text IN ('1', '1.0') THEN 1 END"""

_CLEANING_CTES = f"""{PARSED},
labelled AS (SELECT *, {N_MISSING} AS n_gaps FROM parsed WHERE credit_risk IN (0, 1)),
repaired AS {impute_table('labelled')},
clean AS (
    SELECT min(row_id) AS row_id, {FEATURES}, credit_risk::INT AS credit_risk
    FROM repaired WHERE {N_MISSING} = 0 AND {FIRST_BAD_CODE} IS NULL GROUP BY ALL
)"""

_ROW_STATUS_CTES = f"""{_CLEANING_CTES},
fates AS (
    SELECT branch_id, 'bad_target' AS fate, 0 AS n_filled
    FROM parsed ANTI JOIN labelled USING (row_id)
    UNION ALL
    SELECT branch_id,
        CASE WHEN {N_MISSING} > 0 THEN 'incomplete'
            WHEN {FIRST_BAD_CODE} IS NOT NULL THEN 'bad_code'
            WHEN row_id IN (SELECT row_id FROM clean) THEN 'final_rows'
            ELSE 'duplicates' END,
        n_gaps - {N_MISSING}
    FROM repaired
)"""

_ROW_STATUSES = ("bad_target", "incomplete", "bad_code", "duplicates", "final_rows")
_ROW_STATUS_COUNTS = expand_template(count_where("fate = '@'") + " AS @", _ROW_STATUSES)
_CLEANING_COUNTS = f"""count(*) AS original_rows, {_ROW_STATUS_COUNTS},
    coalesce(sum(n_filled), 0)::BIGINT AS cells_filled"""
_RETENTION = f"{safe_divide('100 * final_rows', 'original_rows')} AS retention_pct"

FIRST_APPLICATIONS = f"""
SELECT row_id, (row_number() OVER (ORDER BY row_id))::INT AS place, {expand_template('@', RAW_TEXT)}
FROM loan_applications QUALIFY place <= 5
"""

RENAMED_APPLICATIONS = f"""
SELECT row_id, branch_id, applied_at,
    {', '.join(f'{raw} AS {name}' for raw, name in RENAMES)}
FROM loan_applications
"""

STRIPPED_APPLICATIONS = f"""
SELECT row_id, {expand_template(strip_text('@') + ' AS @', RAW_TEXT)} FROM loan_applications
"""

PARSED_APPLICATIONS = f"WITH {PARSED} SELECT row_id, {LOAN_COLUMNS} FROM parsed"

LABELLED_APPLICATIONS = f"""
WITH {PARSED}
SELECT row_id, {FEATURES}, credit_risk::INT AS credit_risk FROM parsed WHERE credit_risk IN (0, 1)
"""

TARGET_VALUE_AUDIT = f"""
WITH {PARSED}
SELECT target_text, count(*) AS n_rows,
    CASE credit_risk WHEN 0 THEN 0 WHEN 1 THEN 1 END AS numeric_label, {_TEXT_LABEL} AS text_label
FROM parsed GROUP BY ALL
"""

ENCODED_LABELS = f"""
WITH {PARSED}
SELECT row_id, label_text, (dense_rank() OVER (ORDER BY label_text) - 1)::INT AS label_code
FROM (SELECT row_id, ({_TEXT_LABEL})::VARCHAR AS label_text FROM parsed)
WHERE label_text IS NOT NULL
"""

MISSING_VALUE_COUNTS = f"""
WITH {PARSED}
SELECT feature, count(*) - count(value) AS n_missing, 100 * n_missing / count(*) AS missing_pct
FROM {cells('parsed', LOANS.features)} GROUP BY feature HAVING n_missing > 0
"""

IMPUTATION_SUMMARY = f"""
WITH {_CLEANING_CTES}
SELECT feature, if(feature IN {LOANS.continuous}, 'median', 'mode') AS strategy,
    later.value AS fill_value, count(*) AS n_missing
FROM {cells('labelled', LOANS.features, 'row_id')} AS earlier
JOIN {cells('repaired', LOANS.features, 'row_id')} AS later USING (row_id, feature)
WHERE earlier.value IS NULL GROUP BY ALL
"""

INVALID_CODES = f"""
WITH {_CLEANING_CTES}, charged AS (SELECT *, {FIRST_BAD_CODE} AS offender FROM repaired)
SELECT feature, value AS invalid_value, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY feature))::BIGINT AS feature_rows
FROM {cells('charged', LOANS.coded, 'offender')} WHERE feature = offender GROUP BY feature, value
"""

CLEAN_APPLICATIONS = f"WITH {_CLEANING_CTES} SELECT * FROM clean"

_CAPPED = "least(greatest(@, {}), {}) AS @".format(*iqr_fences("uncapped", 3))

CAPPED_APPLICATIONS = f"""
WITH {PARSED},
uncapped AS (
    SELECT min(row_id) AS row_id, {FEATURES}, {_TEXT_LABEL} AS credit_risk
    FROM {impute_table('parsed')}
    WHERE {N_MISSING} = 0 AND {FIRST_BAD_CODE} IS NULL AND {_TEXT_LABEL} IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE ({expand_template(_CAPPED, LOANS.continuous)}) FROM uncapped
"""

CLEANING_SUMMARY = f"""
WITH {_ROW_STATUS_CTES}
SELECT {_CLEANING_COUNTS},
    {safe_divide('100 * (original_rows - final_rows)', 'original_rows')} AS removed_pct, {_RETENTION}
FROM fates
"""

CLEANING_SUMMARY_BY_BRANCH = f"""
WITH {_ROW_STATUS_CTES} SELECT branch_id, {_CLEANING_COUNTS}, {_RETENTION} FROM fates GROUP BY branch_id
"""

BORROWER_CLASSES = f"""
WITH {_CLEANING_CTES}
SELECT credit_risk, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM clean) AS pct,
    {expand_template(finite_or_null('avg(@)') + ' AS mean_@', LOANS.continuous)}
FROM clean GROUP BY credit_risk
"""

CLEAN_COLUMN_STATISTICS = f"""
WITH {_CLEANING_CTES}
SELECT feature AS column_name, count(value) AS n_rows, {COLUMN_STATISTICS},
    {finite_or_null('corr(value, credit_risk)')} AS target_r
FROM {cells(with_null_row('clean'), LOANS.columns, 'credit_risk')} GROUP BY feature
"""

FEATURE_REVIEW = f"""
WITH {_CLEANING_CTES},
clean_cells AS {cells(with_null_row('clean'), LOANS.features, 'row_id', 'credit_risk')},
singles AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        {finite_or_null('corr(value, credit_risk)')} AS target_r
    FROM clean_cells GROUP BY feature
),
outliers AS (
    SELECT feature,
        {count_where('value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)')} AS n_outliers,
        {safe_divide('100 * n_outliers', 'count(value)')} AS outlier_pct
    FROM clean_cells JOIN singles USING (feature)
    WHERE feature IN {LOANS.continuous} GROUP BY feature
),
pairs AS (
    SELECT a.feature, abs({finite_or_null('corr(a.value, b.value)')}) AS abs_r
    FROM clean_cells AS a JOIN clean_cells AS b ON a.row_id IS NOT DISTINCT FROM b.row_id
    WHERE a.feature <> b.feature GROUP BY a.feature, b.feature
)
SELECT feature, n_outliers, outlier_pct, target_r,
    (row_number() OVER (ORDER BY target_r DESC NULLS LAST, feature))::INT AS place,
    max_abs_r, coalesce(max_abs_r > 0.8, false) AS collinear
FROM singles
LEFT JOIN outliers USING (feature)
JOIN (SELECT feature, max(abs_r) AS max_abs_r FROM pairs GROUP BY feature) USING (feature)
"""
