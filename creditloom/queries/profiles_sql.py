"""DuckDB definitions of the queries that profile the settled loans."""

from creditloom.operators.features import DERIVED_FEATURES
from creditloom.queries import shared_sql
from creditloom.queries.shared_sql import (
    DERIVED_COLUMNS,
    RAW_TEXT,
    SETTLED,
    cells,
    expand_template,
    finite_or_null,
    with_null_row,
    safe_divide,
    count_where,
)
from creditloom.spec import APPLICATIONS, LOANS


def _table_profile_sql(
    name: str, source: str, column_counts: str, columns: tuple, dedup_columns: tuple
) -> str:
    return f"""
    SELECT '{name}', count(*), {column_counts}, {expand_template(count_where('@ IS NULL'), columns, ' + ')},
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {expand_template('@', dedup_columns)} FROM {source}))
    FROM {source}"""


def _loan_table_profile_sql(name: str) -> str:
    nan_to_null = expand_template(
        "nullif(@::VARCHAR, 'nan')::DOUBLE AS @", LOANS.features
    )
    source = f"(SELECT * REPLACE ({nan_to_null}) FROM {name})"
    columns = ("loan_id", "branch_id", *LOANS.columns)
    return _table_profile_sql(name, source, "23, 0, 23", columns, LOANS.columns)


def _histograms_sql(keys: str, n_bins: int) -> str:
    return f"""
    WITH {_CONTINUOUS},
    ranges AS (
        SELECT {keys}, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS low, max(value) + margin AS high
        FROM continuous WHERE value IS NOT NULL GROUP BY {keys}
    ),
    counts AS (
        SELECT {keys}, least(floor((value - low) * {n_bins} / (high - low)), {n_bins - 1}) AS bin,
            count(*) AS n_rows
        FROM continuous JOIN ranges USING ({keys}) WHERE value IS NOT NULL GROUP BY ALL
    ),
    histograms AS (
        SELECT {keys}, bin::INT AS bin, low + bin * (high - low) / {n_bins} AS lower_edge,
            low + (bin + 1) * (high - low) / {n_bins} AS upper_edge, coalesce(n_rows, 0) AS n_rows
        FROM (SELECT *, unnest(range({n_bins})) AS bin FROM ranges)
        LEFT JOIN counts USING ({keys}, bin)
    )"""


def _correlation_pairs_sql(table: str, columns: tuple) -> str:
    return f"""present AS (SELECT * FROM {cells(with_null_row(table), columns, 'loan_id')}),
    pairs AS (
        SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS n_pairs,
            {finite_or_null('corr(a.value, b.value)')} AS r
        FROM present AS a JOIN present AS b ON a.loan_id IS NOT DISTINCT FROM b.loan_id GROUP BY ALL
    )"""


_CONTINUOUS = f"""{SETTLED},
continuous AS {cells(with_null_row('settled'), LOANS.continuous, 'credit_risk')},
quartiles AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, q3 - q1 AS iqr
    FROM continuous GROUP BY feature
)"""

_APPLICATION_PROFILE = _table_profile_sql(
    "loan_applications",
    "loan_applications",
    "25, 22, 2",
    ("row_id", "branch_id", "applied_at", *RAW_TEXT),
    APPLICATIONS.raw_columns,
)

TABLE_PROFILES = f"""
SELECT * FROM (
    {_APPLICATION_PROFILE}
    UNION ALL {_loan_table_profile_sql('settled_loans')}
    UNION ALL {_loan_table_profile_sql('holdout_loans')}
) AS profiles (table_name, n_rows, n_columns, n_text_columns, n_numeric_columns,
    n_missing_cells, n_duplicate_rows)
"""

COLUMN_STATISTICS = f"""
WITH {SETTLED}
SELECT feature AS column_name, count(value) AS n_values, {shared_sql.COLUMN_STATISTICS}
FROM {cells(with_null_row('settled'), LOANS.columns)} GROUP BY feature
"""

CODE_COUNTS = f"""
WITH {SETTLED}
SELECT feature AS column_name, value AS code, count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM settled) AS pct
FROM {cells('settled', (*LOANS.coded, LOANS.target))} GROUP BY feature, value
"""

CLASS_MEANS = f"""
WITH {SETTLED}
SELECT credit_risk, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM settled) AS pct,
    {expand_template('avg(@) AS mean_@', LOANS.continuous)}
FROM settled GROUP BY credit_risk
"""

HISTOGRAMS = f"""
{_histograms_sql('feature', 30)}
SELECT histograms.*, median FROM histograms JOIN quartiles USING (feature)
"""

HISTOGRAMS_BY_CLASS = (
    f"{_histograms_sql('feature, credit_risk', 20)} SELECT * FROM histograms"
)

OUTLIER_COUNTS = f"""
WITH {_CONTINUOUS},
fences AS (
    SELECT multiplier, feature, q1, q3, iqr,
        q1 - multiplier * iqr AS lower_fence, q3 + multiplier * iqr AS upper_fence
    FROM (SELECT *, unnest([1.5, 3]::DOUBLE[]) AS multiplier FROM quartiles)
),
counts AS (
    SELECT multiplier, feature, {count_where('value < lower_fence')} AS n_low,
        {count_where('value > upper_fence')} AS n_high, n_low + n_high AS n_outliers,
        {safe_divide('100 * n_outliers', 'count(credit_risk)')} AS outlier_pct
    FROM continuous JOIN fences USING (feature) GROUP BY multiplier, feature
)
SELECT *,
    (row_number() OVER (PARTITION BY multiplier ORDER BY n_outliers DESC, feature))::INT AS place
FROM fences JOIN counts USING (multiplier, feature)
"""

BOX_PLOTS = f"""
WITH {_CONTINUOUS},
boxes AS (
    SELECT feature, q1, median, q3,
        least(min(value) FILTER (value >= q1 - 1.5 * iqr), q1) AS lower_whisker,
        greatest(max(value) FILTER (value <= q3 + 1.5 * iqr), q3) AS upper_whisker
    FROM continuous JOIN quartiles USING (feature)
    WHERE value IS NOT NULL GROUP BY feature, q1, median, q3
)
SELECT boxes.*, {count_where('value < lower_whisker')} AS n_below,
    {count_where('value > upper_whisker')} AS n_above
FROM continuous JOIN boxes USING (feature) GROUP BY ALL
"""

_MOMENTS = "avg(@) AS @_mean, stddev_samp(@) AS @_std, min(@) AS @_min, max(@) AS @_max"

MOMENTS_BEFORE_AND_AFTER_SCALING = f"""
WITH {SETTLED}
SELECT feature, count(raw) AS n_values, {expand_template(_MOMENTS, ('raw', 'scaled'))}
FROM (
    SELECT feature, value AS raw, (value - avg(value) OVER same_feature)
        / coalesce(nullif(stddev_pop(value) OVER same_feature, 0), 1) AS scaled
    FROM {cells(with_null_row('settled'), LOANS.features)} WINDOW same_feature AS (PARTITION BY feature)
)
GROUP BY feature
"""

CORRELATION_MATRIX = f"WITH {SETTLED}, {_correlation_pairs_sql('settled', LOANS.columns)} SELECT * FROM pairs"

_ALL_FEATURES = (*LOANS.features, *DERIVED_FEATURES)

COLLINEAR_PAIRS = f"""
WITH {SETTLED}, derived AS (SELECT *, {DERIVED_COLUMNS} FROM settled),
{_correlation_pairs_sql('derived', _ALL_FEATURES)}
SELECT column_a AS feature_a, column_b AS feature_b, abs(r) AS abs_r
FROM (SELECT *, {list(_ALL_FEATURES)} AS names FROM pairs)
WHERE abs(r) > 0.8 AND list_position(names, column_a) < list_position(names, column_b)
"""

TARGET_CORRELATIONS = f"""
WITH {SETTLED},
found AS (
    SELECT feature, corr(value, credit_risk) AS r
    FROM {cells('settled', LOANS.features, 'credit_risk')} GROUP BY feature HAVING isfinite(r)
)
SELECT 'signed' AS ranking, feature, (row_number() OVER (ORDER BY r DESC, feature))::INT AS place, r
FROM found QUALIFY place <= 15
UNION ALL
SELECT 'absolute', feature, (row_number() OVER (ORDER BY abs(r) DESC, feature))::INT AS place, r
FROM found WHERE feature IN {LOANS.continuous} QUALIFY place <= 5
"""
