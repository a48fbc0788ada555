"""DuckDB definitions of the preprocessing queries on typed loans."""

from creditloom.queries.shared_sql import (
    DERIVED_COLUMNS,
    FEATURES,
    FIRST_BAD_CODE,
    HOLDOUT,
    LOAN_COLUMNS,
    N_MISSING,
    SETTLED,
    expand_template,
    iqr_fences,
    impute_table,
)
from creditloom.spec import LOANS

_BOTH_SPLITS = f"""{SETTLED}, {HOLDOUT},
splits AS (SELECT 'train' AS split, * FROM settled UNION ALL SELECT 'test', * FROM holdout)"""

COMPLETE_VALID_LOANS = f"""
WITH {SETTLED} SELECT * FROM settled WHERE {N_MISSING} = 0 AND {FIRST_BAD_CODE} IS NULL
"""

DISTINCT_LOANS = f"""
WITH {SETTLED}
SELECT min(loan_id) AS loan_id, {LOAN_COLUMNS}, count(*) AS n_copies FROM settled GROUP BY ALL
"""

LOANS_IMPUTED_BY_FEATURE_TYPE = (
    f"WITH {SETTLED} SELECT * FROM {impute_table('settled')} WHERE {N_MISSING} = 0"
)

_TRAINING_MEDIAN = "coalesce(@, (SELECT quantile_cont(@, 0.5) FROM settled)) AS @"

HOLDOUT_IMPUTED_WITH_MEDIANS = f"""
WITH {SETTLED}, {HOLDOUT} SELECT * REPLACE ({expand_template(_TRAINING_MEDIAN, LOANS.features)}) FROM holdout
"""

_WITHIN_FENCES = "(@ IS NULL OR @ BETWEEN {} AND {})".format(
    *iqr_fences("settled", 1.5)
)

LOANS_WITHOUT_OUTLIERS = f"""
WITH {SETTLED} SELECT * FROM settled WHERE {expand_template(_WITHIN_FENCES, LOANS.continuous, ' AND ')}
"""

_LOW, _HIGH = iqr_fences("settled", 3)
_CAPPED = (
    f"CASE WHEN @ < {_LOW} THEN {_LOW} WHEN @ > {_HIGH} THEN {_HIGH} ELSE @ END AS @"
)
_IS_CAPPED = f"coalesce(@ < {_LOW} OR @ > {_HIGH}, false)::INT"

CAPPED_LOANS = f"""
WITH {SETTLED}
SELECT loan_id, {expand_template(_CAPPED, LOANS.continuous)},
    {expand_template(_IS_CAPPED, LOANS.continuous, ' + ')} AS n_capped
FROM settled
"""

_STANDARDISED = """(@ - (SELECT avg(@) FROM settled))
    / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM settled) AS @"""

STANDARDISED_LOANS = f"""
WITH {_BOTH_SPLITS} SELECT * REPLACE ({expand_template(_STANDARDISED, LOANS.features)}) FROM splits
"""

DERIVED_FEATURES = f"WITH {SETTLED} SELECT loan_id, {DERIVED_COLUMNS} FROM settled"

ASSEMBLED_FEATURES = f"""
WITH {SETTLED} SELECT loan_id, credit_risk, [{FEATURES}] AS features FROM settled
"""

BALANCED_WEIGHTS = """
SELECT loan_id, credit_risk,
    count(*) OVER ()
        / (count(DISTINCT credit_risk) OVER () * count(*) OVER (PARTITION BY credit_risk)) AS weight
FROM settled_loans
"""

STRATIFIED_FOLDS = """
SELECT loan_id, credit_risk,
    (ntile(5) OVER (PARTITION BY credit_risk ORDER BY loan_id) - 1)::INT AS fold
FROM settled_loans
"""

SPLIT_SIZES = f"""
WITH {_BOTH_SPLITS}
SELECT split, credit_risk, n_rows, (sum(n_rows) OVER (PARTITION BY split))::BIGINT AS split_rows,
    100 * n_rows / split_rows AS class_pct, 100 * split_rows / sum(n_rows) OVER () AS split_pct,
    {len(LOANS.features)} AS n_features
FROM (SELECT split, credit_risk, count(*) AS n_rows FROM splits GROUP BY ALL)
"""
