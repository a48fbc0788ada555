"""DuckDB SQL fragments shared by several query definitions."""

from __future__ import annotations

from collections.abc import Iterable

from creditloom.spec import APPLICATIONS, LOANS

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def strip_text(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number(text: str) -> str:
    """Return SQL that parses text as a double, yielding null if it is not numeric."""
    trimmed = strip_text(text)
    return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN try_cast({trimmed} AS DOUBLE) END"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for floating-point division, yielding null when the denominator is 0."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching the condition."""
    return f"count(*) FILTER ({condition})"


def cells(table: str, value_columns: Iterable[str], *id_columns: str) -> str:
    """Return a subquery that unpivots ``value_columns`` to ``(*id_columns, feature, value)``."""
    select = f"SELECT {expand_template('@, ', id_columns, '')}'@' AS feature, @::DOUBLE AS value FROM {table}"
    return f"({expand_template(select, value_columns, ' UNION ALL ')})"


def with_null_row(table: str) -> str:
    """Return a subquery that appends a null row, so reports list the columns of an empty table."""
    return f"(SELECT * FROM {table} UNION ALL BY NAME SELECT NULL AS credit_risk)"


def impute_table(table: str) -> str:
    """Return a subquery that imputes nulls with the median (continuous) or mode (categorical)."""
    median = f"coalesce(@, (SELECT quantile_cont(@, 0.5) FROM {table})) AS @"
    by_frequency = f"SELECT @ FROM {table} WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @"
    mode = f"coalesce(@, ({by_frequency} LIMIT 1), 0) AS @"
    impute_exprs = f"{expand_template(median, LOANS.continuous)}, {expand_template(mode, LOANS.coded)}"
    return f"(SELECT * REPLACE ({impute_exprs}) FROM {table})"


def iqr_fences(table: str, multiplier: float) -> tuple[str, str]:
    """Return SQL templates for a column's lower and upper IQR outlier fences."""
    q1 = "quantile_cont(@, 0.25)"
    q3 = "quantile_cont(@, 0.75)"
    scaled_iqr = f"{multiplier} * ({q3} - {q1})"
    return (
        f"(SELECT {q1} - {scaled_iqr} FROM {table})",
        f"(SELECT {q3} + {scaled_iqr} FROM {table})",
    )


FEATURES = expand_template("@", LOANS.features)
LOAN_COLUMNS = expand_template("@", LOANS.columns)
RAW_TEXT = (*APPLICATIONS.raw_columns, *APPLICATIONS.junk)
N_MISSING = f"({expand_template('(@ IS NULL)::INT', LOANS.features, ' + ')})"

_BAD_CODES = [
    f"WHEN {c} NOT IN {codes} THEN '{c}'" for c, codes in LOANS.allowed_codes.items()
]
FIRST_BAD_CODE = f"CASE {' '.join(_BAD_CODES)} END"

RENAMES = tuple(zip(APPLICATIONS.raw_columns, APPLICATIONS.columns, strict=True))
PARSED_COLUMNS = ", ".join(f"{parse_number(raw)} AS {name}" for raw, name in RENAMES)

PARSED = f"""parsed AS (
    SELECT row_id, branch_id, applied_at, {strip_text('kredit')} AS target_text, {PARSED_COLUMNS}
    FROM loan_applications
)"""

_FINITE_LOAN = f"loan_id, {expand_template(finite_or_null('@') + ' AS @', LOANS.features)}, credit_risk"
SETTLED = f"settled AS (SELECT {_FINITE_LOAN} FROM settled_loans)"
HOLDOUT = f"holdout AS (SELECT {_FINITE_LOAN} FROM holdout_loans)"

DERIVED_COLUMNS = """amount / nullif(duration, 0) AS amount_per_month,
    age + duration / 12 AS age_at_end, installment_rate * duration AS debt_burden"""

COLUMN_STATISTICS = ", ".join(
    f"{finite_or_null(statistic)} AS {name}"
    for name, statistic in {
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "min_value": "min(value)",
        "q1": "quantile_cont(value, 0.25)",
        "median": "quantile_cont(value, 0.5)",
        "q3": "quantile_cont(value, 0.75)",
        "max_value": "max(value)",
    }.items()
)

CONFUSION_COUNTS = f"""
    {count_where('true_label = 0 AND predicted_label = 0')} AS tn,
    {count_where('true_label = 0 AND predicted_label = 1')} AS fp,
    {count_where('true_label = 1 AND predicted_label = 0')} AS fn,
    {count_where('true_label = 1 AND predicted_label = 1')} AS tp"""

DECISION_METRICS = f"""
    coalesce({safe_divide('tn + tp', 'tn + fp + fn + tp')}, 0) AS accuracy,
    coalesce({safe_divide('tp', 'tp + fp')}, 0) AS "precision",
    coalesce({safe_divide('tp', 'tp + fn')}, 0) AS recall,
    coalesce({safe_divide('2 * tp', '2 * tp + fp + fn')}, 0) AS f1_score"""


def score_with_saved_models(table: str) -> str:
    """Return a subquery that cross joins the table with the saved models and scores each row."""
    terms = " + ".join(
        f"weights[{i}] * (coalesce({finite_or_null(feature)}, fill_values[{i}]) - centers[{i}]) / scales[{i}]"
        for i, feature in enumerate(LOANS.features, start=1)
    )
    return f"""(
        SELECT *, 1 / (1 + exp(-(intercept + ({terms})))) AS probability,
            (probability > 0.5)::INT AS predicted_label
        FROM (
            SELECT *, unnest((SELECT list(saved_models) FROM saved_models), max_depth := 2)
            FROM {table}
        )
    )"""


def rank_sum_auc(table: str, keys: str) -> str:
    """Return a subquery with ``n_good``, ``n_bad`` and the Mann-Whitney ``auc_roc`` per group."""
    return f"""(
        SELECT {keys},
            {count_where('true_label = 1')} AS n_good, {count_where('true_label = 0')} AS n_bad,
            (sum(mid_rank * true_label) - n_good * (n_good + 1) / 2)
                / nullif(n_good * n_bad, 0) AS auc_roc
        FROM (
            SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
            FROM {table} WINDOW by_score AS (PARTITION BY {keys} ORDER BY probability)
        )
        GROUP BY {keys}
    )"""
