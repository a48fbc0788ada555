"""DuckDB definitions of the CSV ingestion, CSV export and dataset versioning queries."""

from creditloom.functions.text import MISSING_TOKENS
from creditloom.queries.applications_sql import CAPPED_APPLICATIONS, CLEAN_APPLICATIONS
from creditloom.queries.shared_sql import (
    FEATURES,
    FIRST_BAD_CODE,
    N_MISSING,
    PARSED_COLUMNS,
    RAW_TEXT,
    cells,
    expand_template,
    impute_table,
    count_where,
)
from creditloom.spec import APPLICATIONS

_LINES = r"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(
                if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
                '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields
    FROM application_lines
),
headers AS (SELECT file_id, fields AS names FROM split_lines WHERE is_header),
data_lines AS (
    SELECT file_id, line_no, fields, names,
        len(string_split(line_text, '"')) % 2 = 0 OR len(fields) > len(names) AS broken
    FROM split_lines JOIN headers USING (file_id)
    WHERE NOT is_header AND NOT regexp_full_match(line_text, '[ \t]*')
)"""

_FIELD = "fields[list_position(names, '@')]"

_INGESTED = f"""{_LINES},
delivered AS (
    SELECT file_id, {expand_template(f'if({_FIELD} IN {MISSING_TOKENS}, NULL, {_FIELD}) AS @', RAW_TEXT)}
    FROM data_lines WHERE file_id NOT IN (SELECT file_id FROM data_lines WHERE broken)
)"""

FILE_CHECKS = f"""
WITH {_LINES}
SELECT file_id, len(headers.names)::INT AS n_columns,
    coalesce(array_to_string(
        [name FOR name IN {list(APPLICATIONS.raw_columns)} IF name NOT IN headers.names], ','
    ), '') AS absent_columns,
    count(line_no) AS n_lines, {count_where('broken')} AS n_broken,
    {count_where('NOT broken AND len(fields) < len(headers.names)')} AS n_short,
    min(line_no) FILTER (broken) AS first_broken_line, n_broken = 0 AS parsable
FROM headers LEFT JOIN data_lines USING (file_id) GROUP BY file_id, headers.names
"""

INGESTED_ROWS = f"WITH {_INGESTED} SELECT * FROM delivered"

CLEAN_INGESTED_ROWS = f"""
WITH {_INGESTED},
labelled AS (SELECT {PARSED_COLUMNS} FROM delivered WHERE credit_risk IN (0, 1))
SELECT DISTINCT {FEATURES}, credit_risk::INT AS credit_risk
FROM {impute_table('labelled')} WHERE {N_MISSING} = 0 AND {FIRST_BAD_CODE} IS NULL
"""

EXPORTED_APPLICATIONS = f"""
SELECT row_id, {expand_template("nullif(@, '') AS @", RAW_TEXT)} FROM loan_applications
"""

RECIPE_DIFFERENCES = f"""
WITH standard AS MATERIALIZED ({CLEAN_APPLICATIONS}), capped AS MATERIALIZED ({CAPPED_APPLICATIONS})
SELECT row_id, feature AS column_name,
    CASE WHEN earlier.row_id IS NULL THEN 'added' WHEN later.row_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    earlier.value AS old_value, later.value AS new_value
FROM {cells('standard', APPLICATIONS.columns, 'row_id')} AS earlier
FULL JOIN {cells('capped', APPLICATIONS.columns, 'row_id')} AS later USING (row_id, feature)
WHERE earlier.value IS DISTINCT FROM later.value
"""
