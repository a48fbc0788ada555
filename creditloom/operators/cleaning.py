"""Individual cleaning steps: renaming, casting, validation and deduplication."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from creditloom.functions.expressions import evaluate_once
from creditloom.functions.hashing import row_hash
from creditloom.functions.sql_text import finite_sql, quoted
from creditloom.functions.text import numeric_label, parse_number, strip, text_label
from creditloom.operators.ordering import add_row_numbers
from creditloom.sources.scratch import materialize
from creditloom.spec import TableSpec


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_columns_by_role(df: DataFrame, spec: TableSpec, role: str) -> DataFrame:
    """Select the id and the ``text``, ``numeric``, ``continuous`` or ``coded`` columns."""
    role_columns = {
        "text": text_columns(df),
        "numeric": numeric_columns(df),
        "continuous": spec.continuous,
        "coded": spec.coded,
    }
    if role not in role_columns:
        raise ValueError(f"unknown role {role!r}; choose from {sorted(role_columns)}")
    return df.select(*dict.fromkeys([spec.id_column, *role_columns[role]]))


def normalize_column_names(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename raw columns and drop those in ``spec.junk``.

    Missing columns are ignored and unmapped columns pass through. Raw columns that map to the
    same name are coalesced.
    """
    sources = defaultdict(list)
    for name in raw_df.drop(*spec.junk).columns:
        sources[spec.renames.get(name, name)].append(quoted(name))
    return raw_df.selectExpr(
        *[
            f"coalesce({', '.join(names)}) AS {quoted(alias)}"
            for alias, names in sources.items()
        ]
    )


def map_cells(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply an expensive conversion to columns of the same type, evaluating it once per cell."""
    if not columns:
        return df
    converted = evaluate_once(F.transform(F.array(*map(quoted, columns)), convert))
    column_exprs = {
        name: F.expr(f"_cells[{index}]") for index, name in enumerate(columns)
    }
    return df.withColumn("_cells", converted).withColumns(column_exprs).drop("_cells")


def strip_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing Unicode whitespace in every string column."""
    return map_cells(df, text_columns(df), strip)


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double. Unparseable strings and non-finite numbers become null."""
    string_columns = set(text_columns(df))
    typed_df = nullify_non_finite(
        df, [name for name in columns if name not in string_columns]
    )
    return map_cells(
        typed_df, [name for name in columns if name in string_columns], parse_number
    )


def parse_table(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename and cast raw columns without dropping rows or imputing values."""
    return parse_numbers(normalize_column_names(raw_df, spec), spec.columns)


def ensure_ids(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Ensure integer ids, falling back to a content hash that is the same for duplicate rows."""
    content_hash = row_hash([F.col(name) for name in spec.columns])
    if spec.id_column in text_columns(df):
        parsed_id = F.col(spec.id_column).try_cast("bigint")
        return df.withColumn(spec.id_column, F.coalesce(parsed_id, content_hash))
    if spec.id_column in df.columns:
        return df
    return df.withColumn(spec.id_column, content_hash)


def ensure_unique_ids(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Like ``ensure_ids``, but give duplicate rows distinct ids when there is no id column.

    Exact splits and folds require unique ids.
    """
    keyed_df = ensure_ids(df, spec)
    if spec.id_column in df.columns:
        return keyed_df
    staged_df = materialize(
        keyed_df.withColumn("_serial", F.monotonically_increasing_id()), "rows"
    )
    numbered_df = add_row_numbers(
        staged_df, [spec.id_column], [F.col("_serial")], "_copy"
    )
    unique_df = numbered_df.withColumn(
        spec.id_column, F.xxhash64(spec.id_column, "_copy")
    )
    return unique_df.drop("_serial", "_copy")


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double, replacing NaN and infinite values with null."""
    return df.withColumns({name: F.expr(finite_sql(name)) for name in columns})


def count_missing(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def filter_valid_numeric_targets(df: DataFrame, target: str) -> DataFrame:
    """Keep the rows whose parsed target equals 0 or 1, and cast it to an integer."""
    label = F.col(target)
    return df.filter(label.isin(0, 1)).withColumn(target, numeric_label(label))


def filter_valid_text_targets(df: DataFrame, target: str) -> DataFrame:
    """Keep rows whose target string is 0, 1, 0.0 or 1.0, normalized to ``'0'`` or ``'1'``."""
    label = text_label(F.col(target).cast("string"))
    return df.withColumn(target, label).filter(F.col(target).isNotNull())


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the columns is null."""
    return df.filter(_join_with_and(f"{quoted(name)} IS NOT NULL" for name in columns))


def drop_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the columns is null, NaN or infinite."""
    return df.filter(
        _join_with_and(f"abs({quoted(name)}) < double('inf')" for name in columns)
    )


def first_invalid_feature(spec: TableSpec) -> Column:
    """Return the name of a row's first feature with a non-null invalid code, or null if none."""
    violations = [
        F.when(F.expr(f"NOT {predicate}"), name)
        for name, predicate in _build_code_predicates(spec).items()
    ]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def filter_allowed_codes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the rows in which every feature in ``spec.allowed_codes`` has an allowed value."""
    return df.filter(_join_with_and(_build_code_predicates(spec).values()))


def drop_duplicates(
    df: DataFrame, spec: TableSpec, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate loans, keeping the lowest id and adding ``n_copies``. Nulls compare equal.

    The ``passthrough`` columns are not compared; they come from the row with the lowest id.
    Duplicates are aggregated before the shuffle, so a heavily repeated row causes no skew.
    """
    deduplicated_df = df.groupBy(*spec.columns).agg(
        F.min(spec.id_column).alias(spec.id_column),
        *[F.min_by(name, spec.id_column).alias(name) for name in passthrough],
        F.count("*").alias("n_copies"),
    )
    return deduplicated_df.select(
        spec.id_column, *passthrough, *spec.columns, "n_copies"
    )


def count_code_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows with invalid codes, attributing each to its first invalid feature.

    Returns one row per ``feature`` and ``invalid_value``, with its count in ``n_rows`` and the
    feature's total in ``feature_rows``.
    """
    violations = [
        F.when(F.expr(f"NOT {predicate}"), F.create_map(F.lit(name), F.col(name)))
        for name, predicate in _build_code_predicates(spec).items()
    ]
    first_violation = F.coalesce(*violations, F.lit(None).cast("map<string,double>"))
    counts = (
        df.select(F.explode(first_violation).alias("feature", "invalid_value"))
        .groupBy("feature", "invalid_value")
        .agg(F.count("*").alias("n_rows"))
    )
    feature_totals = counts.groupBy("feature").agg(
        F.sum("n_rows").alias("feature_rows")
    )
    return counts.join(F.broadcast(feature_totals), "feature")


def _build_code_predicates(spec: TableSpec) -> dict[str, str]:
    """Build a SQL ``IN`` predicate for each feature with allowed codes, in feature order."""
    return {
        name: f"{quoted(name)} IN ({', '.join(map(str, spec.allowed_codes[name]))})"
        for name in spec.features
        if name in spec.allowed_codes
    }


def _join_with_and(predicates: Iterable[str]) -> str:
    """Combine per-column SQL predicates with ``AND``.

    A single predicate over many computed columns, as built by ``dropna``, makes the optimizer's
    constraint inference take time exponential in the number of columns.
    """
    return " AND ".join(predicates) or "true"
