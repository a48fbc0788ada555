"""Expressions for parsing raw CSV. Quotes are escaped by doubling and backslashes are literal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.expressions import nested_literal
from creditloom.functions.sql_text import quoted
from creditloom.functions.text import null_if_missing_token

# Spark CSV reader and writer options for the same dialect. Surrounding whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FIELD_AND_COMMA = r'((?:"[^"]*+"|[^",]++)*+),'
_BLANK_LINE = r"\A[ \t]*+\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def is_blank_line(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(_BLANK_LINE)


def has_open_quote(record: Column) -> Column:
    """Check whether a record has an odd number of quotes."""
    return _count_char('"', record) % 2 == 1


def count_fields(record: Column) -> Column:
    """Count the fields in a record without splitting it."""
    outside_quotes = F.regexp_replace(record, '"[^"]*+"', "")
    return (
        _count_char(",", F.when(record.contains('"'), outside_quotes).otherwise(record))
        + 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def parse_header(header: Column, renames: Mapping[str, str]) -> Column:
    """Parse a header into column names, stripping any byte order mark and applying ``renames``."""
    rename_map = nested_literal(dict(renames), "map<string,string>")
    names = split_fields(F.regexp_replace(header, _BYTE_ORDER_MARK, ""))
    return F.transform(names, lambda name: F.coalesce(rename_map[name], name))


def get_column_indices(columns: Sequence[str], header_column: str) -> Column:
    """Return each column's zero-based index in the header, or -1 if it is missing."""
    expected_names = nested_literal(list(columns), "array<string>")
    return F.transform(
        expected_names,
        lambda name: (F.array_position(header_column, name) - 1).cast("int"),
    )


def select_fields(indices: str, fields: str) -> Column:
    """Select fields by index, returning null for absent fields and missing-value tokens."""
    return F.transform(
        F.transform(indices, lambda i: F.get(fields, i)), null_if_missing_token
    )


def build_select_exprs(
    columns: Sequence[str], array_column: str = "cells"
) -> list[str]:
    """Build SQL expressions that expand an array into named columns."""
    return [
        f"{array_column}[{index}] AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _count_char(character: str, text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
