"""Expressions for parsing numbers and labels from manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV field values treated as missing. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The only target values accepted by strict string-based label parsing.
LABEL_TOKENS = ("0", "1", "0.0", "1.0")

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_PADDING = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_NUMBER = rf"\A{_SPACE}*+[+-]?+(?:{_DECIMAL}|(?i:infinity|inf)){_SPACE}*+\z"
_PLAIN_NUMBER = r"\A[0-9]++\.?+[0-9]*+\z"
_SMALL_NUMBERS = tuple(
    f"{number}{suffix}" for number in range(13) for suffix in ("", ".0")
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(text, _PADDING, "")


def null_if_missing_token(text: Column) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse an optionally padded ASCII decimal or infinity as a double; otherwise return null.

    A plain cast would also accept ``1d``, ``0x1p3`` and ``nan``. Most values are small codes or
    plain decimals, so two fast-path checks run before the full regex.
    """
    stripped = F.regexp_replace(text, _SPACE, "")
    return (
        F.when(
            text.isin(*_SMALL_NUMBERS) | text.rlike(_PLAIN_NUMBER), text.cast("double")
        )
        # Adding zero normalizes -0.0 to 0.0.
        .when(text.rlike(_PADDED_NUMBER), stripped.cast("double") + 0.0)
    )


def numeric_label(number: Column) -> Column:
    """Return the number as an integer label if it equals 0 or 1, else null."""
    return F.when(number == 0, 0).when(number == 1, 1)


def text_label(text: Column) -> Column:
    """Return ``'0'`` or ``'1'`` if the stripped text is in ``LABEL_TOKENS``, else null."""
    raw, stripped = (
        F.when(value.isin(*LABEL_TOKENS), value) for value in (text, strip(text))
    )
    return F.substring(F.coalesce(raw, stripped), 1, 1)
