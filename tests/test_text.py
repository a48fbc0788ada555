"""Tests for string parsing functions. Malformed values are synthetic."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.functions import text
from creditloom.operators.small import create_local_table

NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)", re.ASCII | re.IGNORECASE
)


def apply_column_function(spark, column_fn, values):
    df = create_local_table(spark, [(value,) for value in values], "cell string")
    return [row[0] for row in df.select(column_fn(F.col("cell"))).collect()]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    values = ["\t a  b\u3000\r\n", "\u200ba", " \n ", None]
    assert apply_column_function(spark, text.strip, values) == [
        "a  b",
        "\u200ba",
        "",
        None,
    ]


def test_strip_handles_long_internal_whitespace(spark):
    value = "a" + " " * 200_000 + "b"
    assert apply_column_function(spark, text.strip, [value + " "]) == [value]


def test_parse_number_accepts_supported_formats(spark):
    values = ["4", "4.0", "4.", "+4", "04", "4E+00", " 4 ", ".5", "-Inf", "INFINITY"]
    assert apply_column_function(spark, text.parse_number, values) == [4.0] * 7 + [
        0.5,
        -math.inf,
        math.inf,
    ]


def test_parse_number_returns_null_for_invalid_input(spark):
    values = [
        "",
        ".",
        "nan",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "1,000",
        "1 2",
        "２",
        "ınf",
        None,
    ]
    assert apply_column_function(spark, text.parse_number, values) == [None] * len(
        values
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0011.+-eEinf \t\n ", max_size=6), min_size=100, max_size=200))
def test_parse_number_matches_python_float(spark, values):
    expected = [
        float(value) if NUMBER_PATTERN.fullmatch(value.strip()) else None
        for value in values
    ]
    assert apply_column_function(spark, text.parse_number, values) == expected


def test_text_label_is_stricter_than_numeric_label(spark):
    values = ["1", " 0.0\n", "1.00", "1e0", "2", None]
    numeric_labels = apply_column_function(
        spark, lambda col: text.numeric_label(text.parse_number(col)), values
    )
    assert numeric_labels == [1, 0, 1, 1, None, None]
    assert apply_column_function(spark, text.text_label, values) == [
        "1",
        "0",
        None,
        None,
        None,
        None,
    ]


def test_missing_tokens_must_match_exactly(spark):
    non_matching = [" NA", "Null", "?"]
    actual = apply_column_function(
        spark, text.null_if_missing_token, [*non_matching, *text.MISSING_TOKENS]
    )
    assert actual == non_matching + [None] * len(text.MISSING_TOKENS)
