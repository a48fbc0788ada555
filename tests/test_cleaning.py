"""Test cleaning recipes and fitted transforms on a three-column table of synthetic dirty data."""

import math

import pytest

from creditloom import TableSpec
from creditloom.operators import cleaning, features, imputation
from creditloom.operators.distribution import Distribution
from creditloom.operators.recipes import CappedCleaning, StandardCleaning
from creditloom.operators.small import create_local_table
from tests.support import collect_sorted_rows

SPEC = TableSpec.from_json("""{
    "id_column": "id", "features": ["size", "kind"], "continuous": ["size"], "target": "paid",
    "allowed_codes": {"kind": [1, 3]}, "renames": {"groesse": "size"}, "junk": ["note"]
}""")


def make_raw_df(spark, *rows):
    rows_with_ids = [
        (row_id, *row, f"note {row_id}") for row_id, row in enumerate(rows)
    ]
    schema = "id bigint, groesse string, kind string, paid string, note string"
    return create_local_table(spark, rows_with_ids, schema)


def make_single_column_df(spark, *values):
    return create_local_table(spark, [(value,) for value in values], "x double")


def test_standard_cleaning_reconciles_row_counts(spark):
    raw_df = make_raw_df(
        spark,
        ("10", "1", "1"),
        (" 10.0 ", "+1", "1.00"),
        ("10", "1", "0"),
        ("?", None, "1"),
        ("40", "2", "1"),
        ("50", "3", "0"),
        ("60", "3", "0"),
        ("999", "3", "yes"),
    )
    cleaned = StandardCleaning.fit(raw_df, SPEC)
    # The median includes the duplicate and invalid-code rows, but not the invalid-target row.
    assert cleaned.fills == {"size": 25, "kind": 1}
    assert collect_sorted_rows(cleaned.rows(), "id", "size") == [
        (0, 10),
        (2, 10),
        (3, 25),
        (5, 50),
        (6, 60),
    ]
    assert cleaned.losses().first().asDict() == {
        "original_rows": 8,
        "bad_target": 1,
        "incomplete": 0,
        "bad_code": 1,
        "duplicates": 1,
        "final_rows": 5,
        "cells_filled": 2,
        "removed_pct": 37.5,
        "retention_pct": 62.5,
    }
    assert collect_sorted_rows(
        StandardCleaning.fit(cleaned.rows(), SPEC).rows()
    ) == collect_sorted_rows(cleaned.rows())


def test_drops_duplicates_and_invalid_codes_created_by_imputation(spark):
    raw_df = make_raw_df(
        spark,
        ("5", "1", "1"),
        (None, "1", "1"),
        *[("5", "2", "1")] * 3,
        ("5", None, "0"),
    )
    assert collect_sorted_rows(StandardCleaning.fit(raw_df, SPEC).rows()) == [
        (0, 5, 1, 1)
    ]


def test_infinity_is_kept_by_standard_cleaning_and_clipped_by_capped_cleaning(spark):
    raw_df = make_raw_df(
        spark, *[(size, "1", "1") for size in ("1", "2", "3", "4", "inf")]
    )
    assert collect_sorted_rows(StandardCleaning.fit(raw_df, SPEC).rows(), "size")[
        -1
    ] == (math.inf,)
    capped = CappedCleaning.fit(raw_df, SPEC)
    assert collect_sorted_rows(capped.rows(), "size")[-1] == (10,)
    assert collect_sorted_rows(capped.capped_values()) == [("size", -4, 10, 0, 1)]


def test_capped_cleaning_includes_invalid_target_rows_in_imputation_statistics(spark):
    raw_df = make_raw_df(spark, (None, "1", "1"), ("8", "1", "1.00"), ("10", "1", None))
    assert collect_sorted_rows(CappedCleaning.fit(raw_df, SPEC).rows()) == [
        (0, 9, 1, 1)
    ]


def test_generated_ids_are_independent_of_row_order(spark):
    rows = [("1", "1", "1"), ("2", "3", "0"), ("1.0", "1", "1")]
    forward_result, reversed_result = (
        collect_sorted_rows(
            StandardCleaning.fit(
                make_raw_df(spark, *input_rows).drop("id", "note"), SPEC
            ).rows()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert len(forward_result) == 2


def test_quartiles_interpolate_and_mode_ties_use_smallest_value(spark):
    distribution = Distribution.of(
        make_single_column_df(spark, 1, 2, 3, 10, None), ["x"]
    )
    assert distribution.quartiles["x"] == (1.75, 2.5, 4.75)
    assert imputation.compute_mode_fill_values(
        Distribution.of(make_single_column_df(spark, 3, 3, 1, 1), ["x"])
    ) == {"x": 1}
    assert imputation.compute_mode_fill_values(
        Distribution.of(make_single_column_df(spark, None), ["x"])
    ) == {"x": 0}


def test_label_encoding_orders_by_value_not_frequency(spark):
    labels_df = create_local_table(
        spark, [("good",), ("good",), ("bad",), (None,)], "label string"
    )
    codes_df = features.fit_label_codes(labels_df, "label")
    assert collect_sorted_rows(codes_df) == [("bad", 0), ("good", 1)]
    assert collect_sorted_rows(
        labels_df.select(features.label_code("label", codes_df))
    ) == [(0,), (1,), (1,), (None,)]


def test_columns_are_selected_by_role(spark):
    parsed_df = cleaning.parse_numbers(
        cleaning.normalize_column_names(make_raw_df(spark), SPEC), SPEC.features
    )
    roles = ("text", "numeric", "continuous", "coded")
    selected_columns = [
        cleaning.select_columns_by_role(parsed_df, SPEC, role).columns for role in roles
    ]
    assert selected_columns == [
        ["id", "paid"],
        ["id", "size", "kind"],
        ["id", "size"],
        ["id", "kind"],
    ]
    with pytest.raises(ValueError, match="unknown role"):
        cleaning.select_columns_by_role(parsed_df, SPEC, "dates")


def test_table_spec_rejects_inconsistent_columns():
    with pytest.raises(ValueError, match="no features"):
        TableSpec("id", features=("a",), continuous=("b",), target="paid")
    with pytest.raises(ValueError, match="named differently"):
        TableSpec("id", features=("paid",), continuous=(), target="paid")
