"""Test correlations, histograms and approximate statistics against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from creditloom import LOANS
from creditloom.operators import profiling
from creditloom.queries import applications, profiles
from creditloom.sources.tables import read_loans
from tests.support import collect_sorted_rows


def test_approx_quartiles_are_within_rank_error_bound(spark, larger_data_dir):
    loans_pdf = read_loans(spark, larger_data_dir).toPandas()
    report = profiles.approx_quartile_fences(spark, larger_data_dir).collect()
    assert {row.feature for row in report} == set(LOANS.continuous)
    for row in report:
        values = loans_pdf[row.feature].dropna()
        rank_tolerance = 0.001 * len(values) + 1
        for probability, quartile in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < quartile).sum() <= probability * len(
                values
            ) + rank_tolerance
            assert (values <= quartile).sum() >= probability * len(
                values
            ) - rank_tolerance
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert row.n_values == len(values)
        assert (
            row.n_outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_approx_distinct_count_is_within_one_percent(spark, larger_data_dir):
    parsed_pdf = (
        applications.parse_applications(spark, larger_data_dir)
        .drop("row_id")
        .toPandas()
    )
    n_rows, n_distinct, duplicate_pct = applications.approx_duplicate_share(
        spark, larger_data_dir
    ).first()
    assert n_rows == len(parsed_pdf)
    assert n_distinct == pytest.approx(len(parsed_pdf.drop_duplicates()), rel=0.01)
    assert duplicate_pct == pytest.approx(100 * (n_rows - n_distinct) / n_rows)


def test_duplicate_estimate_distinguishes_null_positions_on_large_input(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, id div 3, NULL) AS a", "if(id % 3 = 0, NULL, id div 3) AS b"
    )
    estimate = profiling.estimate_duplicates(df, ["a", "b"]).first()
    assert estimate.n_distinct == pytest.approx(2_000_000, rel=0.01)
    assert collect_sorted_rows(profiling.estimate_duplicates(df.limit(0), ["a"])) == [
        (0, 0, None)
    ]
