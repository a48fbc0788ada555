"""Tests for the size, class balance and reproducibility of train/test splits and folds."""

import math
from collections import Counter

import pytest

from creditloom import LOANS
from creditloom.operators import sampling
from creditloom.queries import preparation
from tests.support import collect_sorted_rows


def make_labeled_loans_df(spark, n_bad, n_good):
    df = spark.range(n_bad + n_good)
    return df.selectExpr(
        "id * id - 500 AS loan_id", f"int(id >= {n_bad}) AS credit_risk"
    )


def held_out(split_df):
    return {
        loan_id
        for (loan_id,) in collect_sorted_rows(
            split_df.where("split = 'test'"), "loan_id"
        )
    }


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ((256, 590), 0.2, (205, 471)),
        ((3, 3), 0.5, (2, 1)),
        ((5, 10), 0.2, (4, 8)),
        ((50, 50), 0.07, (47, 46)),
        ((1,), 0.2, (0,)),
        ((), 0.2, ()),
    ],
)
def test_computes_train_size_per_class(sizes, share, quotas):
    actual = sampling.compute_train_sizes(
        {(label,): n for label, n in enumerate(sizes)}, share
    )
    assert tuple(actual.values()) == quotas


def test_stratified_split_has_exact_class_counts(spark):
    split_df = sampling.exact_split(make_labeled_loans_df(spark, 256, 590), LOANS)
    assert Counter(collect_sorted_rows(split_df, "split", "credit_risk")) == {
        ("train", 0): 205,
        ("train", 1): 471,
        ("test", 0): 51,
        ("test", 1): 119,
    }


@pytest.mark.parametrize(("n_bad", "n_good"), [(0, 0), (0, 1), (1, 1), (1, 30)])
def test_exact_split_handles_empty_and_small_tables(spark, n_bad, n_good):
    split_df = sampling.exact_split(make_labeled_loans_df(spark, n_bad, n_good), LOANS)
    assert len(held_out(split_df)) == math.ceil((n_bad + n_good) / 5)


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    loans_df = make_labeled_loans_df(spark, 100, 200)
    test_ids = held_out(sampling.exact_split(loans_df, LOANS))
    assert held_out(sampling.exact_split(loans_df.repartition(5), LOANS)) == test_ids
    assert held_out(sampling.exact_split(loans_df, LOANS, seed=0)) != test_ids


@pytest.mark.parametrize(
    "query", [preparation.stratified_split, preparation.random_split]
)
def test_exact_splits_are_unbiased_across_id_ranges(spark, larger_data_dir, query):
    is_test = (
        query(spark, larger_data_dir).toPandas().sort_values("loan_id").split == "test"
    )
    half = len(is_test) // 2
    assert is_test.sum() == math.ceil(len(is_test) / 5)
    assert abs(is_test[:half].sum() - half / 5) <= 2 * math.sqrt(half)


def test_stable_split_holds_out_about_20_percent_per_class(spark, larger_data_dir):
    split_pdf = preparation.approx_stable_split(spark, larger_data_dir).toPandas()
    for _, splits in split_pdf.groupby("credit_risk").split:
        assert (
            abs((splits == "test").sum() - len(splits) / 5)
            <= 2 * math.sqrt(len(splits)) + 1
        )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before = collect_sorted_rows(
        sampling.stable_split(make_labeled_loans_df(spark, 100, 100), LOANS)
    )
    after = collect_sorted_rows(
        sampling.stable_split(make_labeled_loans_df(spark, 100, 900), LOANS)
    )
    assert set(before) < set(after)


def test_folds_are_contiguous_per_class_with_larger_folds_first(spark):
    folds = collect_sorted_rows(
        sampling.assign_folds(make_labeled_loans_df(spark, 3, 13), LOANS),
        "loan_id",
        "fold",
    )
    assert [fold for _, fold in folds] == [0, 1, 2] + [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


@pytest.mark.parametrize("share", [0, 1, -0.1, 1.5, math.nan])
def test_splits_reject_invalid_test_fraction(spark, share):
    for split_fn in (sampling.exact_split, sampling.stable_split):
        with pytest.raises(ValueError, match="test share"):
            split_fn(make_labeled_loans_df(spark, 1, 1), LOANS, share)


@pytest.mark.parametrize("n_folds", [0, 1, 11, 2.5])
def test_assign_folds_rejects_invalid_fold_count(spark, n_folds):
    with pytest.raises(ValueError, match="fold count"):
        sampling.assign_folds(make_labeled_loans_df(spark, 1, 1), LOANS, n_folds)
