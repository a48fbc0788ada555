"""Test distributed ranks, running totals and order statistics against in-memory sorting."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.functions.numeric import fraction_sort_key, to_wide_decimal
from creditloom.operators import order_statistics
from creditloom.operators.order_statistics import OrderStatistics
from creditloom.operators.ordering import (
    SLICE,
    add_range_slices,
    add_row_numbers,
    add_running_totals,
)
from creditloom.operators.small import collect_small, create_local_table
from tests.support import collect_sorted_rows


@pytest.fixture
def many_passes(monkeypatch):
    monkeypatch.setattr(order_statistics, "BUCKETS_PER_PASS", 8)
    monkeypatch.setattr(order_statistics, "MAX_ORDERED_ROWS", 5)


def test_skewed_group_is_split_into_balanced_range_slices(slicing_spark):
    skewed_df = slicing_spark.range(60_000).selectExpr(
        "id * (id % 2) AS run", "hash(id) AS score"
    )
    slice_sizes = dict(
        add_range_slices(skewed_df, ["run"], "score").groupBy(SLICE).count().collect()
    )
    assert max(slice_sizes.values()) < 20_000


def test_running_totals_accumulate_across_range_slices(slicing_spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 1, 1, 1, key]), key, rng.randint(0, 9))
        for key in range(3000)
    ]
    df = create_local_table(slicing_spark, rows, "run int, key int, n int")

    expected = {}
    for run in {row[0] for row in rows}:
        keys, amounts = zip(*[row[1:] for row in rows if row[0] == run], strict=True)
        for key, running_total, next_amount in zip(
            keys, accumulate(amounts), [*amounts[1:], None], strict=True
        ):
            expected[key] = (key, running_total, sum(amounts), next_amount)

    result_df = add_running_totals(df, ["run"], [F.col("key")], ["n"])
    assert collect_sorted_rows(
        result_df, "key", "n_running", "n_total", "n_next"
    ) == sorted(expected.values())


def test_row_numbers_without_groups(slicing_spark):
    numbered_df = add_row_numbers(
        slicing_spark.range(5000), [], [-F.col("id")], "place"
    )
    assert collect_sorted_rows(numbered_df) == [
        (key, 5000 - key) for key in range(5000)
    ]


KEY_DISTRIBUTIONS = {
    "spread": [random.Random(key).lognormvariate(0, 3) for key in range(400)],
    "mostly one value": [2.5] * 300 + list(map(float, range(100))),
    "infinite": [
        -math.inf,
        -1.7e308,
        1.7e308,
        math.inf,
        math.inf,
        *map(float, range(50)),
    ],
    "adjacent doubles": [1 + step * 2**-52 for step in range(60)]
    + [5e-324 * n for n in range(9)],
    "longs beyond doubles": [2**63 - 1 - step for step in range(50)] + [-(2**63), 0],
}


@pytest.mark.parametrize("keys", KEY_DISTRIBUTIONS.values(), ids=KEY_DISTRIBUTIONS)
def test_keys_at_returns_exact_key_for_every_rank(spark, many_passes, keys):
    key_type = "bigint" if isinstance(keys[0], int) else "double"
    df = create_local_table(spark, [(key,) for key in [*keys, None]], f"key {key_type}")
    actual = OrderStatistics(df, [], F.col("key")).keys_at({(): range(len(keys))})
    assert actual == {(): dict(enumerate(sorted(keys)))}


def test_weighted_quantiles_per_group_match_numpy(spark, many_passes):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", None]), rng.gauss(0, 9), rng.randint(1, 5))
        for _ in range(300)
    ]
    df = create_local_table(spark, rows, "name string, value double, n bigint")
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    actual = OrderStatistics(df, ["name"], F.col("value"), F.col("n")).quantiles(
        probabilities
    )
    for name in ("a", None):
        values = [value for group, value, n in rows if group == name for _ in range(n)]
        assert actual[name,] == pytest.approx(np.quantile(values, probabilities))


def test_quantiles_ignore_nan_keys(spark):
    df = create_local_table(spark, [(1,), (math.nan,), (3,)], "key double")
    assert OrderStatistics(df, [], F.col("key")).quantiles([0.5, 1]) == {(): (2, 3)}


def test_out_of_range_rank_raises_error(spark):
    with pytest.raises(ValueError, match="has 3 keys"):
        OrderStatistics(spark.range(3), [], F.col("id")).keys_at({(): [3]})


def test_fractions_sort_exactly_beyond_double_precision(spark):
    large_int = 10**24
    pairs = [
        (large_int - 1, large_int),
        (large_int - 2, large_int - 1),
        (1, 1),
        (1, 3),
        (large_int // 3, large_int),
        (0, 7),
    ]
    df = create_local_table(
        spark, [tuple(map(str, pair)) for pair in pairs], "a string, b string"
    )
    sorted_rows = df.orderBy(
        fraction_sort_key(to_wide_decimal(F.col("a")), to_wide_decimal(F.col("b")))
    ).collect()
    assert [(int(a), int(b)) for a, b in sorted_rows] == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def test_collect_small_raises_instead_of_truncating_when_over_limit(spark):
    with pytest.raises(ValueError, match="at most 10 classes"):
        collect_small(spark.range(11), "classes", limit=10)
