"""Test running totals and ranks against brute-force results, with skewed, tiny and null groups."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loanscope.operators import ordering
from loanscope.runtime import create_small_df
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


def test_running_totals_span_slices_and_partitions(spark):
    rng = random.Random(1)
    sizes = {"hot": 300, None: 40, "single": 1, "": 5}
    groups = {
        key: [rng.randint(-5, 9) for _ in range(size)] for key, size in sizes.items()
    }
    expected = [
        (key, -position, amount, running_total, sum(amounts), next_amount)
        for key, amounts in groups.items()
        for position, (amount, running_total, next_amount) in enumerate(
            zip(amounts, accumulate(amounts), [*amounts[1:], None], strict=True)
        )
    ]
    shuffled = rng.sample([row[:3] for row in expected], len(expected))
    df = create_small_df(spark, shuffled, "key string, place int, amount bigint")
    totals = ordering.add_running_totals(df, ["key"], [F.desc("place")], ["amount"])
    assert_same_rows(totals.collect(), expected)


def test_row_numbers_order_strings_by_code_point(spark):
    words = ["", "Z", "a", "é", "￮", "🚗", "a ", "ab", "0"]
    numbered = ordering.add_row_numbers(
        create_small_df(spark, zip(words), "word string"), [], ["word"]
    )
    expected = [
        (word, number, len(words)) for number, word in enumerate(sorted(words), start=1)
    ]
    assert_same_rows(numbered.collect(), expected)


def test_large_group_is_split_into_bounded_slices(spark):
    df = spark.range(1000).selectExpr("'hot' AS key", "id")
    sizes = ordering.add_range_slices(df, ["key"], ["id"]).groupBy("_slice").count()
    assert max(row["count"] for row in sizes.collect()) <= ordering.SLICE_ROWS


def test_find_value_at_rank_handles_ties_and_extreme_values(spark):
    values = sorted([-(2**63), 2**63 - 1, *[5] * 4, *range(10**15, 10**15 + 30, 10)])
    df = create_small_df(spark, zip(values), "value bigint")
    for rank, value in enumerate(values, start=1):
        assert ordering.find_value_at_rank(df, "value", rank) == (
            value,
            rank - values.index(value),
        )
