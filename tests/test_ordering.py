"""Tests for row numbering, chunking and concatenation of groups that span multiple partitions."""

from itertools import accumulate
from random import Random

import pytest

from clipdex.operators.ordering import (
    split_into_chunks,
    concat_sorted,
    add_row_numbers,
    add_running_totals,
)
from tests.support import assert_rows, create_dataframe, get_max_partition_fraction

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, value string, amount int"

# UTF-16 ordering would swap the last two values in the "small" group.
GROUPS = {
    "hot": ["", *sorted(f"d{number}" for number in range(300))],
    "small": ["B", "a", "\N{FULLWIDTH TILDE}", "\N{BICYCLE}"],
    "": [""],
}


@pytest.fixture
def rows(spark):
    records = [
        (key, value, len(value)) for key, values in GROUPS.items() for value in values
    ]
    Random(0).shuffle(records)
    return create_dataframe(spark, SCHEMA, records)


def test_running_totals_accumulate_across_partitions(rows):
    expected = [
        (key, value, len(value), running_total, sum(map(len, values)))
        for key, values in GROUPS.items()
        for value, running_total in zip(values, accumulate(map(len, values)))
    ]
    assert_rows(add_running_totals(rows, ["key"], ["value"], ["amount"]), expected)


def test_row_numbers_are_global_without_group_keys(rows):
    sorted_rows = sorted(
        (key, value) for key, values in GROUPS.items() for value in values
    )
    expected = [
        (*row, row_number, len(sorted_rows))
        for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert_rows(add_row_numbers(rows.drop("amount"), [], ["key", "value"]), expected)


def test_row_numbering_distributes_skewed_key_across_partitions(rows):
    numbered_df = add_row_numbers(rows, ["key"], ["value"])
    assert get_max_partition_fraction(numbered_df.filter("key = 'hot'")) < 1 / 3


def test_only_last_chunk_is_partial(rows):
    expected = [
        (key, start // 7, len(values), values[start : start + 7])
        for key, values in GROUPS.items()
        for start in range(0, len(values), 7)
    ]
    assert_rows(split_into_chunks(rows, ["key"], "value", 7), expected)


def test_concat_sorted_keeps_empty_strings_and_skips_nulls(spark, rows):
    nulls_df = create_dataframe(spark, SCHEMA, [("hot", None, 0), ("none", None, 0)])
    expected = [
        (key, len(values), ",".join(values), sum(map(len, values)))
        for key, values in {**GROUPS, "none": []}.items()
    ]
    assert_rows(
        concat_sorted(rows.union(nulls_df), ["key"], "value", ",", sums=["amount"]),
        expected,
    )
