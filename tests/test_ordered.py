"""Test ordered-group operators against plain Python implementations on data with a hot key."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from starplay.operators.ordered import (
    OrderedGroups,
    collapse_runs,
    with_rolling_aggregates,
)
from tests.builders import make_df
from tests.support import assert_rows_equal, max_partition_rows

_RNG = random.Random(3)
GROUPS = {
    "hot": _RNG.choices([0, 1, 5], k=60) + [7] * 90 + _RNG.choices([0, 1], k=50),
    "single": [4],
    "": [2, 2, -3],
    None: [1, 1, 0] * 15,
}


@pytest.fixture
def rows(large):
    records = [
        (key, *fields)
        for key, values in GROUPS.items()
        for fields in enumerate(values, 1)
    ]
    random.Random(1).shuffle(records)
    return make_df(large, records, key="string", position="int", value="int")


def test_skewed_group_is_split_into_blocks(rows):
    assert (
        max_partition_rows(OrderedGroups.split(rows, ["key"], ["position"]).rows) < 60
    )


def test_last_before_forward_fills_across_all_null_blocks(rows):
    ordered = OrderedGroups.split(rows, ["key"], ["position"], 40)
    result = ordered.last_before("known", F.nullif("value", F.lit(7)))
    expected = []
    for key, values in GROUPS.items():
        filled = accumulate(
            [None, *values], lambda last, value: last if value == 7 else value
        )
        expected += [
            (key, position, *fields)
            for position, fields in enumerate(zip(values, filled), 1)
        ]
    assert_rows_equal(result.rows, expected)


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_group_size_counts_rows_across_all_blocks(rows, blocks):
    result = OrderedGroups.split(rows, ["key"], ["position"], blocks).size("size")
    expected = [(key, len(values)) for key, values in GROUPS.items() for _ in values]
    assert_rows_equal(result.rows.select("key", "size"), expected)


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_running_sums_lag_and_lead(rows, blocks):
    nullable_value = F.nullif("value", F.lit(0))
    result = (
        OrderedGroups.split(rows, ["key"], ["position"], blocks)
        .running_sums(total=F.col("value"))
        .previous("before", nullable_value)
        .following("after", nullable_value)
    )
    expected = []
    for key, values in GROUPS.items():
        padded = [None, *(value or None for value in values), None]
        records = zip(values, accumulate(values), padded, padded[2:])
        expected += [
            (key, position, *fields) for position, fields in enumerate(records, 1)
        ]
    assert_rows_equal(result.rows, expected)


def test_collapse_runs_handles_block_boundaries_and_null_runs(rows):
    nullable_df = rows.withColumn("value", F.nullif("value", F.lit(1)))
    result = collapse_runs(nullable_df, ["key"], ["position"], "value").select(
        "key",
        "run_no",
        "value",
        "length",
        "first.position",
        "last.position",
        "next.position",
    )
    expected = []
    for key, values in GROUPS.items():
        last = 0
        for run_no, (value, run) in enumerate(groupby(values), 1):
            first, last = last + 1, last + len(list(run))
            next_position = last + 1 if last < len(values) else None
            run_value = None if value == 1 else value
            expected.append(
                (key, run_no, run_value, last - first + 1, first, last, next_position)
            )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("length", [1, 2, 5])
def test_rolling_aggregates_span_chunk_boundaries(rows, length):
    result = with_rolling_aggregates(
        rows, ["key"], "position", length, {"recent": F.sum("value")}
    )
    expected = [
        (key, position, value, sum(values[max(position - length, 0) : position]))
        for key, values in GROUPS.items()
        for position, value in enumerate(values, 1)
    ]
    assert_rows_equal(result, expected)
