"""Tests that broadcast and salted lookups match a plain join and spread hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starplay.operators.joins import (
    look_up,
    measured_bytes,
    salted_join,
    filter_by_keys,
)
from starplay.session import MAX_BROADCAST_BYTES, ROWS_PER_TASK
from tests.builders import make_df
from tests.support import assert_rows_equal, max_partition_rows, get_query_plan


def make_skewed_df(spark, num_rows=300):
    """Build a DataFrame where a third of the rows are identical and some others have a null key."""
    row_id = F.col("id")
    is_duplicate = row_id % 3 == 0
    key = F.when(is_duplicate, 0).when(row_id % 50 != 1, row_id % 200)
    df = spark.range(num_rows, numPartitions=16)
    return df.select(key.alias("key"), F.when(~is_duplicate, row_id).alias("payload"))


def labels(spark):
    rows = [(key, f"label {key}") for key in range(150)] + [
        (0, "again"),
        (None, "null key"),
    ]
    return make_df(spark, rows, key="int", label="string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_look_up_matches_plain_join(spark, large, how):
    expected = make_skewed_df(spark).join(labels(spark), "key", how).collect()
    for session in (spark, large):
        assert_rows_equal(
            look_up(make_skewed_df(session), labels(session), "key", how), expected
        )


def test_broadcasts_only_tables_within_size_threshold(large):
    skewed_df = make_skewed_df(large)
    lookup_df = labels(large)
    size_bytes = measured_bytes(lookup_df)
    large.conf.set(MAX_BROADCAST_BYTES, size_bytes)
    assert "SortMergeJoin" not in get_query_plan(look_up(skewed_df, lookup_df, "key"))
    large.conf.set(MAX_BROADCAST_BYTES, size_bytes - 1)
    assert "SortMergeJoin" in get_query_plan(look_up(skewed_df, lookup_df, "key"))


@pytest.mark.parametrize("rows_per_task", [100, 600])
def test_salting_spreads_duplicate_rows_across_partitions(large, rows_per_task):
    large.conf.set(ROWS_PER_TASK, rows_per_task)
    large.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = make_skewed_df(large, 30_000)
    lookup_df = skewed_df.groupBy("key").count()
    assert max_partition_rows(skewed_df.join(lookup_df, "key")) >= 10_000
    assert max_partition_rows(look_up(skewed_df, lookup_df, "key")) < 4_000


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(make_skewed_df(spark), labels(spark), ["key"], "full")


@pytest.mark.parametrize("max_pushed", [0, 1_000])
@pytest.mark.parametrize("keys", [[], [None], [0, 7, 7, None, 999]])
def test_filter_by_keys_matches_semi_join(spark, max_pushed, keys):
    skewed_df = make_skewed_df(spark)
    keys_df = make_df(spark, zip(keys), key="bigint")
    assert_rows_equal(
        filter_by_keys(skewed_df, keys_df, "key", max_pushed),
        skewed_df.join(keys_df, "key", "left_semi"),
    )
