"""Tests that splitting hot keys reduces data skew without changing results."""

import pytest
from pyspark.sql import functions as F

from adtally.operators.skew import (
    IS_HOT,
    MIN_CHUNK_ROWS_SETTING,
    CHUNK,
    lookup,
    salted_join,
    split_hot_keys,
)
from adtally.operators.timeline import (
    Timeline,
    first_after,
    last_before,
    max_before,
    index_distinct_values,
    sum_before,
    sum_overall,
)
from adtally.session import overridden
from tests.results import assert_same_rows, collect_sorted_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows have key 0 and the same ``ts``."""
    return spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, 0, 1 + id DIV 5) AS key",
        "IF(id % 3 = 0, 0, pmod(xxhash64(id), 50)) AS ts",
        "id AS seq",
        "IF(pmod(xxhash64(id DIV 90), 3) = 0, NULL, pmod(xxhash64(id, 1), 100)) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_aggregates_match_sequential_scan_per_key(spark, tiny_pieces, keys):
    df = make_skewed_df(spark, 900)
    timeline = Timeline.of(df.union(df.filter("seq % 7 = 0")), keys, ["ts", "seq"])
    assert timeline.is_split
    result_df = timeline.annotate(
        running=sum_before("value"),
        total=sum_overall("value"),
        highest=max_before("value"),
        previous=last_before("value"),
        following=first_after("value"),
    )

    all_rows = collect_sorted_rows(df)
    ordered_rows = sorted(
        (row for row in all_rows if row[3] is not None), key=lambda row: row[1:3]
    )
    expected = []
    for row in all_rows:
        partition = [other for other in ordered_rows if not keys or other[0] == row[0]]
        preceding = [other[3] for other in partition if other[1:3] < row[1:3]]
        following = [other[3] for other in partition if other[1:3] > row[1:3]]
        total = sum(other[3] for other in partition) if partition else None
        lag_and_lead = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        expected.append(
            (*row, sum(preceding), total, max(preceding, default=None), *lag_and_lead)
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("partitions", [8, 2_000])
def test_hot_key_is_split_evenly_despite_identical_timestamps(spark, partitions):
    num_rows = 1_500_000
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        MIN_CHUNK_ROWS_SETTING: 5_000,
    }
    with overridden(spark, settings):
        split_df = split_hot_keys(
            make_skewed_df(spark, num_rows), ["key"], ["ts", "seq"]
        )
    chunk_counts = collect_sorted_rows(
        split_df.filter(IS_HOT).groupBy("key", CHUNK).count()
    )
    assert {key for key, _, _ in chunk_counts} == {0}
    assert max(count for _, _, count in chunk_counts) < max(
        num_rows / partitions / 2, 10_000
    )


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark):
    df = spark.range(600_000).selectExpr("0 AS key", "IF(id % 3 = 0, 3000, id) AS seq")
    split_df = split_hot_keys(df, ["key"], ["seq"])
    assert (split_df.filter("seq = 3000").count(), split_df.count()) == (1, 400_001)


def test_timeline_is_not_split_without_skew(spark):
    assert not Timeline.of(
        make_skewed_df(spark, 100_000).filter("key > 0"), ["key"], ["seq"]
    ).is_split
    assert not Timeline.of(make_skewed_df(spark, 0), ["key"], ["seq"]).is_split


def test_distinct_values_are_indexed_in_sorted_order(spark, tiny_pieces):
    indexed_df = index_distinct_values(
        spark.range(600).selectExpr("id % 200 * 7 AS value"), "value"
    )
    assert collect_sorted_rows(indexed_df) == [
        (7 * index, index, 200) for index in range(200)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("join", [salted_join, lookup])
def test_skew_joins_match_plain_join_without_broadcast(
    spark, tiny_pieces, no_broadcasts, join, how
):
    df = make_skewed_df(spark, 900).withColumn(
        "key", F.expr("IF(seq % 2 = 0, key % 6, key)")
    )
    lookup_df = spark.range(0, 200, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    assert_same_rows(join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how))
