"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from adtally.inputs import load_events
from adtally.plans.audience import approx_reach_rollup, sample_users, sampled_user_ctr
from adtally.plans.delays import approx_click_delay_quantiles
from adtally.plans.fraud import approx_heavy_users
from adtally.streaming.dashboards import stream_approx_user_ctr
from tests.results import assert_same_rows, collect_sorted_rows, select


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected, num_exact_cols):
    assert [row[:num_exact_cols] for row in actual] == [
        row[:num_exact_cols] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        for estimate, count in zip(
            actual_row[num_exact_cols:], expected_row[num_exact_cols:]
        ):
            assert abs(estimate - count) <= 0.04 * count


def test_reach_from_daily_sketches_is_within_error_bound(spark, data_dir):
    exact_sql = """
        SELECT ad_id, day,
               count(DISTINCT user_id) FILTER (ts::DATE = day),
               count(DISTINCT user_id) FILTER (ts::DATE >= day - 2),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT ad_id, ts::DATE AS day FROM distinct_events WHERE NOT is_click)
        JOIN distinct_events USING (ad_id)
        WHERE NOT is_click AND ts::DATE <= day
        GROUP BY 1, 2
    """
    assert_estimates_close(
        collect_sorted_rows(approx_reach_rollup(spark, data_dir)),
        select(data_dir, exact_sql),
        2,
    )


def test_streaming_viewer_and_clicker_counts_are_within_error_bound(spark, data_dir):
    exact_sql = """
        SELECT window_start, window_end, ad_id, count(*) FILTER (kind = 'impression') AS shown,
               count(DISTINCT user_id) FILTER (kind = 'impression'),
               count(DISTINCT user_id) FILTER (kind = 'click')
        FROM topic_windows WHERE ad_id IS NOT NULL GROUP BY 1, 2, 3 HAVING shown > 0
    """
    actual = collect_sorted_rows(stream_approx_user_ctr(spark, data_dir))
    assert_estimates_close(actual, select(data_dir, exact_sql), 4)
    assert all(ctr == clickers / viewers for *_, viewers, clickers, ctr in actual)


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    delays = defaultdict(list)
    for hour, delay in select(
        data_dir, "SELECT date_trunc('hour', ts), delay FROM click_delays"
    ):
        delays[hour].append(delay)
    actual = collect_sorted_rows(approx_click_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (hour, len(values)) for hour, values in delays.items()
    ]
    for hour, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in delays[hour]
            assert (
                sum(delay < estimate for delay in delays[hour])
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(delay <= estimate for delay in delays[hour])
                >= (quantile - 0.001) * count - 1
            )


def test_heavy_users_match_exact_result(spark, data_dir):
    exact_sql = """
        SELECT kind, user_id, count(*) AS n, (sum(n) OVER (PARTITION BY kind))::BIGINT AS total
        FROM history WHERE kind IN ('impression', 'click') AND user_id IS NOT NULL
        GROUP BY 1, 2 QUALIFY n * 1000 >= total
    """
    assert_same_rows(approx_heavy_users(spark, data_dir), select(data_dir, exact_sql))


def test_sampled_audience_counts_are_within_error_bound(spark, data_dir):
    exact_sql = "SELECT ad_id, count(*), count(*) FILTER (clicks > 0) FROM viewer_counts GROUP BY 1"
    actual = collect_sorted_rows(sampled_user_ctr(spark, data_dir))
    expected = select(data_dir, exact_sql)
    for (ad, *sampled, ctr), (expected_ad, *counts) in zip(
        actual, expected, strict=True
    ):
        assert ad == expected_ad and ctr == (
            sampled[1] / sampled[0] if sampled[0] else None
        )
        assert all(
            abs(s - n / 10) <= 1.5 * math.sqrt(n) + 3 for s, n in zip(sampled, counts)
        )


def test_sampling_retains_all_events_of_sampled_users(spark, sample_dir):
    events_df = load_events(spark, sample_dir)
    sampled_clickers_df = (
        sample_users(events_df.filter("is_click")).select("user_id").distinct()
    )
    assert_same_rows(
        sample_users(events_df).join(sampled_clickers_df, "user_id"),
        events_df.join(sampled_clickers_df, "user_id"),
    )
