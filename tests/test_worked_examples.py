"""Small test cases with hand-computed results and time gaps at the boundary values."""

from adtally.plans.attribution import click_attribution, frequency_cap_tradeoff
from adtally.plans.delays import delay_corrected_ctr
from adtally.plans.tuning import (
    lateness_profile,
    user_expiry_tradeoff,
    window_length_backtest,
)
from adtally.streaming.cleaning import stream_dedup_ctr
from adtally.streaming.sessions import stream_user_sessions
from adtally.streaming.ticks import stream_clock_report
from tests.results import assert_same_rows
from tests.traffic import HOUR, MINUTE, SECOND, START, history, write_tables


def at(seconds):
    return START + round(seconds * SECOND)


def log(*records):
    return [
        (seq, at(second), payload.encode())
        for seq, (second, payload) in enumerate(records)
    ]


def test_click_attribution(spark, tmp_path):
    events = [("u", "A", "impression", START)] * 2
    events += [("u", "A", "click", START + 30 * MINUTE + offset) for offset in (0, 1)]
    events += [("v", "A", "click", START), *[("v", "A", "impression", at(60))] * 2]
    events += [("v", "B", "click", at(61))]
    assert_same_rows(
        click_attribution(spark, write_tables(tmp_path, ad_events=history(events))),
        [
            (2, "u", "A", "attributed", 1, 1_800.0),
            (3, "u", "A", "orphan", None, None),
            (4, "v", "A", "click_first", 5, -60.0),
            (7, "v", "B", "orphan", None, None),
        ],
    )


def test_delay_correction(spark, tmp_path):
    # Click delays are 10 and 20 seconds, so the delay CDF weights the impressions by 1, 0.5, 0 and 0.
    impressions = log((0, "u,A"), (45, "v,A"), (50, "w,A"), (55, "x,A"))
    clicks = log((10, "u,A"), (65, "v,A"))
    data_dir = write_tables(tmp_path, impression_log=impressions, click_log=clicks)
    assert_same_rows(
        delay_corrected_ctr(spark, data_dir), [("A", START, 4, 1, 1.5, 1 / 1.5)]
    )


def test_lateness_profile(spark, tmp_path):
    # The first event has about an hour of clock skew, so its time is capped at its arrival time.
    # The clicks are 5 and 70 seconds late.
    events = [("impression", 3_600, 100), ("click", 95, 101), ("click", 30, 102)]
    rows = [
        (n, "u", "A", kind, at(ts), at(arrived_at))
        for n, (kind, ts, arrived_at) in enumerate(events)
    ]
    late_clicks = {0: 2, 5: 1, 20: 1, 60: 1, 600: 0, 3_600: 0, 86_400: 0}
    expected = [
        ("click", seconds, 2, late_count, late_count / 2)
        for seconds, late_count in late_clicks.items()
    ]
    expected += [("impression", seconds, 1, 0, 0.0) for seconds in late_clicks]
    assert_same_rows(
        lateness_profile(spark, write_tables(tmp_path, ad_events=rows)), expected
    )


def test_user_expiry(spark, tmp_path):
    events = [
        (user, "A", "impression", at(ts)) for user, ts in zip("uuuv", (0, 20, 30, 55))
    ]
    assert_same_rows(
        user_expiry_tradeoff(spark, write_tables(tmp_path, ad_events=history(events))),
        [
            (20, 1, 1, 1, START),
            *((timeout, 2, 0, 2, at(55)) for timeout in (60, 1_800, 86_400)),
        ],
    )


def test_deduplicates_chained_retries_across_minute_boundary(spark, tmp_path):
    impressions = log((45, "u,A"), (55, "u,A,x"), (65, "u,A"), (75.000001, "u,A"))
    data_dir = write_tables(
        tmp_path, impression_log=impressions, click_log=log((55, "u,A"))
    )
    expected = [("A", START, 1, 1, 1, 1.0), ("A", at(60), 1, 0, 1, 0.0)]
    assert_same_rows(stream_dedup_ctr(spark, data_dir), expected)


def test_sessions(spark, tmp_path):
    events = [("u", "A", "impression", START), ("u", "B", "click", START + 30 * MINUTE)]
    events += [("u", "A", "impression", START + HOUR + 1), ("v", "A", "click", START)]
    assert_same_rows(
        stream_user_sessions(
            spark, write_tables(tmp_path, ad_events=history(events) * 2)
        ),
        [
            ("u", START, START + 30 * MINUTE, 1, 1, 2),
            ("u", START + HOUR + 1, START + HOUR + 1, 1, 0, 1),
            ("v", START, START, 0, 1, 1),
        ],
    )


def test_clock_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, impression_log=log((0, "u,A")), click_log=log((5, "u,A"))
    )
    expected = [(at(5), 1, 0, 0.0, False, 1, 0), (at(10), 1, 1, 1.0, False, 1, 0)]
    expected += [(at(tick), 1, 1, 1.0, True, 1, 0) for tick in range(15, 65, 5)]
    expected += [(at(65), 0, 1, None, True, 0, 1), (at(70), 0, 0, None, True, 0, 1)]
    assert_same_rows(stream_clock_report(spark, data_dir), expected)


def test_backtest_uses_fallbacks_for_low_traffic_ad(spark, tmp_path):
    # The prior of 0.2 has an error of 0.8 against a CTR of 1; the next forecast is 1 against a CTR of 0.
    impressions = log((0, "u,A"), (100, "v,A"))
    clicks = log((1, "u,A"))
    data_dir = write_tables(tmp_path, impression_log=impressions, click_log=clicks)
    fallback_counts = {30: 2, 60: 2, 300: 1, 900: 1}
    expected = [
        ("A", length, 2, (0.64 + 1) / 2, count)
        for length, count in fallback_counts.items()
    ]
    assert_same_rows(window_length_backtest(spark, data_dir), expected)


def test_every_frequency_cap_is_reported(spark, tmp_path):
    events = [("u", "A", "impression", at(second)) for second in range(12)]
    caps = frequency_cap_tradeoff(
        spark, write_tables(tmp_path, ad_events=history(events))
    )
    assert_same_rows(
        caps.select("cap", "saved_impressions"), [(n, 12 - n) for n in range(1, 11)]
    )
