import pytest

from adtally.inputs import load_topic_events
from adtally.operators.events import filter_complete_events
from adtally.operators.windows import (
    Windows,
    ctr_from_counts,
    windowed_counts,
    windowed_ctr,
)
from adtally.plans.traffic import windowed_ctr_report
from tests import traffic
from tests.results import assert_same_rows, expected_result, collect_sorted_rows
from tests.traffic import SECOND


def test_window_boundaries(spark):
    impressions = [("A", 0), ("A", 2), ("B", 5), ("A", 60)]
    clicks = [("A", 12), ("A", 14), ("only clicked", 20)]
    events = [("u", ad, "impression", second * SECOND) for ad, second in impressions]
    events += [("u", ad, "click", second * SECOND) for ad, second in clicks]
    history = traffic.create_dataframe(spark, "ad_events", traffic.history(events))
    rates = windowed_ctr(filter_complete_events(history))

    expected_ranges = [
        ("A", -55, -50, 2, 0, 0.0),
        ("A", -45, 0, 2, 2, 1.0),
        ("A", 5, 10, 1, 2, 2.0),
        ("A", 15, 60, 1, 0, 0.0),
        ("B", -50, 5, 1, 0, 0.0),
    ]
    assert collect_sorted_rows(rates) == sorted(
        (start * SECOND, (start + 60) * SECOND, ad, *values)
        for ad, first_start, last_start, *values in expected_ranges
        for start in range(first_start, last_start + 1, 5)
    )


def test_ctr_from_counts_matches_windowed_ctr(spark, awkward_dir):
    events = load_topic_events(spark, awkward_dir)
    counts = [
        windowed_counts(events.filter(predicate))
        for predicate in ("NOT is_click", "is_click")
    ]
    assert_same_rows(ctr_from_counts(*counts), windowed_ctr(events))


def test_window_length_not_divisible_by_slide(spark):
    events = spark.range(40).selectExpr("timestamp_seconds(id) AS ts", "'A' AS ad_id")
    counts = windowed_counts(events, windows=Windows(length=10, slide=4))
    assert collect_sorted_rows(
        counts.selectExpr("unix_seconds(window_start)", "records")
    ) == [(start, min(start + 10, 40) - max(start, 0)) for start in range(-8, 40, 4)]


@pytest.mark.parametrize("length, slide", [(5, 60), (60, 0)])
def test_rejects_invalid_window_parameters(length, slide):
    with pytest.raises(ValueError):
        Windows(length, slide)


def test_batch_report_matches_streaming_windows(spark, awkward_dir):
    report = windowed_ctr_report(spark, awkward_dir)
    assert_same_rows(
        report.drop("line"), expected_result(awkward_dir, "streaming/windowed_ctr_job")
    )
    for ad_id, line, ctr in collect_sorted_rows(report.select("ad_id", "line", "ctr")):
        assert float(line.removeprefix(f"Ad: {ad_id} Clickthrough: ")) == ctr
