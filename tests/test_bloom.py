"""Test that Bloom filter matching has no false negatives and a bounded false positive rate."""

from collections import Counter

import pytest

from adtally.inputs import load_topic_events
from adtally.operators.bloom import (
    BloomSpec,
    optimal_num_bits,
    optimal_num_hashes,
    match_with_bloom,
)
from adtally.operators.events import HISTORY_ORDER, TOPIC_ORDER, kind_name
from adtally.plans.matching import match_bloom
from adtally.streaming.matching import run_rotating_match, stream_match_rotating_bloom
from adtally.streaming.replay import replay_logs
from adtally.streaming.smoothed import smoothed_ctr_bloom_job
from tests.results import assert_same_rows, collect_sorted_rows, select
from tests.sequential import MovingAverages
from tests.traffic import MINUTE

TOPIC_EVENTS_SQL = "SELECT ts, is_click, seq, kind, user_id, ad_id FROM topic_events"


def new_users(spark, count):
    return spark.range(count).selectExpr(
        "id AS seq",
        "concat('user ', id) AS user_id",
        "'A' AS ad_id",
        "false AS is_click",
        "timestamp_millis(id * 10) AS ts",
    )


def false_positive_rate(events, spec):
    return (
        match_with_bloom(events, spec, HISTORY_ORDER)
        .selectExpr("avg(int(matched))")
        .first()[0]
    )


def test_default_size():
    assert (
        optimal_num_bits(100_000),
        optimal_num_bits(5_000),
        optimal_num_hashes(),
    ) == (958_506, 47_926, 7)
    with pytest.raises(ValueError):
        BloomSpec(error_rate=1)


def test_filter_saturates_unless_resized_or_rotated(spark):
    events = new_users(spark, 60_000)
    small_spec = BloomSpec(capacity=6_000)
    assert false_positive_rate(events.filter("seq < 6000"), small_spec) < 0.01
    assert false_positive_rate(events, small_spec) > 0.5
    assert 0 < false_positive_rate(events, small_spec.fitted_to(events)) < 0.01
    assert false_positive_rate(events, BloomSpec(capacity=6_000, rotation=60)) < 0.02


def test_batch_matching_stays_within_error_bounds(spark, awkward_dir):
    seen_before = "row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) > 1"
    expected = select(
        awkward_dir, f"SELECT seq, ad_id, kind, {seen_before} FROM distinct_events"
    )
    result = collect_sorted_rows(match_bloom(spark, awkward_dir))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    confusion_matrix = Counter(
        (expected_row[3], actual_row[3])
        for expected_row, actual_row in zip(expected, result)
    )
    assert (
        confusion_matrix[True, False] == 0
        and confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False]
    )


@pytest.mark.parametrize("rotation", [None, 60])
def test_streaming_matches_batch_including_false_positives(
    spark, sample_dir, tmp_path, rotation
):
    undersized_spec = BloomSpec(capacity=500, rotation=rotation)
    replay = replay_logs(spark, sample_dir)
    stream_result = run_rotating_match(
        replay.stream(), str(tmp_path), replay.run, undersized_spec
    )
    shuffled = load_topic_events(spark, sample_dir).repartition(5)
    batch_result = match_with_bloom(shuffled, undersized_spec, TOPIC_ORDER)
    assert_same_rows(
        stream_result, batch_result.select(kind_name(), "seq", "ad_id", "ts", "matched")
    )


def test_rotation_retains_current_and_previous_minute(spark, awkward_dir):
    result = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(stream_match_rotating_bloom(spark, awkward_dir))
    }
    last_seen_minute, confusion_matrix = {}, Counter()
    for ts, _, seq, kind, user_id, ad_id in select(awkward_dir, TOPIC_EVENTS_SQL):
        *record, matched = result.pop((kind, seq))
        assert record == [ad_id, ts]
        confusion_matrix[
            last_seen_minute.get(user_id, -2) >= ts // MINUTE - 1, matched
        ] += 1
        last_seen_minute[user_id] = ts // MINUTE
    assert not result
    assert (
        confusion_matrix[True, False] == 0
        and confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False]
    )


def test_smoothed_ctr_is_consistent_with_bloom_matches(spark, awkward_dir):
    result = {
        row[:2]: row[4:]
        for row in collect_sorted_rows(smoothed_ctr_bloom_job(spark, awkward_dir))
    }
    averages = MovingAverages()
    seen_users = set()
    false_positives = 0
    for _, is_click, seq, kind, user_id, ad_id in select(awkward_dir, TOPIC_EVENTS_SQL):
        matched, ctr = result.pop((kind, seq))
        assert matched or user_id not in seen_users
        false_positives += matched and user_id not in seen_users
        seen_users.add(user_id)
        clicks = impressions = 0
        for clicked in [False] * (not is_click) + [True] * matched:
            clicks, impressions = averages.add(ad_id, clicked)
        assert ctr == (pytest.approx(clicks / impressions) if impressions else None)
    assert not result and false_positives <= 0.01 * len(seen_users)
