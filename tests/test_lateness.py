"""Tests that lagging or idle topics, late records and old timestamps cause no silent data loss."""

import time
from functools import partial
from pathlib import Path

import pytest

from adtally.sources.tables import AD_CATALOG, AD_EVENTS
from adtally.streaming.cleaning import run_deduplicated_ctr, run_event_time_ctr
from adtally.streaming.dashboards import (
    run_campaign_rates,
    run_leaderboard,
    run_user_rates,
    stream_approx_user_ctr,
)
from adtally.streaming.holdback import Clock, Intake
from adtally.streaming.matching import run_expiring_match
from adtally.streaming.outcomes import run_impression_outcomes
from adtally.streaming.replay import END_OF_TIME_MICROS, Replay
from adtally.streaming.smoothed import run_smoothed_ctr_with_bloom
from adtally.streaming.windowed import run_windowed_ctr, windowed_ctr_job
from tests import traffic
from tests.results import assert_same_rows, expected_result, collect_sorted_rows
from tests.topics import ONCE
from tests.traffic import HOUR, MINUTE, SECOND, START

JOBS = {
    "windowed_ctr_job": run_windowed_ctr,
    "stream_top_ads": run_leaderboard,
    "stream_campaign_ctr": run_campaign_rates,
    "stream_approx_user_ctr": run_user_rates,
    "stream_dedup_ctr": run_deduplicated_ctr,
    "stream_match_expiring": run_expiring_match,
    "stream_impression_outcomes": run_impression_outcomes,
}


@pytest.mark.parametrize(
    "impression, click, heartbeat, complete",
    [
        (1_000, 110, None, 100),
        (150, None, None, 90),
        (1_000, None, None, 870),
        (None, None, 500, 490),
        (120, 120, 500, 110),
        (5, 5, None, 90),
    ],
)
def test_watermark_tracks_slower_topic_until_idle_timeout(
    impression, click, heartbeat, complete
):
    timestamps = (impression or click, impression, click, heartbeat)
    intake = Intake(*(ts and ts * SECOND for ts in timestamps))
    clock = Clock(100 * SECOND, 100 * SECOND, 90 * SECOND)
    assert (
        clock.advanced(intake, lateness=10, patience=120).complete == complete * SECOND
    )


@pytest.mark.parametrize("name", JOBS)
def test_backlog_with_one_minute_click_lag_matches_batch_result(
    spark, awkward_dir, topics, name
):
    tables = traffic.generate_edge_case_tables()
    for topic, log, lag in (
        ("impressions", "impression_log", 0),
        ("clicks", "click_log", MINUTE),
    ):
        cutoff = START + 90 * SECOND - lag
        topics.send_file(
            topic, [record for record in tables[log] if record[1] < cutoff]
        )
        time.sleep(0.02)
        remaining_records = [record for record in tables[log] if record[1] >= cutoff]
        topics.send_file(topic, [*remaining_records, (None, END_OF_TIME_MICROS, None)])

    job = JOBS[name]
    if job is run_campaign_rates:
        job = partial(job, catalog=AD_CATALOG.load(spark, awkward_dir))
    result_df = job(topics.stream(max_bytes=1), output=topics.output, run=ONCE)
    if job is run_user_rates:
        assert_same_rows(result_df, stream_approx_user_ctr(spark, awkward_dir))
    else:
        assert_same_rows(result_df, expected_result(awkward_dir, f"streaming/{name}"))
    assert Path(topics.output, "checkpoints/main/commits/1").exists()
    assert not Path(topics.output, "late").exists()


def test_backlog_in_bounded_batches_matches_single_batch_result(
    spark, topics, tmp_path
):
    tables = traffic.generate_edge_case_tables()
    for is_second_batch in (False, True):
        for topic, log in (("impressions", "impression_log"), ("clicks", "click_log")):
            topics.send_file(
                topic,
                [row for row in tables[log] if (row[1] > START) == is_second_batch],
            )
        time.sleep(0.02)
    single_batch_df = run_smoothed_ctr_with_bloom(
        topics.stream(), str(tmp_path / "at-once"), ONCE
    )
    multi_batch_df = run_smoothed_ctr_with_bloom(
        topics.stream(max_bytes=1), topics.output, ONCE
    )
    assert_same_rows(multi_batch_df, single_batch_df)
    assert len(list(Path(topics.output, "matches").iterdir())) == 2


def test_late_record_counts_in_open_windows_and_is_written_to_late_table(spark, topics):
    topics.send("impressions", 12, "u,A")
    for topic in ("impressions", "clicks"):
        topics.send(topic, 30, "v,B")
    topics.run(run_windowed_ctr)
    topics.send("clicks", 12, "u,A")
    topics.run(run_windowed_ctr)
    topics.send("impressions", 600, "v,B")
    windows_df = topics.run(run_windowed_ctr).filter("ad_id = 'A'")
    assert [clicks for *_, clicks, _ in collect_sorted_rows(windows_df)] == [0] * 2 + [
        1
    ] * 10
    late_df = spark.read.parquet(f"{topics.output}/late").drop("v")
    assert collect_sorted_rows(late_df) == [("click", 3, "u", "A", START + 12 * SECOND)]


def test_pre_epoch_records_count_in_all_their_windows(spark, tmp_path):
    records = [(seq, (seq - 15) * 7 * SECOND, b"u,A") for seq in range(30)]
    windows_df = windowed_ctr_job(
        spark, traffic.write_tables(tmp_path, impression_log=records)
    )
    assert collect_sorted_rows(windows_df.selectExpr("sum(impressions)")) == [(360,)]


def test_event_time_window_is_written_once_despite_late_record(spark, tmp_path):
    replay = Replay(spark, AD_EVENTS, ["arrived_at"])
    for seq, offset in enumerate([0, HOUR, SECOND, 2 * HOUR]):
        row = (seq, "u", "A", "impression", START + offset, START + offset)
        replay.publish(traffic.create_dataframe(spark, "ad_events", [row]), batches=1)
        run_event_time_ctr(replay.stream(), str(tmp_path), ONCE)
    windows_df = spark.read.parquet(str(tmp_path / "windows"))
    totals = collect_sorted_rows(windows_df.groupBy("window_start").sum("impressions"))
    assert [impressions for _, impressions in totals] == [1] * 24
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "late")).select("seq")
    ) == [(2,)]
