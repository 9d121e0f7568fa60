"""Tests for streaming jobs over time: run limits, late data, state expiry and failures."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adtally.functions.clock import timestamp_literal
from adtally.sources.report import print_report, write_report
from adtally.sources.tables import AD_EVENTS
from adtally.sources.topics import load_records
from adtally.streaming.alerts import read_silences, run_silence_watch
from adtally.streaming.cleaning import run_event_time_ctr
from adtally.streaming.dashboards import run_current_rates
from adtally.streaming.matching import run_expiring_match
from adtally.streaming.outcomes import run_impression_outcomes
from adtally.streaming.pace import benchmark_smoothing
from adtally.streaming.replay import Replay
from adtally.streaming.runner import Run, run_batches
from adtally.streaming.smoothed import run_smoothed_ctr
from adtally.streaming.windowed import replay_on_wall_clock, run_windowed_ctr
from tests import traffic
from tests.results import read_report_lines, collect_sorted_rows, select
from tests.topics import ONCE
from tests.traffic import HOUR, SECOND, START


def test_replay_delivers_all_records_in_order_in_balanced_batches(
    spark, awkward_dir, tmp_path
):
    records_df = load_records(spark, awkward_dir)
    batches = []
    replay = Replay.of_topics(spark).publish(records_df, batches=7)

    def collect_batch(batch_df, _):
        batches.append(
            collect_sorted_rows(batch_df.selectExpr("ts", "topic = 'clicks'", "seq"))
        )

    run_batches(replay.stream(), collect_batch, str(tmp_path), replay.run)
    assert sum(batches, []) == collect_sorted_rows(
        records_df.selectExpr("ts", "topic = 'clicks'", "seq")
    )
    assert len(batches) == 7 and max(map(len, batches)) < records_df.count() / 5


def test_time_limit_allows_in_flight_batch_to_commit(topics, tmp_path):
    topics.send("impressions", 0, "u,A")
    run_batches(
        topics.stream(), lambda *_: time.sleep(5), topics.output, Run(seconds=4)
    )
    assert (tmp_path / "output/checkpoints/main/commits/0").exists()


def test_batch_failure_propagates_and_restores_session(spark, topics):
    original_conf = spark.conf.getAll
    topics.send("impressions", 0, "u,A")
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_batches(topics.stream(), lambda *_: 1 / 0, topics.output, ONCE)
    assert not spark.streams.active and spark.conf.getAll == original_conf


def test_replayed_records_get_wall_clock_timestamps(spark, awkward_dir, tmp_path):
    started_at = time.time() * SECOND
    records_df = load_records(spark, awkward_dir)
    windows = collect_sorted_rows(
        replay_on_wall_clock(records_df, str(tmp_path), feed_seconds=4)
    )
    [(impressions,)] = select(
        awkward_dir, "SELECT count(*) FROM topic_events WHERE NOT is_click"
    )
    assert sum(row[3] for row in windows) == 12 * impressions
    assert all(
        start <= time.time() * SECOND and end > started_at for start, end, *_ in windows
    )
    assert len({row[:3] for row in windows}) == len(windows)


def test_logs_ingested_record_count_when_time_limit_is_reached(spark, tmp_path, caplog):
    records_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS seq", "binary('u,A') AS payload", "'impressions' AS topic"
    )
    windows_df = replay_on_wall_clock(
        records_df, str(tmp_path), run_seconds=2, feed_seconds=10
    )
    assert collect_sorted_rows(windows_df.selectExpr("sum(impressions)")) == [
        (12 * 20,)
    ]
    assert "took in 20 of 100 records" in caplog.text


def test_benchmark_metrics_account_for_every_event(spark, awkward_dir, tmp_path):
    metrics_df = benchmark_smoothing(
        load_records(spark, awkward_dir), str(tmp_path), feed_seconds=4
    )
    batches = sorted(metrics_df.collect())
    [(event_count,)] = select(awkward_dir, "SELECT count(*) FROM topic_events")
    assert sum(batch.intake for batch in batches) == event_count
    for next_index, batch in enumerate(batches, 1):
        assert (
            0
            <= batch.backlog
            <= sum(later_batch.intake for later_batch in batches[next_index:])
        )
        assert 0 < batch.mean_delay_seconds <= batch.max_delay_seconds + 1e-9


def test_console_truncates_long_report(spark, tmp_path, capsys):
    report_dir = tmp_path / "report"
    write_report(
        spark.range(50).selectExpr("string(id) AS ad_id", "0.5D AS ctr"),
        str(report_dir),
    )
    print_report(spark, str(report_dir), max_lines=3)
    assert capsys.readouterr().out.splitlines()[3:] == [
        f"... all lines are in {report_dir}"
    ]
    assert len(read_report_lines(report_dir)) == 50


def test_long_run_retains_only_recent_state_versions(topics):
    for second in range(0, 12, 2):
        topics.send("impressions", second, "u,A")
        time.sleep(0.02)
    windows_df = run_windowed_ctr(
        topics.stream(max_bytes=1), topics.output, ONCE, lateness=0
    )
    assert [row[3] for row in collect_sorted_rows(windows_df)] == [3, 5]
    assert len(list(Path(topics.output, "held").iterdir())) == 3


def test_small_first_run_uses_session_partition_count_for_state(
    spark, awkward_dir, tmp_path
):
    replay = Replay.of_topics(spark).publish(load_records(spark, awkward_dir).limit(1))
    run_smoothed_ctr(replay.stream(), str(tmp_path), replay.run)
    assert len(list(tmp_path.glob("checkpoints/main/state/0/[0-9]"))) == 8


def test_impression_arriving_after_its_click_still_matches(topics):
    topics.send("clicks", 12, "u,A")
    assert topics.run(run_smoothed_ctr).isEmpty()
    topics.send("impressions", 0, "u,A")
    assert collect_sorted_rows(
        topics.run(run_smoothed_ctr).select("seq", "clicked")
    ) == [(1, False), (1, True)]


def test_expired_users_are_evicted_and_late_records_do_not_match(spark, topics):
    topics.send("impressions", 0, "early,A")
    topics.send("impressions", 600, "recent,A")
    topics.send("clicks", 600, "other,A")
    topics.run(run_expiring_match)
    state_df = spark.read.parquet(f"{topics.output}/held")
    assert collect_sorted_rows(state_df.select("user_id")) == [("other",), ("recent",)]

    topics.send("impressions", 1, "early,A")
    topics.send("clicks", 610, "recent,A")
    for topic in ("impressions", "clicks"):
        topics.send(topic, 700, "last,A")
    signals_df = topics.run(run_expiring_match).select("seq", "clicked")
    assert collect_sorted_rows(signals_df) == [
        (0, False),
        (1, False),
        (3, False),
        (4, True),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{topics.output}/late").select("seq")
    ) == [(3,)]


def test_impression_is_buffered_until_click_window_closes(spark, topics):
    topics.send("impressions", 0, "u,A")
    topics.send("clicks", 30, "u,A")
    assert topics.run(run_impression_outcomes).isEmpty()
    topics.send("impressions", 300, "v,A")
    assert collect_sorted_rows(topics.run(run_impression_outcomes)) == [
        (0, "u", "A", START, 1, 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{topics.output}/waiting/v=1").select("seq")
    ) == [(2,)]


def test_inactivity_alert_stays_open_until_ad_resumes(spark, topics):
    topics.send("impressions", 0, "u,A")
    topics.send("impressions", 70, "u,B")
    assert collect_sorted_rows(topics.run(run_silence_watch)) == [
        ("A", START, None, 70.0)
    ]
    topics.send("impressions", 90, "u,A")
    assert collect_sorted_rows(topics.run(run_silence_watch)) == [
        ("A", START, START + 90 * SECOND, 90.0)
    ]
    alerts_df = read_silences(
        spark, topics.output, now=timestamp_literal(START + 140 * SECOND)
    )
    assert collect_sorted_rows(alerts_df.filter("resumed_at IS NULL")) == [
        ("B", START + 70 * SECOND, None, 70.0)
    ]


def test_ctr_is_marked_stale_when_empty_window_closes(topics):
    def run_and_collect():
        return collect_sorted_rows(
            topics.run(run_current_rates, lateness=0).select("window_start", "stale")
        )

    topics.send("impressions", 0, "u,A")
    topics.send("clicks", 64, "u,B")
    assert run_and_collect() == [(START, False)]
    topics.send("clicks", 65, "u,B")
    assert run_and_collect() == [(START, True)]


def test_rows_arriving_after_window_close_are_written_to_late_table(spark, tmp_path):
    delays = [24 * SECOND, 25 * SECOND, HOUR, -HOUR]
    rows = [
        (seq, "u", "A", "impression", START, START + delay)
        for seq, delay in enumerate(delays)
    ]
    replay = Replay(spark, AD_EVENTS, ["arrived_at"])
    replay.publish(
        traffic.create_dataframe(spark, "ad_events", rows), batches=2, end=True
    )
    windows_df = run_event_time_ctr(replay.stream(), str(tmp_path), replay.run)
    assert [row[3] for row in collect_sorted_rows(windows_df)] == [2] + [3] * 11
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "late")).drop("v"))
        == rows[1:3]
    )
