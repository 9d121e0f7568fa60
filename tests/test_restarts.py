"""Tests that streaming jobs give the same result after a restart or a crash just before a batch commits."""

from contextlib import nullcontext
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.sources.tables import AD_CATALOG, AD_EVENTS, AD_SIGNALS
from adtally.sources.topics import load_records
from adtally.streaming import holdback, runner, smoothed
from adtally.streaming.alerts import run_rate_alerts, run_silence_watch
from adtally.streaming.cleaning import run_deduplicated_ctr, run_event_time_ctr
from adtally.streaming.dashboards import (
    run_campaign_rates,
    run_current_rates,
    run_leaderboard,
)
from adtally.streaming.matching import run_expiring_match
from adtally.streaming.outcomes import run_impression_outcomes
from adtally.streaming.prediction import online_click_prediction, run_click_scoring
from adtally.streaming.replay import Replay
from adtally.streaming.sessions import run_sessions
from adtally.streaming.smoothed import run_smoothed_ctr
from adtally.streaming.ticks import run_clock_report
from adtally.streaming.transport import run_landing, run_publisher
from adtally.streaming.windowed import run_windowed_ctr
from tests.results import assert_same_rows, expected_result, read_report_lines
from tests.traffic import MINUTE, START

# Reference SQL name -> (job, whether the stream must end to produce the full result).
TOPIC_JOBS = {
    "windowed_ctr_job": (run_windowed_ctr, True),
    "smoothed_ctr_job": (run_smoothed_ctr, False),
    "topics_to_event_table": (run_landing, False),
    "current_ctr_upsert": (partial(run_current_rates, lateness=0), False),
    "stream_top_ads": (run_leaderboard, True),
    "stream_dedup_ctr": (run_deduplicated_ctr, True),
    "stream_match_expiring": (run_expiring_match, True),
    "stream_clock_report": (run_clock_report, True),
    "stream_impression_outcomes": (run_impression_outcomes, True),
    "stream_silent_ads": (run_silence_watch, False),
}


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between a batch's write and its commit."""
    for commit_log in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commit_log.glob("[0-9]*"))
        (commit_log / str(last_batch_id)).unlink()
        (commit_log / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash(job, replay, df, output_dir, time_col="ts", end=False):
    before_crash = F.col(time_col) <= timestamp_literal(START + MINUTE)
    replay.publish(df.filter(before_crash), batches=1)
    job(replay.stream(), output=str(output_dir), run=replay.run)
    delete_last_commits(output_dir)
    replay.publish(df.filter(~before_crash), batches=1, end=end)
    return job(replay.stream(), output=str(output_dir), run=replay.run)


@pytest.mark.parametrize("name", TOPIC_JOBS)
def test_topic_jobs_recover_from_crash(spark, awkward_dir, tmp_path, name):
    (job, end), records = TOPIC_JOBS[name], load_records(spark, awkward_dir)
    result = run_with_crash(job, Replay.of_topics(spark), records, tmp_path, end=end)
    assert_same_rows(result, expected_result(awkward_dir, f"streaming/{name}"))

    if job in (run_windowed_ctr, run_smoothed_ctr):
        lines = read_report_lines(tmp_path / "report")
        assert sum(line.startswith("Ad: ") for line in lines) == result.count()
    if job is run_landing:
        quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
        assert result.count() + quarantined.count() == records.count()


@pytest.mark.parametrize("name", ["windowed_ctr_job", "smoothed_ctr_job"])
def test_batch_is_recomputed_after_cache_loss(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    for module in (holdback, runner, smoothed):
        monkeypatch.setattr(module, "cached", nullcontext)
    job, end = TOPIC_JOBS[name]
    replay = Replay.of_topics(spark).publish(
        load_records(spark, awkward_dir), batches=2, end=end
    )
    result = job(replay.stream(), str(tmp_path), replay.run)
    assert_same_rows(result, expected_result(awkward_dir, f"streaming/{name}"))


def test_campaign_rates_recover_from_crash(spark, awkward_dir, tmp_path):
    job = partial(run_campaign_rates, catalog=AD_CATALOG.load(spark, awkward_dir))
    records = load_records(spark, awkward_dir)
    result = run_with_crash(job, Replay.of_topics(spark), records, tmp_path, end=True)
    assert_same_rows(
        result, expected_result(awkward_dir, "streaming/stream_campaign_ctr")
    )


def test_click_scoring_recovers_from_crash(spark, awkward_dir, tmp_path):
    job = partial(run_click_scoring, lateness=0)
    records = load_records(spark, awkward_dir)
    result = run_with_crash(job, Replay.of_topics(spark), records, tmp_path, end=True)
    assert_same_rows(result, online_click_prediction(spark, awkward_dir))


def test_rate_alerts_recover_from_crash(spark, awkward_dir, tmp_path):
    replay = Replay(spark, AD_SIGNALS, ["ts", "seq", "clicked"])
    result = run_with_crash(
        run_rate_alerts, replay, AD_SIGNALS.load(spark, awkward_dir), tmp_path
    )
    assert_same_rows(
        result, expected_result(awkward_dir, "streaming/stream_ctr_alerts")
    )


def test_publisher_recovers_from_crash(spark, awkward_dir, tmp_path):
    replay = Replay(spark, AD_EVENTS, ["arrived_at"])
    history = AD_EVENTS.load(spark, awkward_dir)
    published = run_with_crash(run_publisher, replay, history, tmp_path, "arrived_at")
    expected = expected_result(awkward_dir, "streaming/publish_events_job").select(
        ["topic", "seq"]
    )
    assert_same_rows(published.select("topic", "seq"), expected)
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert published.count() + rejected.count() == history.count()
    partition_dirs = {path.name for path in (tmp_path / "topics").glob("topic=*")}
    assert partition_dirs == {"topic=impressions", "topic=clicks"}
