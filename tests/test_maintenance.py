"""Tests that table maintenance jobs are idempotent and resumable."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.inputs import load_events, load_signals
from adtally.maintenance.backfills import backfill_series, backfill_windows
from adtally.maintenance.daily_loads import compact_events, restate_hours
from adtally.maintenance.retention import RetainedHistory
from adtally.maintenance.saved_state import merge_averages, merge_users
from adtally.operators.events import filter_complete_events
from adtally.operators.windows import Windows
from adtally.plans.audience import reach_from_sketches, upsert_daily_sketches
from adtally.plans.fraud import filter_clicks
from adtally.sources.tables import AD_EVENTS, KNOWN_USERS, SAVED_AVERAGES
from adtally.sources.versioned import VersionedTable
from tests import traffic
from tests.results import assert_same_rows, expected_result, collect_sorted_rows
from tests.traffic import DAY, HOUR, SECOND, START


def make_noon_impressions(spark, **days_by_ad):
    events = [
        ("u", ad, "impression", START + d * DAY + 12 * HOUR)
        for ad, d in days_by_ad.items()
    ]
    return traffic.create_dataframe(spark, "ad_events", traffic.history(events))


def test_window_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    backfill_windows(make_noon_impressions(spark, kept=0, replaced=1), str(tmp_path))
    result_df = backfill_windows(
        make_noon_impressions(spark, corrected=1), str(tmp_path)
    )
    assert collect_sorted_rows(result_df.groupBy("ad_id").count()) == [
        ("corrected", 12),
        ("kept", 12),
    ]
    partitions = sorted(path.name for path in tmp_path.glob("window_date=*"))
    assert partitions == ["window_date=2025-03-03", "window_date=2025-03-04"]


@pytest.mark.parametrize("by_parameter", [False, True])
def test_single_day_backfill_preserves_windows_spanning_midnight(
    spark, tmp_path, by_parameter
):
    timestamps = [
        START + day * DAY + second * SECOND
        for day in range(3)
        for second in (10, 86_390)
    ]
    events = [("u", "A", "impression", ts) for ts in timestamps]
    corrected_rows = traffic.history(
        events + [("u", "A", "click", ts) for ts in timestamps[2:4]]
    )
    output = str(tmp_path / "windows")
    history_df = traffic.create_dataframe(spark, "ad_events", corrected_rows)
    backfill_windows(history_df.filter("kind = 'impression'"), output)
    if by_parameter:
        result_df = backfill_windows(history_df, output, dates=[date(2025, 3, 4)])
    else:
        result_df = backfill_windows(history_df.filter("seq IN (2, 3, 6, 7)"), output)
    data_dir = traffic.write_tables(tmp_path / "data", ad_events=corrected_rows)
    assert_same_rows(
        result_df, expected_result(data_dir, "maintenance/windowed_ctr_backfill")
    )
    with pytest.raises(ValueError, match="these windows"):
        backfill_windows(history_df, output, Windows(30, 10))


def test_late_viewers_are_merged_into_stored_reach(spark, tmp_path):
    def upsert_reach(users):
        rows = traffic.history([(user, "A", "impression", START) for user in users])
        events_df = filter_complete_events(
            traffic.create_dataframe(spark, "ad_events", rows)
        )
        return (
            reach_from_sketches(upsert_daily_sketches(events_df, str(tmp_path)))
            .head()
            .daily_reach
        )

    assert [upsert_reach("abc"), upsert_reach("cd"), upsert_reach("cd")] == [3, 4, 4]


def test_series_backfill_overwrites_table(spark, tmp_path):
    output = str(tmp_path / "series")
    backfill_series(make_noon_impressions(spark, old=0), output)
    result_df = backfill_series(make_noon_impressions(spark, new=1), output, alpha=0.5)
    assert collect_sorted_rows(result_df.select("ad_id", "impression_ma")) == [
        ("new", 0.5)
    ]


def test_merge_averages_is_idempotent(spark, awkward_dir, tmp_path):
    signals_df = load_signals(spark, awkward_dir)
    saved_df = SAVED_AVERAGES.load(spark, awkward_dir)
    first_df = merge_averages(signals_df, str(tmp_path), saved_df)
    second_df = merge_averages(signals_df, str(tmp_path), saved_df)
    assert collect_sorted_rows(
        second_df.select(saved_df.columns)
    ) == collect_sorted_rows(first_df.select(saved_df.columns))
    assert collect_sorted_rows(
        second_df.select("action", "new_signals").distinct()
    ) == [("unchanged", 0)]


def test_merge_users_is_idempotent(spark, awkward_dir, tmp_path):
    history_df = AD_EVENTS.load(spark, awkward_dir)
    known_users_df = KNOWN_USERS.load(spark, awkward_dir)
    first_df = merge_users(history_df, str(tmp_path), known_users_df)
    assert_same_rows(
        merge_users(history_df, str(tmp_path)).drop("status"), first_df.drop("status")
    )


def test_user_expires_just_after_thirty_days(spark, tmp_path):
    cutoff = START + 12 * HOUR - 30 * DAY
    known_users_df = traffic.create_dataframe(
        spark, "known_users", [("on the limit", cutoff), ("past it", cutoff - 1)]
    )
    merged_df = merge_users(
        make_noon_impressions(spark, A=0), str(tmp_path), known_users_df
    )
    assert collect_sorted_rows(merged_df.drop("last_seen")) == [
        ("on the limit", "idle"),
        ("u", "new"),
    ]


@pytest.mark.parametrize(
    "job, name",
    [
        (compact_events, "compact_event_history"),
        (restate_hours, "hourly_ctr_restatement"),
    ],
)
def test_daily_loads_resume_and_apply_exactly_once(
    spark, awkward_dir, tmp_path, job, name
):
    history_df = AD_EVENTS.load(spark, awkward_dir)
    arrived_at = F.col("arrived_at")
    # The first run loads only part of the second day.
    job(
        history_df.filter(arrived_at < timestamp_literal(START + DAY + HOUR)),
        str(tmp_path),
    )
    result_df = job(
        history_df.filter(arrived_at >= timestamp_literal(START + DAY)), str(tmp_path)
    )
    assert_same_rows(result_df, expected_result(awkward_dir, f"maintenance/{name}"))

    with pytest.raises(ValueError, match="later"):
        job(make_noon_impressions(spark, A=-5), str(tmp_path))
    if job is compact_events:
        quarantined_count = spark.read.parquet(str(tmp_path / "quarantine")).count()
        assert (
            result_df.agg(F.sum("copies")).first()[0] + quarantined_count
            == history_df.count()
        )


def test_interrupted_retention_load_resumes_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    history_df = AD_EVENTS.load(spark, awkward_dir)
    retained = RetainedHistory(spark, str(tmp_path))
    original_write = VersionedTable.write

    def fail_on_summary_write(table, version, rows):
        if table.path.endswith("summaries") and version >= START + 3 * DAY:
            raise InterruptedError
        return original_write(table, version, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", fail_on_summary_write)
        retained.load(history_df)
    altered_df = history_df.filter("seq % 2 = 0")
    with pytest.raises(ValueError, match="same rows"):
        retained.load(
            altered_df.filter(F.col("arrived_at") >= timestamp_literal(START + 3 * DAY))
        )
    with pytest.raises(ValueError, match="unknown rows"):
        retained.load(altered_df)
    retained.load(history_df)
    retained.load(history_df)

    rates_df = retained.daily_rates()
    assert_same_rows(
        rates_df, expected_result(awkward_dir, "maintenance/event_history_retention")
    )
    stored_count = spark.read.parquet(str(tmp_path / "events")).count()
    assert (
        stored_count == rates_df.agg(F.sum("raw_rows")).first()[0]
        and not retained.expired_folders()
    )
    assert "user_id" not in spark.read.parquet(str(tmp_path / "summaries")).columns


def test_rolled_up_rows_from_earlier_run_are_listed_as_expired_and_counted_once(
    spark, tmp_path
):
    RetainedHistory(spark, str(tmp_path)).load(make_noon_impressions(spark, A=0))
    retained = RetainedHistory(spark, str(tmp_path))
    retained.load(make_noon_impressions(spark, B=3))
    counts_df = retained.daily_rates().select("ad_id", "impressions", "raw_rows")
    assert (
        collect_sorted_rows(counts_df) == [("A", 1, 0), ("B", 1, 1)]
        and len(retained.expired_folders()) == 1
    )


def test_removed_clicks_are_written_with_reason(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "removed")
    report_df = filter_clicks(load_events(spark, awkward_dir), output)
    burst_clicks, double_clicks = report_df.agg(
        F.sum("burst_clicks"), F.sum("double_clicks")
    ).first()
    reasons_df = spark.read.parquet(output).groupBy("reason").count()
    assert collect_sorted_rows(reasons_df) == [
        ("burst", burst_clicks),
        ("double", double_clicks),
    ]
