"""Tests for event-time CTR: correctness against a reference implementation, and shuffle volume."""

import random
from collections import Counter

import pytest

from adtally.operators.windows import Windows
from adtally.sources.tables import AD_EVENTS
from adtally.streaming.cleaning import GRACE_SECONDS, run_event_time_ctr
from adtally.streaming.replay import Replay
from tests import traffic
from tests.results import assert_same_rows
from tests.traffic import DAY, HOUR, MINUTE, SECOND, START
from tests.work import collect_stage_metrics


def make_replay(spark, rows, batches):
    replay = Replay(spark, AD_EVENTS, ["arrived_at", "seq"])
    return replay.publish(
        traffic.create_dataframe(spark, "ad_events", rows), batches, end=True
    )


def reference_windowed_ctr(rows, windows):
    length = windows.length * SECOND
    slide = windows.slide * SECOND
    counts = Counter(
        (start, ad, kind)
        for _, _, ad, kind, ts, arrived_at in rows
        if ad is not None and ts is not None
        for start in range(ts // slide * slide, ts - length, -slide)
        if arrived_at < start + length + GRACE_SECONDS * SECOND
    )
    return sorted(
        (
            start,
            start + length,
            ad,
            impressions,
            clicks := counts[start, ad, "click"],
            clicks / impressions,
        )
        for (start, ad, kind), impressions in counts.items()
        if kind == "impression"
    )


@pytest.mark.parametrize("windows", [Windows(), Windows(25, 10), Windows(5, 5)])
def test_dirty_events_count_in_windows_still_open_on_arrival(spark, tmp_path, windows):
    # Synthetic events with nulls, duplicates and clock skew. A block of windows ends at the epoch.
    choice, rows = random.Random(1).choice, []
    for seq in range(400):
        arrived_at = choice(range(-200 * SECOND, 200 * SECOND, SECOND // 2))
        delay = choice(
            [0, 0, 1, 20 * SECOND, 45 * SECOND, 79 * SECOND, HOUR, -DAY, None]
        )
        ad = choice(["A"] * 20 + ["B", "B", "", None])
        kind = choice(["impression"] * 3 + ["click", "click", "Click", None])
        ts = None if delay is None else arrived_at - delay
        rows += [(seq, choice(["u", None]), ad, kind, ts, arrived_at)] * choice(
            [1, 1, 2]
        )
    replay = make_replay(spark, rows, batches=3)
    result_df = run_event_time_ctr(replay.stream(), str(tmp_path), replay.run, windows)
    assert_same_rows(result_df, reference_windowed_ctr(rows, windows))


# Each pane shuffles one row, plus two per block of windows it overlaps. A block begins at START.
@pytest.mark.parametrize("ts, per_pane", [(START + MINUTE, 3), (START, 5)])
def test_pane_is_not_shuffled_once_per_window(spark, tmp_path, ts, per_pane):
    rows = [(seq, "u", f"ad{seq}", "impression", ts, ts) for seq in range(500)]
    replay = make_replay(spark, rows, batches=1)
    metrics = collect_stage_metrics(
        spark, lambda: run_event_time_ctr(replay.stream(), str(tmp_path), replay.run)
    )
    assert spark.read.parquet(str(tmp_path / "windows")).count() == 12 * len(rows)
    assert metrics.rows_shuffled // len(rows) == per_pane
