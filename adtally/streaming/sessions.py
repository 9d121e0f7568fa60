"""Sessionize streaming events by user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import DAY, MINUTE, format_interval, add_seconds
from adtally.functions.rates import event_count_aggs
from adtally.operators.events import CLICK, HISTORY_ORDER, is_complete_event
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import AD_EVENTS
from adtally.streaming.replay import Replay, is_time_marker
from adtally.streaming.runner import DEFAULT_LATENESS, Run, run_to_table

SESSION_GAP = 30 * MINUTE

# The watermark starts at the epoch and drops events at or before it, which includes those from
# devices with reset clocks. To keep them, shift event time forward 2,000 years while sessionizing.
_CLOCK_OFFSET = 2_000 * 365 * DAY


def run_sessions(
    history: DataFrame,
    output: str,
    run: Run = Run(),
    gap_seconds: int = SESSION_GAP,
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append each session to ``output/sessions`` after more than ``gap_seconds`` of inactivity.

    ``history`` is a stream ordered by ``ts`` to within ``lateness``, which must be positive.
    """
    sessions = (
        history.filter(is_complete_event() | is_time_marker())
        .withColumns(
            {
                "is_click": F.col("kind") == CLICK,
                "clock": add_seconds("ts", _CLOCK_OFFSET),
            }
        )
        .withWatermark("clock", format_interval(lateness))
        # Unlike dropDuplicates, an aggregation deduplicates before the shuffle.
        .groupBy("seq", "user_id", "ad_id", "is_click", "clock")
        .count()
        .groupBy("user_id", F.session_window("clock", format_interval(gap_seconds)))
        .agg(
            add_seconds(F.min("clock"), -_CLOCK_OFFSET).alias("session_start"),
            add_seconds(F.max("clock"), -_CLOCK_OFFSET).alias("session_end"),
            *event_count_aggs(),
            F.size(F.collect_set("ad_id")).cast("long").alias("ads"),
        )
        .drop("session_window")
    )
    return run_to_table(sessions, output, "sessions", run)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history and return user sessions, using a 30-minute inactivity gap."""
    replay = Replay(spark, AD_EVENTS, HISTORY_ORDER)
    replay.publish(AD_EVENTS.load(spark, data_dir), end=True)
    return run_sessions(replay.stream(), scratch_path(spark, "sessions"), replay.run)
