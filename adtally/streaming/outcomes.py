"""Streaming click attribution that emits each impression once, with its attributed clicks.

A stream-stream join would emit one row per pair, which is quadratic in the traffic of a hot
(user, ad) key. Instead, recent events are buffered in a state table and counted per micro-batch.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, timestamp_literal, to_micros
from adtally.operators.attribution import count_nearby_clicks
from adtally.sources.scratch import scratch_path
from adtally.sources.versioned import VersionedTable
from adtally.streaming.holdback import Clock, Intake, write_late_events
from adtally.streaming.replay import parse_events_and_markers, replay_logs
from adtally.streaming.runner import DEFAULT_LATENESS, Run, run_batches, state_table

ATTRIBUTION_WINDOW = MINUTE

_PENDING_SCHEMA = (
    "seq BIGINT, user_id STRING, ad_id STRING, is_click BOOLEAN, ts TIMESTAMP"
)
_OUTCOMES_SCHEMA = "seq BIGINT, user_id STRING, ad_id STRING, ts TIMESTAMP, clicks BIGINT, first_click_seq BIGINT"


class OutcomeTracker:
    """Buffers each impression until the watermark passes the end of its attribution window.

    The window runs from ``before`` seconds before the impression to ``after`` seconds after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        run: Run,
        before: int,
        after: int,
        lateness: float,
    ):
        self._before = before
        self._after = after
        self._lateness = lateness
        self._output = output
        self._patience = run.topic_patience
        self._waiting = state_table(spark, f"{output}/waiting", _PENDING_SCHEMA)
        self.outcomes = VersionedTable(spark, f"{output}/outcomes", _OUTCOMES_SCHEMA)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Process a batch of events, then write and return the newly finalized outcomes."""
        stats = Intake.of(batch)
        previous_clock = Clock(**self._waiting.latest_note(batch_id) or {})
        clock = previous_clock.advanced(stats, self._lateness, self._patience)
        new_events = batch.filter("ad_id IS NOT NULL")
        write_late_events(
            new_events, stats, previous_clock.complete, self._output, batch_id
        )
        events = new_events.unionByName(self._waiting.read_latest(before=batch_id))
        cutoff = clock.complete - to_micros(self._after)
        ts, is_click = F.col("ts"), F.col("is_click")
        is_final = ~is_click & (ts < timestamp_literal(cutoff))
        is_expired = is_click & (
            ts < timestamp_literal(cutoff - to_micros(self._before))
        )

        self._waiting.write(batch_id, events.filter(~is_final & ~is_expired))
        self._waiting.write_note(batch_id, asdict(clock))
        outcomes = count_nearby_clicks(
            events.filter(is_final | is_click), self._before, self._after
        )
        return self.outcomes.write(batch_id, outcomes)


def run_impression_outcomes(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    reach: int = ATTRIBUTION_WINDOW,
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append each impression, with its user's clicks on the ad within ``reach`` seconds of it."""
    tracker = OutcomeTracker(records.sparkSession, output, run, reach, reach, lateness)
    run_batches(parse_events_and_markers(records), tracker.add, output, run)
    return tracker.outcomes.read_all()


def stream_impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and count the clicks up to a minute before or after each impression."""
    replay = replay_logs(spark, data_dir, end=True)
    return run_impression_outcomes(
        replay.stream(), scratch_path(spark, "outcomes"), replay.run
    )
