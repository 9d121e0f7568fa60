"""Custom watermarking that buffers topic records until all earlier records have arrived.

Spark's watermark doesn't suit the two topics. It follows the faster one, silently drops late data,
starts at the epoch, and stalls during an outage. Here a ``Clock`` tracks the slower topic, and
pending rows are buffered in a table, usually pre-aggregated to one row per ad and pane.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal, to_micros
from adtally.functions.rates import event_count_aggs, sum_aggs
from adtally.operators.events import kind_name
from adtally.operators.windows import Windows, aggregate_panes, explode_windows
from adtally.sources.scratch import cached
from adtally.sources.versioned import VersionedTable
from adtally.streaming.replay import END_OF_TIME_MICROS, parse_events_and_markers
from adtally.streaming.runner import Run, run_queries

START_OF_TIME_MICROS = -END_OF_TIME_MICROS
LATE_SCHEMA = "kind STRING, seq BIGINT, user_id STRING, ad_id STRING, ts TIMESTAMP"

_log = logging.getLogger(__name__)


class Intake(NamedTuple):
    """Timestamp bounds of a micro-batch in epoch microseconds; None where no rows apply."""

    oldest: int | None
    newest_impression: int | None
    newest_click: int | None
    marker: int | None

    @classmethod
    def of(cls, batch: DataFrame) -> "Intake":
        """Summarize a ``parse_events_and_markers`` batch, where only markers lack an ``ad_id``."""
        ts = F.unix_micros("ts")
        is_click = F.col("is_click")
        is_marker = F.isnull("ad_id")
        max_aggs = (
            F.max(F.when(condition, ts))
            for condition in (~is_click, is_click, is_marker)
        )
        return cls(*batch.agg(F.min(F.when(~is_marker, ts)), *max_aggs).collect()[0])


@dataclass(frozen=True)
class Clock:
    """Each topic's event-time progress and their combined watermark, ``complete``."""

    impressions: int = START_OF_TIME_MICROS
    clicks: int = START_OF_TIME_MICROS
    complete: int = START_OF_TIME_MICROS

    def advanced(self, stats: Intake, lateness: float, patience: float) -> "Clock":
        """Return the clock after a batch. The watermark trails the slower topic by ``lateness``.

        The watermark never decreases. An active topic holds it back however far that topic lags;
        an idle one only until it is ``patience`` seconds behind. A lateness of 0 assumes a single
        ordered stream, so there is no delay. Heartbeats apply only in batches without records,
        when there is no backlog.
        """
        if stats.marker == END_OF_TIME_MICROS:
            return Clock(self.impressions, self.clicks, END_OF_TIME_MICROS)
        updates = (stats.newest_impression, stats.newest_click)
        if stats.oldest is None:
            updates = (stats.marker, stats.marker)
        previous = (self.impressions, self.clicks)
        latest = [
            old if new is None else max(old, new) for old, new in zip(previous, updates)
        ]
        idle_floor = max(latest) - to_micros(patience)
        effective = [
            max(ts, idle_floor) if new is None else ts
            for ts, new in zip(latest, updates)
        ]
        watermark = min(effective) - to_micros(lateness) if lateness else max(latest)
        return Clock(*latest, max(watermark, self.complete))


class WatermarkStep(NamedTuple):
    """A watermark advance from ``since`` to ``until`` in batch ``batch_id``."""

    batch_id: int
    since: int
    until: int
    # All buffered rows. A row is ``due`` at its ``ts`` or, if it arrived late, in the next step.
    held: DataFrame

    def covers(self, ts_col: str) -> Column:
        return (F.col(ts_col) >= timestamp_literal(self.since)) & (
            F.col(ts_col) < timestamp_literal(self.until)
        )


def write_late_events(
    events: DataFrame, stats: Intake, watermark: int, output: str, batch_id: int
) -> None:
    """Write a batch's events that are older than ``watermark`` to ``output/late``."""
    if stats.oldest is not None and stats.oldest < watermark:
        late = events.filter(F.col("ts") < timestamp_literal(watermark)).select(
            "*", kind_name()
        )
        table = VersionedTable(events.sparkSession, f"{output}/late", LATE_SCHEMA)
        late_count = table.write(batch_id, late).count()
        _log.warning("%s: batch %d had %d late records", output, batch_id, late_count)


def run_with_watermark(
    records: DataFrame,
    output: str,
    run: Run,
    lateness: float,
    *,
    steps: Windows,
    memory: int,
    condense: Callable[[DataFrame], DataFrame],
    settle: Callable[[WatermarkStep], None],
) -> None:
    """Stream wire records, calling ``settle`` when the watermark passes window ends in ``steps``.

    ``condense`` maps a batch's events to the rows to buffer, which must have a ``ts`` column. They
    are retained in ``output/held`` until ``memory`` seconds after they are due. A batch only
    appends its own rows there, unless it triggers ``settle``. Late events are buffered as usual
    and also written to ``output/late``. Retrying a batch produces the same steps.
    """
    events = parse_events_and_markers(records)
    schema = condense(events).withColumn("due", F.col("ts")).schema.toNullable().toDDL()
    table = VersionedTable(records.sparkSession, f"{output}/held", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = table.latest_note(batch_id) or {"clock": {}, "versions": []}
        stats = Intake.of(batch)
        previous_clock = Clock(**previous_state["clock"])
        clock = previous_clock.advanced(stats, lateness, run.topic_patience)
        since, until = (steps.last_end(c.complete) for c in (previous_clock, clock))
        if stats.oldest is None and since == until:
            return

        new_events = batch.filter("ad_id IS NOT NULL")
        write_late_events(new_events, stats, since, output, batch_id)
        new_rows = condense(new_events).withColumn(
            "due", F.greatest("ts", timestamp_literal(since))
        )
        if since == until:
            table.write(batch_id, new_rows)
            versions = [*previous_state["versions"], batch_id]
        else:
            with cached(
                new_rows.unionByName(table.read(previous_state["versions"]))
            ) as buffered:
                settle(WatermarkStep(batch_id, since, until, buffered))
                table.write(
                    batch_id,
                    buffered.filter(
                        F.col("due") >= timestamp_literal(until - to_micros(memory))
                    ),
                )
            versions = [batch_id]
        table.write_note(batch_id, {"clock": asdict(clock), "versions": versions})
        table.release(keeping=[*previous_state["versions"], batch_id])

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            process_batch(batch, batch_id)

    writer = events.writeStream.foreachBatch(process_cached_batch)
    run_queries(records.sparkSession, output, run, main=writer)


def run_windowed_aggregation(
    records: DataFrame,
    output: str,
    run: Run,
    lateness: float,
    windows: Windows,
    publish: Callable[[DataFrame, WatermarkStep], None],
    pane_aggs: Sequence[Column] | None = None,
    window_aggs: Sequence[Column] | None = None,
) -> None:
    """Aggregate by ad and window, passing each closed window to ``publish`` once.

    Counts impressions and clicks by default. A late record contributes to all of its windows that
    are still open.
    """

    def close_windows(step: WatermarkStep) -> None:
        first, last = (windows.last_closed(ts) for ts in (step.since, step.until))
        exploded = explode_windows(step.held, windows, F.lit(first + 1), F.lit(last))
        grouped = exploded.groupBy("window_start", "window_end", "ad_id")
        publish(grouped.agg(*(window_aggs or sum_aggs("impressions", "clicks"))), step)

    run_with_watermark(
        records,
        output,
        run,
        lateness,
        steps=windows,
        memory=windows.length - windows.slide,
        condense=lambda events: aggregate_panes(
            events, windows, pane_aggs or event_count_aggs()
        ),
        settle=close_windows,
    )
