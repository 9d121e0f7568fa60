"""Streaming CTR jobs that handle duplicate records and late-arriving events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import (
    MINUTE,
    timestamp_literal,
    to_micros,
    micros_between,
    period_start,
    add_seconds,
)
from adtally.functions.rates import count_ctr, event_count_aggs, sum_aggs
from adtally.inputs import get_time_range
from adtally.operators.events import countable_rows, kind_name
from adtally.operators.windows import (
    WINDOWED_CTR_SCHEMA,
    Windows,
    compute_ctr,
    explode_windows,
)
from adtally.sources.scratch import cached, scratch_path
from adtally.sources.tables import AD_EVENTS
from adtally.sources.versioned import VersionedTable
from adtally.streaming.holdback import (
    START_OF_TIME_MICROS,
    WatermarkStep,
    run_with_watermark,
)
from adtally.streaming.replay import Replay, replay_logs
from adtally.streaming.runner import DEFAULT_LATENESS, Run, run_batches, state_table

RESEND_SECONDS = 10
# How long a window keeps accepting rows after it ends.
GRACE_SECONDS = 20
# Each ad's windows are summed in chunks of this many window lengths to spread hot ads across tasks.
STRETCH_LENGTHS = 5

_MINUTES_SCHEMA = (
    "ad_id STRING, minute_start TIMESTAMP, impressions BIGINT, clicks BIGINT, "
    "resends BIGINT, ctr DOUBLE"
)


def run_deduplicated_ctr(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    resend_seconds: int = RESEND_SECONDS,
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append deduplicated counts and CTR per ad and minute to ``output/minutes``.

    A record is a duplicate (a resend) if the previous record with the same kind, user and ad is at
    most ``resend_seconds`` older, even if that record is itself a duplicate.
    """
    if resend_seconds < 1 or MINUTE % resend_seconds:
        raise ValueError("resend_seconds must divide a minute")
    table = VersionedTable(records.sparkSession, f"{output}/minutes", _MINUTES_SCHEMA)
    keys = ["is_click", "user_id", "ad_id"]

    # Within a period of ``resend_seconds``, every record after a key's first is a duplicate.
    def pre_aggregate(events: DataFrame) -> DataFrame:
        periods = events.groupBy(
            *keys, period_start("ts", resend_seconds).alias("period")
        )
        time_bounds = (F.min("ts").alias("ts"), F.max("ts").alias("last"))
        return periods.agg(F.count("*").alias("records"), *time_bounds)

    def write_minute_counts(step: WatermarkStep) -> None:
        previous_ts = F.lag("last").over(Window.partitionBy(*keys).orderBy("period"))
        is_duplicate = micros_between(previous_ts, "ts") <= to_micros(resend_seconds)
        minute_counts = (
            step.held.groupBy(*keys, "period")
            .agg(
                *sum_aggs("records"),
                F.min("ts").alias("ts"),
                F.max("last").alias("last"),
            )
            .withColumn("has_original", ~is_duplicate.eqNullSafe(True))
            .filter(step.covers("ts"))
            .groupBy("ad_id", period_start("ts", MINUTE).alias("minute_start"))
            .agg(
                F.expr("count_if(has_original AND NOT is_click) AS impressions"),
                F.expr("count_if(has_original AND is_click) AS clicks"),
                F.expr("sum(records - int(has_original)) AS resends"),
            )
        )
        table.write(step.batch_id, minute_counts.select("*", count_ctr()))

    run_with_watermark(
        records,
        output,
        run,
        lateness,
        steps=Windows(MINUTE, MINUTE),
        memory=resend_seconds,
        condense=pre_aggregate,
        settle=write_minute_counts,
    )
    return table.read_all()


def stream_dedup_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the per-minute CTR after deduplication."""
    replay = replay_logs(spark, data_dir, end=True)
    return run_deduplicated_ctr(
        replay.stream(), scratch_path(spark, "dedup-ctr"), replay.run
    )


def _window_spans(panes: DataFrame, windows: Windows) -> DataFrame:
    """Return window counts per ad, with one row per span of consecutive windows with the same panes.

    Each pane or span covers the windows from ``first_open`` to the last one containing its ``ts``.
    A pane emits a positive delta at the start of that range and a negative one after it, so a
    running sum gives the totals from two rows per pane and chunk, however many windows overlap.
    """
    counts = ("impressions", "clicks")
    keys = ("ad_id", "stretch")
    first = F.col("first_open")
    last = windows.last_number("ts")
    windows_per_chunk = STRETCH_LENGTHS * windows.length // windows.slide
    chunk_ids = F.sequence(
        F.floor(first / windows_per_chunk), F.floor(last / windows_per_chunk)
    )
    chunk_start = F.col("stretch") * windows_per_chunk
    deltas = (
        panes.filter(first <= last)
        .withColumn("stretch", F.explode(chunk_ids))
        .withColumn("enters", F.greatest(first, chunk_start))
        .withColumn("leaves", F.least(last + 1, chunk_start + windows_per_chunk))
        .selectExpr(
            *keys, *counts, "stack(2, enters, 1, leaves, -1) AS (first_open, sign)"
        )
        .select(
            *keys,
            "first_open",
            *(F.expr(f"sign * {name} AS {name}") for name in counts),
        )
        # One shuffle serves both the aggregation and the running sum.
        .repartition(*keys)
        .groupBy(*keys, "first_open")
        .agg(*sum_aggs(*counts))
    )
    window_spec = Window.partitionBy(*keys).orderBy("first_open")
    last_start = F.timestamp_seconds(
        (F.lead("first_open").over(window_spec) - 1) * windows.slide
    )
    totals = (F.sum(name).over(window_spec).alias(name) for name in counts)
    spans = deltas.select("ad_id", "first_open", last_start.alias("ts"), *totals)
    return spans.filter("impressions + clicks > 0")


def run_event_time_ctr(
    events: DataFrame,
    output: str,
    run: Run = Run(),
    windows: Windows = Windows(),
    grace: int = GRACE_SECONDS,
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append windowed CTR by event (device) time to ``output/windows``, once per window.

    A window closes ``grace`` seconds after it ends, measured in ingestion time (``arrived_at``).
    With a watermark on ``ts``, one device with a fast clock would make all others late. Rows that
    missed any of their windows are also written to ``output/late``. ``lateness`` bounds how far the
    stream itself may deviate from arrival order. Open windows are stored in ``output/open``.
    """
    spark = events.sparkSession
    table = VersionedTable(spark, f"{output}/windows", WINDOWED_CTR_SCHEMA)
    open_table = state_table(spark, f"{output}/open", WINDOWED_CTR_SCHEMA)
    late_table = VersionedTable(spark, f"{output}/late", AD_EVENTS.schema)

    def explode_spans(spans: DataFrame) -> DataFrame:
        return explode_windows(
            spans, windows, F.col("first_open"), windows.last_number("ts")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        since = (open_table.latest_note(batch_id) or {}).get(
            "closed_until", START_OF_TIME_MICROS
        )
        until = max(
            since, get_time_range(batch, "arrived_at")[1] - to_micros(grace + lateness)
        )
        first_on_time = windows.first_number(add_seconds("arrived_at", -grace))
        first_unpublished = F.lit(windows.last_closed(since) + 1)
        first_open = F.greatest(
            windows.first_number("ts"), first_on_time, first_unpublished
        )
        rows = countable_rows(batch).withColumn("first_open", first_open)
        pane_start = period_start("ts", windows.pane).alias("ts")
        panes = rows.groupBy("ad_id", "first_open", pane_start).agg(*event_count_aggs())
        # Merge each open window back in as a pane that contributes only to that window.
        pending = open_table.read_latest(batch_id).withColumnRenamed(
            "window_start", "ts"
        )
        pending = pending.withColumn("first_open", windows.last_number("ts"))
        all_panes = panes.unionByName(pending.select(*panes.columns))

        is_closed = F.col("window_end") <= timestamp_literal(until)
        has_open_window = windows.last_number("ts") > windows.last_closed(until)
        with cached(_window_spans(all_panes, windows)) as spans:
            table.write(batch_id, compute_ctr(explode_spans(spans).filter(is_closed)))
            open_windows = explode_spans(spans.filter(has_open_window)).filter(
                ~is_closed
            )
            open_table.write(batch_id, open_windows.select("*", count_ctr()))
        open_table.write_note(batch_id, {"closed_until": until})
        late_rows = rows.filter(F.col("first_open") > windows.first_number("ts"))
        late_table.write(batch_id, late_rows.select("*", kind_name()))

    run_batches(events, process_batch, output, run)
    return table.read_all()


def stream_event_time_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history in arrival order and return the windowed CTR by event time."""
    replay = Replay(spark, AD_EVENTS, ["arrived_at", "seq"])
    replay.publish(AD_EVENTS.load(spark, data_dir), end=True)
    return run_event_time_ctr(
        replay.stream(), scratch_path(spark, "event-time-ctr"), replay.run
    )
