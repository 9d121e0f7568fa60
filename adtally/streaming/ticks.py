"""Fixed-interval traffic report that surfaces outages as idle ticks and stale ads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal, period_start, add_seconds
from adtally.functions.rates import count_ctr, event_count_aggs, sum_aggs
from adtally.operators.windows import Windows, aggregate_panes, explode_windows
from adtally.sources.scratch import scratch_path
from adtally.sources.versioned import VersionedTable
from adtally.streaming.holdback import WatermarkStep, run_with_watermark
from adtally.streaming.replay import replay_logs
from adtally.streaming.runner import DEFAULT_LATENESS, Run, state_table

_TICKS_SCHEMA = (
    "tick TIMESTAMP, impressions BIGINT, clicks BIGINT, ctr DOUBLE, idle BOOLEAN, "
    "live_ads BIGINT, stale_ads BIGINT"
)


def _aggregate_by_tick(step: WatermarkStep, windows: Windows) -> DataFrame:
    """Aggregate a watermark step by tick. One extra slide of lookback finds the first empty tick."""
    extended_windows = Windows(windows.length + windows.slide, windows.slide)
    first, last = (
        extended_windows.last_closed(time) for time in (step.since, step.until)
    )
    in_window = F.col("ts") >= add_seconds("window_start", windows.slide)
    count_aggs = (
        F.sum(in_window.cast("int") * F.col(name)) for name in ("impressions", "clicks")
    )
    return (
        explode_windows(step.held, extended_windows, F.lit(first + 1), F.lit(last))
        .groupBy("window_end", "ad_id")
        .agg(*count_aggs, F.max("ts"))
        .toDF("tick", "ad_id", "impressions", "clicks", "last_pane")
        .groupBy("tick")
        .agg(
            *sum_aggs("impressions", "clicks"),
            (F.max("last_pane") < add_seconds("tick", -windows.slide)).alias("idle"),
            F.expr("count_if(impressions > 0) AS live_ads"),
        )
    )


def run_clock_report(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    windows: Windows = Windows(),
    lateness: float = DEFAULT_LATENESS,
) -> DataFrame:
    """Append totals across all ads for the window ending at each tick to ``output/ticks``.

    A tick is ``idle`` if there were no events since the previous tick. An ad is live if it has an
    impression in the window, and stale if it only has earlier ones. Rows are emitted until the
    window is empty and resume when traffic does. Add a heartbeat to emit them during an outage.
    """
    if windows.length % windows.slide:
        raise ValueError("the window must be a whole number of ticks long")
    spark = records.sparkSession
    ticks_table = VersionedTable(spark, f"{output}/ticks", _TICKS_SCHEMA)
    first_seen_table = state_table(
        spark, f"{output}/debuts", "ad_id STRING, tick TIMESTAMP"
    )

    def write_ticks(step: WatermarkStep) -> None:
        next_tick = add_seconds(
            period_start("due", windows.slide), windows.slide
        ).alias("tick")
        impressions = step.held.filter(
            F.expr("impressions > 0") & (F.col("due") < timestamp_literal(step.until))
        )
        ad_ticks = impressions.select("ad_id", next_tick).union(
            first_seen_table.read_latest(before=step.batch_id)
        )
        earliest_ticks = ad_ticks.groupBy("ad_id").agg(F.min("tick").alias("tick"))
        first_seen = first_seen_table.write(step.batch_id, earliest_ticks)
        # The unpartitioned running sum scales with the number of ticks, not the number of ads.
        ticks = (
            _aggregate_by_tick(step, windows)
            .unionByName(first_seen.groupBy("tick").count(), allowMissingColumns=True)
            .withColumn(
                "known_ads", F.zeroifnull(F.sum("count").over(Window.orderBy("tick")))
            )
            .filter("count IS NULL")
            .select("*", count_ctr(), F.expr("known_ads - live_ads AS stale_ads"))
        )
        ticks_table.write(step.batch_id, ticks)

    run_with_watermark(
        records,
        output,
        run,
        lateness,
        steps=windows,
        memory=windows.length,
        condense=lambda events: aggregate_panes(events, windows, event_count_aggs()),
        settle=write_ticks,
    )
    return ticks_table.read_all()


def stream_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs, reporting the last minute's traffic and live/stale ads every 5 seconds."""
    replay = replay_logs(spark, data_dir, end=True)
    return run_clock_report(
        replay.stream(), scratch_path(spark, "clock-report"), replay.run
    )
