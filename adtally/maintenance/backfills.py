"""Backfills of windowed and smoothed CTR from the stored event history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import (
    DAY,
    timestamp_literal,
    to_micros,
    period_number,
    utc_date,
)
from adtally.functions.rates import event_count_aggs, smoothed_ctr, sum_aggs
from adtally.operators.events import filter_complete_events, countable_rows
from adtally.operators.matching import match_seen_users, to_signals
from adtally.operators.smoothing import (
    AVERAGES,
    DEFAULT_ALPHA,
    validate_alpha,
    running_averages,
)
from adtally.operators.windows import (
    Windows,
    aggregate_panes,
    compute_ctr,
    explode_windows,
)
from adtally.session import get_shuffle_partitions
from adtally.sources.files import Storage
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import AD_EVENTS, replace_partitions, replace_table

# Number of consecutive windows computed in one task. Limits the number of files per date.
WINDOWS_PER_BUCKET = 120


def _date_filter(dates: Collection[date]) -> Column:
    epoch_days = [(day - date(1970, 1, 1)).days for day in dates]
    start, end = (
        timestamp_literal(to_micros(day * DAY))
        for day in (min(epoch_days), max(epoch_days) + 1)
    )
    # The range predicate can be pushed down to the scan to skip row groups.
    return F.col("ts").between(start, end) & period_number("ts", DAY).isin(epoch_days)


def _rates_from_panes(panes: DataFrame, windows: Windows) -> DataFrame:
    """Compute windowed CTR, repartitioning panes by bucket before exploding them into windows."""
    bucket_size = WINDOWS_PER_BUCKET
    window_bounds = (windows.first_number("ts"), windows.last_number("ts"))
    buckets = F.sequence(*(F.floor(bound / bucket_size) for bound in window_bounds))
    bucketed = panes.withColumn("stretch", F.explode(buckets))
    bucketed = bucketed.repartition(
        get_shuffle_partitions(panes.sparkSession), "stretch"
    )
    first_window = F.col("stretch") * bucket_size
    counts = (
        explode_windows(bucketed, windows, first_window, first_window + bucket_size - 1)
        .groupBy("stretch", "window_start", "window_end", "ad_id")
        .agg(*sum_aggs("impressions", "clicks"))
    )
    return compute_ctr(counts.drop("stretch"))


def backfill_windows(
    history: DataFrame,
    output_path: str,
    windows: Windows = Windows(),
    dates: Collection[date] = (),
) -> DataFrame:
    """Write windowed CTR partitioned by ``window_date``, and return the table.

    Overwrites the event counts for each UTC date of ``ts`` in ``history``, restricted to ``dates``
    if given. Events from other dates are still counted, including in windows that span midnight,
    because their pane totals are persisted in ``_panes``.
    """
    storage = Storage(history.sparkSession, output_path)
    panes_path = f"{output_path}/_panes/{windows.length}-{windows.slide}"
    is_rerun = bool(storage.find(output_path, "window_date=*"))
    if is_rerun and not storage.exists(panes_path):
        raise ValueError(
            f"{output_path} holds a table that wasn't built with these windows"
        )

    events = countable_rows(history.filter(_date_filter(dates)) if dates else history)
    totals = aggregate_panes(events, windows, event_count_aggs()).withColumn(
        "day", period_number("ts", DAY)
    )
    panes = replace_partitions(totals.hint("rebalance", "day"), panes_path, "day")
    is_affected = F.lit(True)
    if is_rerun:
        day_offsets = range(-(-windows.length // DAY) + 1)
        input_days = events.select(period_number("ts", DAY)).distinct().collect()
        affected_days = {
            day - offset for (day,) in input_days for offset in day_offsets
        }
        panes = panes.filter(
            F.col("day").isin(
                {day + offset for day in affected_days for offset in day_offsets}
            )
        )
        is_affected = period_number("window_start", DAY).isin(affected_days)
    rates = _rates_from_panes(panes, windows).filter(is_affected)
    rates_with_date = rates.withColumn("window_date", utc_date("window_start"))
    return replace_partitions(rates_with_date, output_path, "window_date")


def windowed_ctr_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill CTR over the full history in 60-second windows sliding every 5 seconds."""
    return backfill_windows(
        AD_EVENTS.load(spark, data_dir), scratch_path(spark, "windowed-ctr")
    )


def backfill_series(
    history: DataFrame, output_path: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Match events by user, compute each ad's smoothed CTR series, and overwrite the table."""
    validate_alpha(alpha)
    matched = materialize(
        match_seen_users(filter_complete_events(history)), "matched-events"
    )
    averages = running_averages(to_signals(matched), alpha)
    series = averages.select("seq", "clicked", "ad_id", "ts", *AVERAGES, smoothed_ctr())
    return replace_table(series, output_path)


def smoothed_ctr_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the smoothed CTR after each signal in the full history."""
    return backfill_series(
        AD_EVENTS.load(spark, data_dir), scratch_path(spark, "smoothed-ctr")
    )
