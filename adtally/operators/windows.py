"""Counts and rates over sliding time windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import (
    format_interval,
    to_micros,
    period_number,
    period_start,
)
from adtally.functions.rates import count_ctr, event_count_aggs, sum_aggs

WINDOWED_CTR_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, ad_id STRING, "
    "impressions BIGINT, clicks BIGINT, ctr DOUBLE"
)


@dataclass(frozen=True)
class Windows:
    """Windows ``[start, start + length)`` that start every ``slide`` seconds from the epoch."""

    length: int = 60
    slide: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane(self) -> int:
        """The pane size in seconds: the longest tumbling interval no window boundary splits."""
        return gcd(self.length, self.slide)

    def first_number(self, ts: Column | str) -> Column:
        """Return the index (``start / slide``) of the first window containing ``ts``."""
        return F.floor((F.unix_seconds(ts) - self.length) / self.slide) + 1

    def last_number(self, ts: Column | str) -> Column:
        """Return the index of the last window containing ``ts``."""
        return period_number(ts, self.slide)

    def last_closed(self, epoch_micros: int) -> int:
        """Return the index of the last window that ends at or before ``epoch_micros``."""
        return (epoch_micros - to_micros(self.length)) // to_micros(self.slide)

    def last_end(self, epoch_micros: int) -> int:
        """Return the end of the last closed window, in microseconds since the epoch."""
        return to_micros(self.last_closed(epoch_micros) * self.slide + self.length)


def explode_windows(
    rows: DataFrame, windows: Windows, first_index: Column, last_index: Column
) -> DataFrame:
    """Emit each row once per window in ``[first_index, last_index]`` that contains its ``ts``."""
    low = F.greatest(windows.first_number("ts"), first_index)
    high = F.least(windows.last_number("ts"), last_index)
    start = F.col("number") * windows.slide
    return (
        rows.withColumn("number", F.explode(F.when(low <= high, F.sequence(low, high))))
        .withColumn("window_start", F.timestamp_seconds(start))
        .withColumn("window_end", F.timestamp_seconds(start + windows.length))
        .drop("number")
    )


def aggregate_panes(
    events: DataFrame, windows: Windows, aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate events by ad and pane, with the pane start in ``ts``."""
    return events.groupBy("ad_id", period_start("ts", windows.pane).alias("ts")).agg(
        *aggs
    )


def compute_ctr(counts: DataFrame) -> DataFrame:
    """Drop rows with no impressions and add the ``ctr`` column."""
    return counts.filter("impressions > 0").select("*", count_ctr())


def sliding_aggregate(
    rows: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    pane_aggs: Sequence[Column],
    window_aggs: Sequence[Column],
) -> DataFrame:
    """Pre-aggregate rows into panes by ``ts``, then aggregate the panes into sliding windows.

    Spark replicates each input row once per overlapping window. With pre-aggregation it replicates
    a few pane totals instead of every event.
    """
    panes = rows.groupBy(
        F.window("ts", format_interval(windows.pane)).alias("pane"), *keys
    ).agg(*pane_aggs)
    window = F.window(
        "pane", format_interval(windows.length), format_interval(windows.slide)
    )
    return (
        panes.select("*", window)
        .groupBy("window", *keys)
        .agg(*window_aggs)
        .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
        .drop("window")
    )


def windowed_counts(
    events: DataFrame, keys: Sequence[str] = ("ad_id",), windows: Windows = Windows()
) -> DataFrame:
    """Count events per window and key as ``records``, omitting empty windows."""
    pane_aggs = [F.count("*").alias("records")]
    return sliding_aggregate(events, windows, keys, pane_aggs, sum_aggs("records"))


def ctr_from_counts(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute windowed CTR by joining separate impression and click ``windowed_counts``.

    Ads without clicks get a CTR of 0, and ads without impressions are dropped.
    """
    return (
        impressions.withColumnRenamed("records", "impressions")
        .join(clicks, ["window_start", "window_end", "ad_id"], "left")
        .withColumn("clicks", F.zeroifnull("records"))
        .select(
            "window_start", "window_end", "ad_id", "impressions", "clicks", count_ctr()
        )
    )


def windowed_ctr(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Compute CTR for each window and ad with at least one impression.

    Events are not matched by user: a click counts in its own windows regardless of when its
    impression occurred, so CTR can exceed 1. Counting both kinds in one aggregation avoids a join.
    """
    counts = sliding_aggregate(
        events,
        windows,
        ["ad_id"],
        event_count_aggs(),
        sum_aggs("impressions", "clicks"),
    )
    return compute_ctr(counts)


def count_by_period(events: DataFrame, period: int, column: str) -> DataFrame:
    """Count impressions and clicks per ad and UTC period, with the period start in ``column``."""
    return events.groupBy("ad_id", period_start("ts", period).alias(column)).agg(
        *event_count_aggs()
    )
