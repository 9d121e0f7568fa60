"""Smoothed CTR: running, latest, per-minute and time-decayed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR, MINUTE, period_start, seconds_between
from adtally.functions.rates import count_ctr, smoothed_ctr
from adtally.inputs import get_latest_arrival_time, load_signals, load_topic_events
from adtally.operators.events import TOPIC_ORDER, countable_rows
from adtally.operators.matching import match_seen_users, to_signals
from adtally.operators.smoothing import (
    AVERAGES,
    DEFAULT_ALPHA,
    final_averages,
    running_averages,
)
from adtally.operators.timeline import index_distinct_values
from adtally.operators.windows import count_by_period
from adtally.sources.report import write_report
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import AD_EVENTS

# Time-decayed weights below this threshold are treated as 0.
NEGLIGIBLE_WEIGHT = 1e-100


def running_smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both moving averages and the smoothed CTR after each stored signal."""
    averages = running_averages(load_signals(spark, data_dir))
    return averages.select(
        "seq", "clicked", "ad_id", "ts", "n", *AVERAGES, smoothed_ctr()
    )


def report_current_rates(
    signals: DataFrame, output_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return each ad's signal counts, final moving averages and smoothed CTR.

    Also writes the result to ``output_dir`` as a text report.
    """
    impressions = F.expr("n - matches AS impressions")
    rates = materialize(final_averages(signals, alpha), "final-averages").select(
        "ad_id", impressions, "matches", "last_ts", *AVERAGES, smoothed_ctr()
    )
    write_report(rates, output_dir)
    return rates


def latest_smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's smoothed CTR as of the last stored signal."""
    return report_current_rates(
        load_signals(spark, data_dir), scratch_path(spark, "report")
    )


def downsample_smoothed_ctr(
    signals: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Downsample smoothed CTR to its last, minimum and maximum value per ad and minute.

    The time grid contains every minute in which any ad had a signal. Each ad's CTR is
    forward-filled through its inactive minutes, so all series in a chart end at the same time.
    """
    active_minutes = materialize(
        running_averages(signals, alpha)
        .select("*", smoothed_ctr())
        .groupBy("ad_id", period_start("ts", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("signals"),
            F.max_by("ctr", "n").alias("ctr"),
            F.min("ctr").alias("low_ctr"),
            F.max("ctr").alias("high_ctr"),
        ),
        "busy-minutes",
    )
    time_grid = index_distinct_values(active_minutes, "minute_start")
    next_active_index = F.lead("place").over(
        Window.partitionBy("ad_id").orderBy("place")
    )
    return (
        active_minutes.join(time_grid, "minute_start")
        .withColumn(
            "covered", F.sequence("place", F.coalesce(next_active_index, "places") - 1)
        )
        .drop("minute_start", "place", "places")
        .select("*", F.posexplode("covered").alias("quiet_for", "place"))
        .join(time_grid, "place")
        .selectExpr(
            "ad_id",
            "minute_start",
            "IF(quiet_for = 0, signals, 0) AS signals",
            "ctr",
            "IF(quiet_for = 0, low_ctr, NULL) AS low_ctr",
            "IF(quiet_for = 0, high_ctr, NULL) AS high_ctr",
        )
    )


def smoothed_ctr_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the smoothed CTR of the stored signals for charting."""
    return downsample_smoothed_ctr(load_signals(spark, data_dir))


def compare_windowed_and_smoothed_ctr(
    topic_events: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return the windowed CTR and last smoothed CTR for each ad and minute with an impression.

    Windowed CTR reacts immediately but is noisy; smoothed CTR lags and counts returning users as
    clicks.
    """
    matched = materialize(match_seen_users(topic_events, TOPIC_ORDER), "matched-events")
    smoothed = (
        running_averages(to_signals(matched), alpha, TOPIC_ORDER)
        .groupBy("ad_id", period_start("ts", MINUTE).alias("minute_start"))
        .agg(F.max_by(smoothed_ctr(), "n").alias("smoothed_ctr"))
    )
    return (
        count_by_period(matched, MINUTE, "minute_start")
        .filter("impressions > 0")
        .join(smoothed, ["ad_id", "minute_start"])
        .select(
            "ad_id", "minute_start", count_ctr().alias("windowed_ctr"), "smoothed_ctr"
        )
    )


def windowed_vs_smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare windowed and smoothed CTR over the topic logs."""
    return compare_windowed_and_smoothed_ctr(load_topic_events(spark, data_dir))


def compute_time_decayed_ctr(
    history: DataFrame, half_life: float = 6 * HOUR
) -> DataFrame:
    """Compute each ad's CTR with rows exponentially weighted by age as of the latest arrival.

    Unlike the moving averages, which decay per signal, these weights decay at the same rate for
    high- and low-volume ads. Rows with future timestamps are treated as having age zero.
    """
    age = F.greatest(
        seconds_between("ts", get_latest_arrival_time(history)), F.lit(0.0)
    )
    return (
        countable_rows(history)
        .withColumn("weight", F.pow(0.5, age / half_life))
        .withColumn("weight", F.expr(f"IF(weight < {NEGLIGIBLE_WEIGHT}, 0, weight)"))
        .groupBy("ad_id")
        .agg(
            F.expr("sum(IF(is_click, 0, weight)) AS impression_weight"),
            F.expr("sum(IF(is_click, weight, 0)) AS click_weight"),
        )
        .withColumn("ctr", F.try_divide("click_weight", "impression_weight"))
    )


def time_decayed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's time-decayed CTR over the event history, with a six-hour half-life."""
    return compute_time_decayed_ctr(AD_EVENTS.load(spark, data_dir))
