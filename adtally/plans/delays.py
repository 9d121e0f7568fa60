"""Click delay distributions and CTR correction for delayed clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
)
from adtally.inputs import load_events, load_topic_events
from adtally.operators.attribution import click_delays, impression_outcomes
from adtally.operators.timeline import (
    Timeline,
    sum_before,
    sum_overall,
    build_sweep_timeline,
)
from adtally.sources.scratch import materialize

EXACT_PERCENTILES = (50, 90, 99)
MONITORED_PERCENTILES = (50, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def _with_delay_seconds(delays: DataFrame) -> DataFrame:
    return delays.withColumn("delay", F.col("delay_micros") / MICROS_PER_SECOND)


def describe_delays(events: DataFrame) -> DataFrame:
    """Compute each ad's mean click delay, exact percentiles and fraction of delays under a minute.

    Percentiles come from a running count over the sorted delays, as Spark's exact ``percentile``
    would hold all of an ad's delays in one task's memory.
    """
    delay_counts = (
        _with_delay_seconds(click_delays(events)).groupBy("ad_id", "delay").count()
    )
    timeline = Timeline.of(materialize(delay_counts, "delays"), ["ad_id"], ["delay"])
    percentile_aggs = (
        F.expr(
            f"min(delay) FILTER (WHERE (shorter + count) * 100 >= delays * {p}) AS p{p}_seconds"
        )
        for p in EXACT_PERCENTILES
    )
    return (
        timeline.annotate(shorter=sum_before("count"), delays=sum_overall("count"))
        .groupBy("ad_id", "delays")
        .agg(
            F.expr("sum(delay * count) / delays AS mean_seconds"),
            *percentile_aggs,
            F.expr(f"sum(IF(delay < {MINUTE}, count, 0)) / delays AS share_under_60s"),
        )
    )


def click_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact click delay statistics per ad over the event history."""
    return describe_delays(load_events(spark, data_dir))


def estimate_delay_percentiles(
    events: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate median and tail click delays per hour using a bounded-size quantile sketch."""
    quantiles = [percentile / 100 for percentile in MONITORED_PERCENTILES]
    estimates = (
        f"estimates[{i}] AS p{p}_seconds" for i, p in enumerate(MONITORED_PERCENTILES)
    )
    return (
        _with_delay_seconds(click_delays(events))
        .groupBy(period_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("delays"),
            F.percentile_approx("delay", quantiles, accuracy).alias("estimates"),
        )
        .selectExpr("hour_start", "delays", *estimates)
    )


def approx_click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly click delay percentiles over the event history."""
    return estimate_delay_percentiles(load_events(spark, data_dir))


def correct_for_delay(events: DataFrame) -> DataFrame:
    """Compute per-minute CTR as of the end of each minute, corrected for clicks not yet observed.

    Each impression is weighted by its *maturity*: the fraction of all click delays shorter than
    the time remaining in its minute.
    """
    minute_start = period_start("ts", MINUTE)
    impressions = materialize(
        impression_outcomes(events).select(
            "seq",
            "ad_id",
            minute_start.alias("minute_start"),
            (to_micros(MINUTE) - micros_between(minute_start, "ts")).alias("time_left"),
            micros_between("ts", "clicked_at").alias("delay"),
        ),
        "impression-delays",
    )
    delay_count = impressions.filter("delay IS NOT NULL").count()
    # Sort delays and remaining times into one sequence, so a running count gives the maturity.
    timeline = build_sweep_timeline(
        impressions, [], asks=F.col("time_left"), answers=F.col("delay")
    )
    return (
        timeline.annotate(shorter=sum_before(F.col("answers").cast("int")))
        .filter("asks")
        .groupBy("ad_id", "minute_start")
        .agg(
            F.count("*").alias("impressions"),
            F.expr("count_if(delay < time_left) AS clicked_so_far"),
            F.expr(f"sum(double(shorter)) / {max(delay_count, 1)} AS matured"),
        )
        .withColumn("corrected_ctr", F.try_divide("clicked_so_far", "matured"))
    )


def delay_corrected_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute CTR from the topic logs, corrected for click delay."""
    return correct_for_delay(load_topic_events(spark, data_dir))
