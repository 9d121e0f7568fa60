"""Click attribution and the CTR metrics derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
    seconds_between,
)
from adtally.functions.rates import event_count_aggs
from adtally.inputs import load_events
from adtally.operators.attribution import (
    ATTRIBUTION_WINDOW,
    event_outcomes,
    impression_outcomes,
    find_neighbouring_impressions,
)

# A click may precede its impression by this many seconds, to allow for device clock skew.
CLOCK_TOLERANCE = MINUTE
# Higher exposure counts are grouped into this bucket.
MAX_EXPOSURE = 10
FREQUENCY_CAPS = range(1, 11)


def attribute_clicks(
    events: DataFrame,
    window: int = ATTRIBUTION_WINDOW,
    tolerance: int = CLOCK_TOLERANCE,
) -> DataFrame:
    """Match each click to an impression using last-touch attribution.

    ``status`` is ``attributed`` if an impression occurs within ``window`` before the click,
    otherwise ``click_first`` if one follows within ``tolerance``, and otherwise ``orphan``.
    """
    in_window = micros_between("before.ts", "ts") <= to_micros(window)
    in_tolerance = micros_between("ts", "after.ts") <= to_micros(tolerance)
    status = (
        F.when(in_window, "attributed")
        .when(in_tolerance, "click_first")
        .otherwise("orphan")
    )
    return (
        find_neighbouring_impressions(events)
        .withColumn(
            "cause",
            F.when(in_window, F.col("before")).when(in_tolerance, F.col("after")),
        )
        .select(
            F.col("seq").alias("click_seq"),
            "user_id",
            "ad_id",
            status.alias("status"),
            F.col("cause.seq").alias("impression_seq"),
            seconds_between("cause.ts", "ts").alias("delay_seconds"),
        )
    )


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run click attribution over the event history."""
    return attribute_clicks(load_events(spark, data_dir))


def attributed_rates(events: DataFrame) -> DataFrame:
    """Compute attributed CTR (the fraction of impressions clicked) and raw CTR per ad and hour.

    An attributed click counts in the hour of its impression. Double and orphan clicks inflate
    only the raw CTR.
    """
    return (
        event_outcomes(events)
        .groupBy("ad_id", period_start("ts", HOUR).alias("hour_start"))
        .agg(*event_count_aggs(), F.count_if("clicked").alias("clicked_impressions"))
        .filter("impressions > 0")
        .selectExpr(
            "* EXCEPT (clicks)",
            "clicked_impressions / impressions AS attributed_ctr",
            "clicks / impressions AS raw_ctr",
        )
    )


def attributed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly attributed CTR over the event history."""
    return attributed_rates(load_events(spark, data_dir))


def compute_fatigue_curves(
    events: DataFrame, last_exposure: int = MAX_EXPOSURE
) -> DataFrame:
    """Compute each ad's attributed CTR by the number of times the user had been shown the ad."""
    exposure = F.least("exposure", F.lit(last_exposure)).cast("int").alias("exposure")
    return (
        impression_outcomes(events)
        .groupBy("ad_id", exposure)
        .agg(
            F.count("*").alias("impressions"),
            F.count_if("clicked").alias("clicked_impressions"),
        )
        .selectExpr("*", "clicked_impressions / impressions AS ctr")
    )


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad fatigue curves over the event history."""
    return compute_fatigue_curves(load_events(spark, data_dir))


def compare_frequency_caps(
    events: DataFrame, caps: Sequence[int] = FREQUENCY_CAPS
) -> DataFrame:
    """Compute the impressions saved and clicks lost per ad under each per-user frequency cap."""
    return (
        compute_fatigue_curves(events, last_exposure=max(caps) + 1)
        .withColumn("cap", F.explode(F.lit(list(caps))))
        .groupBy("ad_id", "cap")
        .agg(
            F.expr("sum(IF(exposure <= cap, impressions, 0)) AS kept_impressions"),
            F.expr("sum(IF(exposure <= cap, clicked_impressions, 0)) AS kept_clicks"),
            F.expr("sum(IF(exposure > cap, impressions, 0)) AS saved_impressions"),
            F.expr("sum(IF(exposure > cap, clicked_impressions, 0)) AS lost_clicks"),
        )
        .selectExpr("*", "try_divide(kept_clicks, kept_impressions) AS capped_ctr")
    )


def frequency_cap_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate frequency caps of 1 to 10 impressions per user for each ad in the event history."""
    return compare_frequency_caps(load_events(spark, data_dir))
