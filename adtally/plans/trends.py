"""CTR trends: calendar rollups, trailing windows, hourly anomalies and day-over-day changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    add_seconds,
    utc_date,
)
from adtally.functions.rates import count_ctr, sum_aggs
from adtally.inputs import load_countable_rows, load_events
from adtally.operators.timeline import count_in_range, build_sweep_timeline
from adtally.operators.windows import count_by_period
from adtally.sources.scratch import materialize

TRAILING_SPANS = {"60s": MINUTE, "24h": DAY}

# Z-score threshold for flagging an hour as anomalous (p = 0.001, two-sided).
ANOMALY_Z = 3.29
MIN_HOUR_IMPRESSIONS = 5
MIN_BASELINE_IMPRESSIONS = 10


def roll_up_ctr(events: DataFrame) -> DataFrame:
    """Roll up counts and CTR by hour, by day and overall; a null ``ad_id`` represents all ads.

    The six grouping sets use pre-aggregated hourly counts to avoid expanding every row six times.
    """
    hourly = count_by_period(events, HOUR, "hour").withColumn(
        "day", period_start("hour", DAY)
    )
    grouping_sets = [
        [*period, *ad] for period in (["hour"], ["day"], []) for ad in (["ad_id"], [])
    ]
    grain = (
        F.when(F.isnotnull("hour"), "hour")
        .when(F.isnotnull("day"), "day")
        .otherwise("all")
    )
    return (
        hourly.groupingSets(grouping_sets, "hour", "day", "ad_id")
        .agg(*sum_aggs("impressions", "clicks"))
        .select(
            grain.alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            "ad_id",
            "impressions",
            "clicks",
            count_ctr(),
        )
    )


def ctr_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and CTR at every grain over the event history."""
    return roll_up_ctr(load_countable_rows(spark, data_dir))


def compute_trailing_ctr(
    events: DataFrame, spans: Mapping[str, int] = TRAILING_SPANS
) -> DataFrame:
    """Return each impression with its ad's counts and CTR over each trailing span (in seconds).

    Events at the impression's own timestamp are excluded, so the columns can be used as model
    features without leakage. ``events`` must come from the history, where ``seq`` is unique
    across impressions and clicks.
    """
    is_click = F.col("is_click")
    timeline = build_sweep_timeline(
        events.drop("user_id"),
        ["ad_id"],
        asks=F.when(~is_click, F.col("ts")),
        enters=F.col("ts"),
        **{f"leaves_{name}": add_seconds("ts", span) for name, span in spans.items()},
    )
    counts, columns = {}, []
    for name in spans:
        impressions = f"impressions_{name}"
        clicks = f"clicks_{name}"
        counts[impressions] = count_in_range("enters", f"leaves_{name}", only=~is_click)
        counts[clicks] = count_in_range("enters", f"leaves_{name}", only=is_click)
        columns += [
            impressions,
            clicks,
            F.try_divide(clicks, impressions).alias(f"ctr_{name}"),
        ]
    annotated_impressions = timeline.annotate(**counts).filter("asks")
    return annotated_impressions.select(
        "seq", "ad_id", F.col("at").alias("ts"), *columns
    )


def trailing_ctr_at_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ad's trailing 60-second and 24-hour CTR at each impression in the history."""
    return compute_trailing_ctr(load_events(spark, data_dir))


def detect_hourly_anomalies(
    events: DataFrame, lookback: int = DAY, threshold: float = ANOMALY_Z
) -> DataFrame:
    """Find hours in which an ad's clicks deviate significantly from the expected count.

    The expected count uses the ad's CTR over the preceding ``lookback`` seconds. Clicks are
    assumed to be Poisson distributed, so ``z`` is ``(clicks - expected) / sqrt(expected)``.
    """
    window = Window.partitionBy("ad_id").orderBy(F.unix_seconds("hour_start"))
    window = window.rangeBetween(-lookback, -1)
    expected_clicks = F.expr("double(impressions) * past_clicks / past_impressions")
    return (
        count_by_period(events, HOUR, "hour_start")
        .withColumns(
            {f"past_{c}": F.sum(c).over(window) for c in ("impressions", "clicks")}
        )
        .filter(F.col("impressions") >= MIN_HOUR_IMPRESSIONS)
        .filter(f"past_impressions >= {MIN_BASELINE_IMPRESSIONS} AND past_clicks > 0")
        .withColumn("expected_clicks", expected_clicks)
        .withColumn(
            "z", F.expr("try_divide(clicks - expected_clicks, sqrt(expected_clicks))")
        )
        .filter(F.abs("z") > threshold)
        .withColumn("direction", F.expr("IF(z > 0, 'high', 'low')"))
        .drop("past_impressions", "past_clicks")
    )


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly CTR anomalies in the event history against each ad's preceding 24 hours."""
    return detect_hourly_anomalies(load_countable_rows(spark, data_dir))


def decompose_daily_change(events: DataFrame) -> DataFrame:
    """Compute each ad's contribution to the day-over-day change in overall CTR.

    ``rate_effect`` comes from the ad's own CTR and ``mix_effect`` from its share of impressions;
    summed over all ads they equal the total change. An ad that wasn't served on both days has no
    CTR to compare, so its contribution is entirely mix effect. A day is included only if both it
    and the previous day had impressions.
    """
    daily_counts = count_by_period(events, DAY, "day").withColumn(
        "day", utc_date("day")
    )
    daily_counts = materialize(daily_counts, "daily-counts")
    totals = (
        daily_counts.groupBy("day")
        .agg(F.sum("impressions").alias("total"))
        .filter("total > 0")
    )
    comparable_days = totals.select("day").intersect(
        totals.select(F.date_add("day", 1))
    )
    metrics = {
        "share": "impressions / total",
        "ctr": "try_divide(clicks, impressions)",
        "part": "clicks / total",
    }
    pivot_aggs = (
        F.expr(f"max(IF(days_ago = {days_ago}, {sql}, NULL)) AS {prefix}{name}")
        for days_ago, prefix in enumerate(["", "previous_"])
        for name, sql in metrics.items()
    )
    rate_effect = F.expr("nvl((ctr - previous_ctr) * (share + previous_share) / 2, 0)")
    return (
        daily_counts.join(totals, "day")
        .selectExpr(
            "*", "posexplode(array(day, date_add(day, 1))) AS (days_ago, event_date)"
        )
        .join(comparable_days.toDF("event_date"), "event_date")
        .groupBy("event_date", "ad_id")
        .agg(*pivot_aggs)
        .fillna(0, ["share", "previous_share", "part", "previous_part"])
        .withColumn("rate_effect", rate_effect)
        .withColumn("mix_effect", F.expr("part - previous_part - rate_effect"))
        .drop("part", "previous_part")
    )


def ctr_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose day-over-day CTR changes in the event history into per-ad rate and mix effects."""
    return decompose_daily_change(load_countable_rows(spark, data_dir))
