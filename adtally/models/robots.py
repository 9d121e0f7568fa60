"""Detect bots by scoring anomalies in each user's event volume, click ratio and timing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import seconds_between
from adtally.functions.rates import event_count_aggs
from adtally.inputs import load_events
from adtally.operators.events import HISTORY_ORDER
from adtally.operators.timeline import Timeline, last_before
from adtally.sources.scratch import materialize

# Human users rarely click within this many seconds of their previous event.
FAST_CLICK_SECONDS = 2
# Pseudo-count used to smooth each user's ratios toward the pooled ratios of all users.
PRIOR_STRENGTH = 20
# Reference percentiles are computed from users with at least this many events.
MIN_EVENTS_TO_FIT = 5
# Lower bound on the z-score denominator, so that low variance doesn't inflate small differences.
MIN_SPREAD = 0.02
ANOMALY_THRESHOLD = 6

# Each feature is a (numerator, denominator) pair: bot-like occurrences over opportunities.
_RATIO_FEATURES = {
    "clicking": ("clicks", "events"),
    "haste": ("hasty_clicks", "clicks"),
    "regularity": ("(events - 1) * exp(-gap_spread)", "events - 1"),
}
_FEATURES = ("volume", *_RATIO_FEATURES)


def profile_users(events: DataFrame) -> DataFrame:
    """Aggregate event counts and inter-event time statistics per user."""
    return (
        Timeline.of(events, ["user_id"], HISTORY_ORDER)
        .annotate(previous=last_before("ts"))
        .withColumn("gap", seconds_between("previous", "ts"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            *event_count_aggs(),
            F.expr(
                f"count_if(is_click AND gap < {FAST_CLICK_SECONDS}) AS hasty_clicks"
            ),
            F.expr("nvl(stddev(ln(1 + gap)), double('infinity')) AS gap_spread"),
        )
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    pooled_ratios = (
        F.expr(f"nvl(try_divide(sum({num}), sum({denom})), 0)")
        for num, denom in _RATIO_FEATURES.values()
    )
    smoothed_ratios = (
        f"({num} + {PRIOR_STRENGTH * prior}D) / ({denom} + {PRIOR_STRENGTH}) AS {name}"
        for (name, (num, denom)), prior in zip(
            _RATIO_FEATURES.items(), profiles.agg(*pooled_ratios).first()
        )
    )
    return profiles.selectExpr("*", "ln(events) AS volume", *smoothed_ratios)


def score_users(events: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each user's per-feature z-scores, combined anomaly ``score`` and main ``reason``.

    The z-scores use the median and the 84th percentile, so they are robust to outliers such as
    the bots themselves. Only positive (bot-like) deviations contribute to the score.
    """
    features = _with_features(materialize(profile_users(events), "user-profiles"))
    active_users = features.filter(F.col("events") >= MIN_EVENTS_TO_FIT)
    feature_stats = active_users.agg(
        *(F.percentile_approx(name, [0.5, 0.84]) for name in _FEATURES)
    ).first()
    z_scores = {}
    for name, percentiles in zip(_FEATURES, feature_stats):
        median, p84 = percentiles or (0.0, float("inf"))
        z_scores[f"{name}_z"] = (F.col(name) - median) / max(p84 - median, MIN_SPREAD)

    score = F.sqrt(sum(F.greatest(name, F.lit(0.0)) ** 2 for name in z_scores))
    named_z_scores = (
        F.expr(f"struct({name}_z AS z, '{name}' AS name)") for name in _FEATURES
    )
    return (
        features.withColumns(z_scores)
        .select("user_id", "impressions", "clicks", *z_scores, score.alias("score"))
        .withColumn("suspicious", F.col("score") >= threshold)
        .withColumn(
            "reason", F.when(F.col("suspicious"), F.greatest(*named_z_scores)["name"])
        )
    )


def suspicious_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bot detection scores for every user in the history."""
    return score_users(load_events(spark, data_dir))
