"""Predict whether an impression is clicked using logistic regression on point-in-time features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import DAY, HOUR, period_start, add_seconds
from adtally.models.holdout import (
    PRIOR_RATE,
    Backtest,
    report_evaluation,
    start_of_last_day,
)
from adtally.operators.attribution import ATTRIBUTION_WINDOW, impression_outcomes
from adtally.operators.events import filter_complete_events
from adtally.operators.skew import lookup
from adtally.operators.timeline import sum_before, build_sweep_timeline
from adtally.operators.windows import count_by_period
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import AD_EVENTS, create_table

RIDGE_PENALTY = 0.001
# Minimum distance of predicted probabilities from 0 and 1.
PROBABILITY_MARGIN = 1e-4


def _smoothed_log_rate(scope: str, prior_impressions: int) -> str:
    """Return SQL for the log CTR, smoothed with ``prior_impressions`` at the prior rate."""
    clicks_sql = f"{scope}_clicks + {PRIOR_RATE * prior_impressions}D"
    return f"ln(({clicks_sql}) / ({scope}_impressions + {prior_impressions}))"


FEATURES = {
    "ad_rate": _smoothed_log_rate("ad", prior_impressions=20),
    "recent_ad_rate": _smoothed_log_rate("recent", prior_impressions=50),
    "user_eagerness": _smoothed_log_rate("user", prior_impressions=10),
    "user_taste_for_ad": _smoothed_log_rate("pair", prior_impressions=5),
    "fatigue": "ln(1 + pair_impressions)",
    "user_activity": "ln(1 + user_impressions)",
    "time_of_day_sine": f"sin(2 * pi() * pmod(unix_seconds(ts), {DAY}) / {DAY})",
    "time_of_day_cosine": f"cos(2 * pi() * pmod(unix_seconds(ts), {DAY}) / {DAY})",
}


def _count_prior_events(
    events: DataFrame, keys: Sequence[str], scope: str
) -> DataFrame:
    """Count the strictly earlier events with the same key for each impression's ``seq``."""
    timeline = build_sweep_timeline(
        events, keys, asks=F.expr("IF(is_click, NULL, ts)"), happens=F.col("ts")
    )
    counts = {
        f"{scope}_impressions": sum_before(F.expr("int(happens AND NOT is_click)")),
        f"{scope}_clicks": sum_before(F.expr("int(happens AND is_click)")),
    }
    return timeline.annotate(**counts).filter("asks").select("seq", *counts)


def _aggregate_ad_history(events: DataFrame) -> DataFrame:
    """For each ad and hour, count events over all earlier hours and over the preceding 24 hours."""
    ad_window = Window.partitionBy("ad_id").orderBy(F.unix_seconds("hour_start"))
    counts = (
        F.zeroifnull(F.sum(metric).over(ad_window.rangeBetween(start, -1))).alias(
            f"{scope}_{metric}"
        )
        for scope, start in (("ad", Window.unboundedPreceding), ("recent", -DAY))
        for metric in ("impressions", "clicks")
    )
    hourly_counts = count_by_period(
        events.drop("user_id").distinct(), HOUR, "hour_start"
    )
    return hourly_counts.select("ad_id", "hour_start", *counts)


def build_impression_features(events: DataFrame) -> DataFrame:
    """Return each impression with its ``clicked`` label and one column per entry in ``FEATURES``."""
    impressions = materialize(
        impression_outcomes(events)
        .select(
            "seq",
            "ad_id",
            "ts",
            "clicked",
            period_start("ts", HOUR).alias("hour_start"),
        )
        .join(_count_prior_events(events, ["user_id"], "user"), "seq")
        .join(_count_prior_events(events, ["user_id", "ad_id"], "pair"), "seq"),
        "impression-histories",
    )
    return lookup(
        impressions, _aggregate_ad_history(events), ["ad_id", "hour_start"]
    ).selectExpr(
        "seq",
        "ad_id",
        "ts",
        "clicked",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


def fit_click_model(train_df: DataFrame) -> Column:
    """Fit the model and return the click probability as an expression over ``FEATURES``."""
    if train_df.isEmpty():
        return F.lit(PRIOR_RATE)
    labelled = train_df.select(
        F.col("clicked").cast("double").alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-5).fit(labelled)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return PROBABILITY_MARGIN + (1 - 2 * PROBABILITY_MARGIN) * probability


def _log_loss(probability: Column) -> Column:
    return -F.avg(
        F.ln(F.when(F.col("clicked"), probability).otherwise(1 - probability))
    )


def predict_clicks(history: DataFrame, output_dir: str) -> Backtest:
    """Train on all but the last day, and write that day's scores to ``output_dir/predictions``.

    The log loss baseline always predicts the mean CTR of the preceding days.
    """
    cutoff = start_of_last_day(history)
    ts = F.col("ts")
    features = build_impression_features(filter_complete_events(history))
    # Exclude impressions just before the cutoff to avoid leakage: later events set their labels.
    probability = fit_click_model(
        features.filter(ts < add_seconds(cutoff, -ATTRIBUTION_WINDOW))
    )
    scored = features.filter(ts >= cutoff).withColumn("probability", probability)
    predictions = create_table(
        scored.select("seq", "ad_id", "clicked", "probability"),
        f"{output_dir}/predictions",
    )

    (baseline_ctr,) = (
        features.filter(ts < cutoff).agg(F.expr("avg(int(clicked))")).first()
    )
    losses = predictions.agg(
        _log_loss(F.col("probability")).alias("model"),
        _log_loss(F.lit(baseline_ctr)).alias("baseline"),
    )
    return Backtest(predictions, report_evaluation(losses, "log loss", output_dir))


def click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's impressions with their labels and predicted click probabilities."""
    history = AD_EVENTS.load(spark, data_dir)
    return predict_clicks(history, scratch_path(spark, "click-model")).predictions
