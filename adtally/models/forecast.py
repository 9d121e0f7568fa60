"""Forecast a day of hourly CTR for each ad as its recent level times an hour-of-day lift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import (
    DAY,
    HOUR,
    period_number,
    seconds_between,
    add_seconds,
)
from adtally.models.holdout import (
    PRIOR_RATE,
    Backtest,
    report_evaluation,
    start_of_last_day,
)
from adtally.operators.events import countable_rows
from adtally.operators.windows import count_by_period
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import AD_EVENTS, create_table

# Half-life of the exponential decay used to estimate an ad's recent level.
HALF_LIFE = 18 * HOUR
# Number of impressions at which the observed rate and the prior have equal weight.
HOUR_PRIOR_STRENGTH = 1_000
AD_PRIOR_STRENGTH = 30
RECENT_PRIOR_STRENGTH = 50


def forecast_hourly_ctr(
    train_df: DataFrame, target_df: DataFrame, cutoff: Column, global_ctr: float
) -> DataFrame:
    """Add ``forecast_ctr`` to each ad and hour in ``target_df``, using hourly ``train_df`` counts.

    With sparse data, an ad's recent CTR shrinks toward its long-run CTR, which in turn shrinks
    toward ``global_ctr``. Unseen ads use ``global_ctr`` as their level.
    """
    hour_of_day = F.pmod(period_number("hour_start", HOUR), F.lit(24)).alias(
        "hour_of_day"
    )
    train_df = train_df.select("*", hour_of_day)
    hourly_ctr = (F.sum("clicks") + global_ctr * HOUR_PRIOR_STRENGTH) / (
        F.sum("impressions") + HOUR_PRIOR_STRENGTH
    )
    # Small enough to broadcast: one row for each of the 24 hours of the day.
    lifts = F.broadcast(
        train_df.groupBy("hour_of_day").agg(
            F.try_divide(hourly_ctr, F.lit(global_ctr)).alias("lift")
        )
    )
    levels = (
        train_df.join(lifts, "hour_of_day")
        .withColumn(
            "recency", F.pow(0.5, seconds_between("hour_start", cutoff) / HALF_LIFE)
        )
        .groupBy("ad_id")
        .agg(
            F.expr(f"sum(clicks) + {global_ctr * AD_PRIOR_STRENGTH}D AS clicks"),
            F.expr(f"sum(impressions * lift) + {AD_PRIOR_STRENGTH} AS exposure"),
            F.expr("sum(clicks * recency) AS recent_clicks"),
            F.expr(
                f"sum(impressions * lift * recency) + {RECENT_PRIOR_STRENGTH} AS recent_exposure"
            ),
        )
        .selectExpr(
            "ad_id",
            f"(recent_clicks + {RECENT_PRIOR_STRENGTH} * clicks / exposure) / recent_exposure AS level",
        )
    )
    return (
        target_df.select("*", hour_of_day)
        .join(lifts, "hour_of_day", "left")
        .join(levels, "ad_id", "left")
        .selectExpr(
            *target_df.columns,
            f"nvl(level, {global_ctr}D) * nvl(lift, 1) AS forecast_ctr",
        )
    )


def _weighted_squared_error(forecast: Column) -> Column:
    return F.sum(
        F.col("impressions") * (forecast - F.expr("clicks / impressions")) ** 2
    )


def forecast_last_day(history: DataFrame, output_dir: str) -> Backtest:
    """Forecast the last day from the preceding days, and write it to ``output_dir/predictions``.

    The baseline for the impression-weighted squared error always forecasts the global CTR.
    """
    cutoff = start_of_last_day(history)
    hour = F.col("hour_start")
    hourly_counts = materialize(
        count_by_period(countable_rows(history), HOUR, "hour_start"), "hourly-counts"
    )
    train_df = hourly_counts.filter(hour < cutoff)
    test_df = hourly_counts.filter(
        (hour >= cutoff) & (hour < add_seconds(cutoff, DAY))
    ).filter("impressions > 0")
    global_ctr_expr = F.expr(
        f"nvl(try_divide(sum(clicks), sum(impressions)), {PRIOR_RATE})"
    )
    (global_ctr,) = train_df.agg(global_ctr_expr).first()

    predictions = create_table(
        forecast_hourly_ctr(train_df, test_df, cutoff, global_ctr),
        f"{output_dir}/predictions",
    )
    errors = predictions.agg(
        _weighted_squared_error(F.col("forecast_ctr")).alias("model"),
        _weighted_squared_error(F.lit(global_ctr)).alias("baseline"),
    )
    return Backtest(
        predictions, report_evaluation(errors, "weighted squared error", output_dir)
    )


def ctr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's hourly counts and forecast CTR for the last day."""
    history = AD_EVENTS.load(spark, data_dir)
    return forecast_last_day(history, scratch_path(spark, "forecast")).predictions
