"""Backtests for tuning the streaming jobs: Bloom filter, timeout, alpha, window and lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
)
from adtally.inputs import (
    load_countable_rows,
    load_events,
    load_signals,
    load_topic_events,
)
from adtally.models.holdout import PRIOR_RATE
from adtally.operators.bloom import (
    DEFAULT_CAPACITY,
    DEFAULT_ERROR_RATE,
    optimal_num_bits,
    optimal_num_hashes,
)
from adtally.operators.events import HISTORY_ORDER, kind_name
from adtally.operators.smoothing import running_averages_by_alpha
from adtally.operators.timeline import (
    Timeline,
    first_after,
    count_in_range,
    last_before,
    max_before,
    build_sweep_timeline,
)
from adtally.operators.windows import Windows, count_by_period
from adtally.sources.scratch import materialize

CAPACITIES = (DEFAULT_CAPACITY, 5_000)
USER_TIMEOUTS = (20, MINUTE, 30 * MINUTE, DAY)
ALPHAS = (0.1, 0.01, 0.001, 0.0001)
WINDOW_LENGTHS = (30, MINUTE, 5 * MINUTE, 15 * MINUTE)
LATENESS_ALLOWANCES = (0, 5, 20, MINUTE, 10 * MINUTE, HOUR, DAY)


def track_saturation(
    events: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    error_rate: float = DEFAULT_ERROR_RATE,
) -> DataFrame:
    """Compute hourly saturation and false positives for a user Bloom filter that is never reset.

    Each bit is set by the first user who hashes to it, so a new user is a false positive if and
    only if they are not the first on any of their bits. This needs only aggregations. Bit
    positions are derived from MD5 so that other tools can reproduce the results.
    """
    num_hashes = optimal_num_hashes(error_rate)
    sizes_sql = ", ".join(
        f"{capacity}, {optimal_num_bits(capacity, error_rate)}L"
        for capacity in capacities
    )
    stack_sql = f"stack({len(capacities)}, {sizes_sql}) AS (capacity, bits)"
    first_hour = period_start("first.ts", HOUR).alias("hour_start")

    users = events.groupBy("user_id").agg(
        F.min(F.struct(*HISTORY_ORDER)).alias("first")
    )
    new_bits_by_hour = (
        users.selectExpr("*", f"explode(sequence(0, {num_hashes - 1})) AS j")
        .selectExpr(
            "first",
            "bigint(conv(left(md5(concat(j, ':', user_id)), 8), 16, 10)) AS hash",
        )
        .selectExpr("*", stack_sql)
        .groupBy("capacity", F.expr("hash % bits"))
        .agg(F.min("first").alias("first"))
        .groupBy("capacity", first_hour)
        .agg(
            F.count("*").alias("new_bits"),
            F.count_distinct("first.seq").alias("setters"),
        )
    )
    hours = events.select(period_start("ts", HOUR).alias("hour_start")).distinct()
    cumulative_window = Window.partitionBy("capacity").orderBy("hour_start")
    return (
        hours.join(users.groupBy(first_hour).count(), "hour_start", "left")
        .selectExpr("hour_start", "zeroifnull(count) AS new_users", stack_sql)
        .join(new_bits_by_hour, ["capacity", "hour_start"], "left")
        .withColumn("bits_set", F.sum("new_bits").over(cumulative_window))
        .selectExpr(
            "capacity",
            "hour_start",
            "new_users",
            "new_users - zeroifnull(setters) AS false_matches",
            "bits_set",
            f"pow(bits_set / bits, {num_hashes}) AS false_positive_rate",
        )
    )


def bloom_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure saturation of a default-sized and an undersized Bloom filter on historical users."""
    return track_saturation(load_events(spark, data_dir))


def compare_user_timeouts(
    events: DataFrame, timeouts: Sequence[int] = USER_TIMEOUTS
) -> DataFrame:
    """Count kept matches, lost matches and peak users in state for each idle timeout."""
    gaps = materialize(
        Timeline.of(events, ["user_id"], HISTORY_ORDER)
        .annotate(previous=last_before("ts"), following=first_after("ts"))
        .select(
            "seq",
            F.unix_micros("ts").alias("time"),
            micros_between("previous", "ts").alias("idle_before"),
            micros_between("ts", "following").alias("idle_after"),
        ),
        "user-gaps",
    )
    timeout_col = F.explode(F.lit(list(timeouts))).alias("timeout_seconds")
    timeout_micros_sql = f"timeout_seconds * {MICROS_PER_SECOND}L"
    session_timeline = build_sweep_timeline(
        gaps.select("*", timeout_col),
        ["timeout_seconds"],
        leaves=F.expr(
            f"IF(idle_after < {timeout_micros_sql}, NULL, time + {timeout_micros_sql})"
        ),
        enters=F.expr(f"IF(idle_before < {timeout_micros_sql}, NULL, time)"),
    )
    timeout_stats = (
        session_timeline.annotate(others_held=count_in_range("enters", "leaves"))
        .filter("enters")
        .groupBy("timeout_seconds")
        .agg(
            (gaps.count() - F.count("*")).alias("kept_matches"),
            F.count("idle_before").alias("lost_matches"),
            F.expr("max(others_held) + 1 AS peak_users"),
            F.expr("timestamp_micros(min_by(at, struct(-others_held, at))) AS peak_at"),
        )
    )
    all_timeouts = events.sparkSession.range(1).select(timeout_col)
    return all_timeouts.join(timeout_stats, "timeout_seconds", "left").fillna(0)


def user_expiry_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how idle timeouts from 20 seconds to one day affect historical matches."""
    return compare_user_timeouts(load_events(spark, data_dir))


def compare_alphas(signals: DataFrame, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Compute the one-step-ahead mean squared error of the moving averages per ad and alpha."""
    # The forecast error is the share of the moving average that the signal doesn't increment. That
    # average only decays, so its share can be recovered from the post-update values.
    error_sql = (
        "IF(clicked, impression_ma, click_ma) / (click_ma + impression_ma - alpha)"
    )
    return (
        running_averages_by_alpha(signals, alphas)
        .filter("n > 1")
        .groupBy("ad_id", F.expr("int(rint(1 / alpha)) AS inverse_alpha"))
        .agg(
            F.count("*").alias("scored"),
            F.expr(f"avg(pow({error_sql}, 2)) AS mean_squared_error"),
        )
    )


def alpha_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four smoothing factors on the stored signals."""
    return compare_alphas(load_signals(spark, data_dir))


def compare_window_lengths(
    events: DataFrame,
    lengths: Sequence[int] = WINDOW_LENGTHS,
    slide: int = Windows.slide,
) -> DataFrame:
    """Score each window's CTR as a forecast of the next slide, per ad and window length.

    The squared error is weighted by impressions, and every impression is scored. If a window has
    no impressions, the forecast falls back to the ad's cumulative CTR, or to the prior rate for a
    new ad; ``fallbacks`` counts the impressions scored this way.
    """
    ad_window = Window.partitionBy("ad_id").orderBy(F.unix_seconds("slide_start"))

    def trailing_sum(length: int, column: str) -> Column:
        # Spark recomputes a sliding frame for each row, but sums expanding frames in one pass.
        to_end, to_start = (
            ad_window.rangeBetween(Window.unboundedPreceding, -1 - n)
            for n in (0, length)
        )
        return F.sum(column).over(to_end) - F.zeroifnull(F.sum(column).over(to_start))

    forecasts = (
        F.try_divide(trailing_sum(n, "clicks"), trailing_sum(n, "impressions"))
        for n in lengths
    )
    preceding = ad_window.rangeBetween(Window.unboundedPreceding, -1)
    ctr_to_date = F.try_divide(
        F.sum("clicks").over(preceding), F.sum("impressions").over(preceding)
    )
    error_sql = "impressions * pow(nvl(forecast, fallback) - clicks / impressions, 2)"
    return (
        count_by_period(events, slide, "slide_start")
        .withColumn(
            "forecasts", F.map_from_arrays(F.lit(list(lengths)), F.array(*forecasts))
        )
        .withColumn("fallback", F.coalesce(ctr_to_date, F.lit(PRIOR_RATE)))
        .filter("impressions > 0")
        .selectExpr("*", "explode(forecasts) AS (window_seconds, forecast)")
        .groupBy("ad_id", "window_seconds")
        .agg(
            F.sum("impressions").alias("scored"),
            F.expr(f"sum({error_sql}) / sum(impressions) AS mean_squared_error"),
            F.expr("sum(IF(forecast IS NULL, impressions, 0)) AS fallbacks"),
        )
    )


def window_length_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest window lengths from 30 seconds to 15 minutes on the stored logs."""
    return compare_window_lengths(load_topic_events(spark, data_dir))


def compare_lateness_allowances(
    events: DataFrame, allowances: Sequence[int] = LATENESS_ALLOWANCES
) -> DataFrame:
    """Compute the fraction of rows an event-time watermark would drop, per kind and allowance.

    The watermark advances with earlier arrivals. Their event times are capped at arrival time to
    guard against clocks that run ahead of the collector's.
    """
    delivery_counts = events.groupBy("seq", "is_click", "ts", "arrived_at").count()
    deliveries = materialize(delivery_counts, "deliveries")
    late_counts = (
        F.struct(
            F.lit(allowance).alias("allowance_seconds"),
            F.expr(
                f"sum(IF(lateness > {to_micros(allowance)}, count, 0)) AS late_rows"
            ),
        )
        for allowance in allowances
    )
    return (
        Timeline.of(deliveries, [], ["arrived_at", "seq"])
        .annotate(frontier=max_before(F.least("ts", "arrived_at")))
        .withColumn("lateness", micros_between("ts", "frontier"))
        .groupBy(kind_name())
        .agg(F.sum("count").alias("n_rows"), F.array(*late_counts).alias("late"))
        .select("*", F.inline("late"))
        .selectExpr(
            "kind",
            "allowance_seconds",
            "n_rows",
            "late_rows",
            "late_rows / n_rows AS late_share",
        )
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late arrivals in the event history for allowed lateness from zero to one day."""
    return compare_lateness_allowances(load_countable_rows(spark, data_dir))
