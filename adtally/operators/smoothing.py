"""Exponentially weighted moving averages of each ad's signals.

Each signal multiplies its ad's ``click_ma`` and ``impression_ma`` by ``1 - alpha`` and adds
``alpha`` to one of them. The recurrence is linear, so each average is a weighted sum and a run of
signals can be aggregated independently of the preceding state:

    average after the run = average of the run alone + initial average * (1 - alpha) ** signals

The same identity is used to merge the chunks of a hot ad, resume from saved averages, and carry
streaming state between micro-batches.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.events import HISTORY_ORDER
from adtally.operators.skew import IS_HOT, CHUNK, lookup
from adtally.operators.timeline import Timeline

DEFAULT_ALPHA = 0.001
AVERAGES = ("click_ma", "impression_ma")

# SQL predicates selecting the signals that contribute to each average.
_SIGNAL_CONDITIONS = {"click_ma": "clicked", "impression_ma": "NOT clicked"}
# Weights below this threshold are treated as 0. Its reciprocal still fits in a double.
_MIN_WEIGHT = 1e-290
_START_COLUMNS = ("start_n", "start_click_ma", "start_impression_ma")


def validate_alpha(alpha: float) -> float:
    """Return the smoothing factor ``alpha``, or raise ``ValueError`` if it is not in (0, 1)."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    return alpha


def _decay_horizon(alpha: float) -> int:
    """Return the number of signals after which an older signal's weight is negligible."""
    return int(min(math.log(_MIN_WEIGHT) / math.log1p(-alpha), 2**31 - 1))


def _explode_alphas(rows: DataFrame, alphas: Sequence[float]) -> DataFrame:
    stack_args = ", ".join(
        f"{float(alpha)!r}D, {_decay_horizon(validate_alpha(alpha))}"
        for alpha in alphas
    )
    return rows.selectExpr(
        "*", f"stack({len(alphas)}, {stack_args}) AS (alpha, horizon)"
    )


def _build_ad_timeline(signals: DataFrame, order_by: Sequence[str]) -> Timeline:
    return Timeline.of(
        signals.filter("ad_id IS NOT NULL"), ["ad_id"], [*order_by, "clicked"]
    )


def _apply_initial_state(alpha: str) -> dict[str, Column]:
    """Build expressions that merge the ``start_*`` state into a run's ``n`` and averages."""
    decay = f"pow(1 - {alpha}, n)"
    averages = {
        name: f"{name} + coalesce(start_{name} * {decay}, 0)" for name in AVERAGES
    }
    return {
        name: F.expr(sql)
        for name, sql in {**averages, "n": "n + zeroifnull(start_n)"}.items()
    }


def _compute_chunk_averages(timeline: Timeline, alphas: Sequence[float]) -> DataFrame:
    """Compute each signal's row number ``n`` and running averages within its chunk.

    The running sum uses exponentially growing weights. To avoid overflow, it resets after each
    block of ``horizon`` signals. Only the previous block still has a non-negligible contribution.
    """
    block_window = Window.partitionBy(*timeline.partition, "alpha", "block").orderBy(
        "n"
    )
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding = Window.partitionBy(*timeline.partition, "alpha").orderBy("block", "n")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)

    def block_average(name: str) -> Column:
        return F.sum(F.expr(f"IF({_SIGNAL_CONDITIONS[name]}, gain, 0)")).over(
            block_window
        ) * F.expr("alpha / gain")

    def add_previous_block(name: str) -> Column:
        prev_average = F.last(F.expr(f"IF(n % horizon = 0, {name}, NULL)"), True).over(
            preceding
        )
        return F.col(name) + F.zeroifnull(prev_average) * F.expr("(1 - alpha) / gain")

    numbered = timeline.rows.withColumn(
        "n", F.row_number().over(timeline.in_piece).cast("long")
    )
    return (
        _explode_alphas(numbered, alphas)
        .selectExpr(
            "*",
            "(n - 1) DIV horizon AS block",
            "pow(1 - alpha, -((n - 1) % horizon)) AS gain",
        )
        .withColumns({name: block_average(name) for name in AVERAGES})
        .withColumns({name: add_previous_block(name) for name in AVERAGES})
        .drop("horizon", "block", "gain")
    )


def _compute_chunk_totals(timeline: Timeline, alphas: Sequence[float]) -> DataFrame:
    """Aggregate each chunk's signals independently, returning one row per chunk and alpha."""
    newest_first = Window.partitionBy(*timeline.partition).orderBy(
        *map(F.desc, timeline.order)
    )
    with_age = timeline.rows.withColumn("age", F.row_number().over(newest_first) - 1)
    return (
        _explode_alphas(with_age, alphas)
        .withColumn("weight", F.expr("alpha * pow(1 - alpha, age)"))
        .groupBy(*timeline.partition, "alpha")
        .agg(
            F.count("*").alias("n"),
            F.count_if("clicked").alias("matches"),
            F.max("ts").alias("last_ts"),
            *(
                F.expr(f"sum(IF({_SIGNAL_CONDITIONS[name]}, weight, 0)) AS {name}")
                for name in AVERAGES
            ),
        )
    )


def _compute_chunk_initial_states(
    timeline: Timeline, alphas: Sequence[float]
) -> DataFrame:
    """Compute the initial state per chunk and alpha, excluding each ad's first chunk."""
    by_chunk = Window.partitionBy("ad_id", "alpha").orderBy(CHUNK)
    by_chunk_end = Window.partitionBy("ad_id", "alpha").orderBy("n")
    horizon_window = by_chunk_end.rangeBetween(
        -max(map(_decay_horizon, alphas)), Window.currentRow
    )
    decayed_sum_sql = (
        "aggregate(recent, 0D, (total, p) -> total + p.{} * pow(1 - alpha, n - p.n))"
    )
    return (
        _compute_chunk_totals(
            replace(timeline, rows=timeline.rows.filter(IS_HOT)), alphas
        )
        .withColumn("n", F.sum("n").over(by_chunk))
        .withColumn(
            "recent", F.collect_list(F.struct("n", *AVERAGES)).over(horizon_window)
        )
        .withColumns({name: F.expr(decayed_sum_sql.format(name)) for name in AVERAGES})
        .select(
            *timeline.partition,
            "alpha",
            *(
                F.lag(name).over(by_chunk_end).alias(f"start_{name}")
                for name in ("n", *AVERAGES)
            ),
        )
        .filter("start_n IS NOT NULL")
    )


def running_averages_by_alpha(
    signals: DataFrame, alphas: Sequence[float], order_by: Sequence[str] = HISTORY_ORDER
) -> DataFrame:
    """Compute ``running_averages`` for all ``alphas`` in one shuffle, with an ``alpha`` column."""
    timeline = _build_ad_timeline(signals, order_by)
    averages = _compute_chunk_averages(timeline, alphas)
    if not timeline.is_split:
        return averages
    initial_states = F.broadcast(_compute_chunk_initial_states(timeline, alphas))
    return (
        averages.join(initial_states, [*timeline.partition, "alpha"], "left")
        .withColumns(_apply_initial_state("alpha"))
        .drop(CHUNK, IS_HOT, *_START_COLUMNS)
    )


def running_averages(
    signals: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    order_by: Sequence[str] = HISTORY_ORDER,
) -> DataFrame:
    """Add each signal's row number ``n`` within its ad and both updated moving averages.

    Signals are sorted by ``order_by``, then by ``clicked`` (false first). Duplicates and signals
    with a null ``ad_id`` are dropped.
    """
    return running_averages_by_alpha(signals, [alpha], order_by).drop("alpha")


def final_averages(
    signals: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    order_by: Sequence[str] = HISTORY_ORDER,
) -> DataFrame:
    """Return each ad's signal count ``n``, ``matches`` count, ``last_ts`` and final averages."""
    timeline = _build_ad_timeline(signals, order_by)
    totals = _compute_chunk_totals(timeline, [alpha])
    if not timeline.is_split:
        return totals.drop("alpha")
    reverse_running_count = F.sum("n").over(
        Window.partitionBy("ad_id").orderBy(F.desc(CHUNK))
    )
    return (
        totals.withColumn("age", reverse_running_count - F.col("n"))
        .groupBy("ad_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("matches").alias("matches"),
            F.max("last_ts").alias("last_ts"),
            *(
                F.expr(f"sum({name} * pow(1 - alpha, age)) AS {name}")
                for name in AVERAGES
            ),
        )
    )


def resume_averages(
    averages: DataFrame, previous_state: DataFrame, alpha: float
) -> DataFrame:
    """Adjust zero-initialized ``n`` and averages to continue from each ad's ``previous_state``."""
    initial_states = previous_state.select("ad_id", "n", *AVERAGES).toDF(
        "ad_id", *_START_COLUMNS
    )
    return (
        lookup(averages, initial_states, ["ad_id"])
        .withColumns(_apply_initial_state(f"{float(alpha)!r}D"))
        .drop(*_START_COLUMNS)
    )
