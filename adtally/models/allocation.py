"""Daily serving plans: an ad's share of campaign traffic is its probability of being the best.

This is Thompson sampling in expectation (Scott, "A modern Bayesian look at the multi-armed bandit",
2010). Probabilities come from numerical integration, not simulation, so plans are deterministic.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.functions.rates import sum_aggs
from adtally.operators.events import countable_rows
from adtally.session import get_shuffle_partitions
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import (
    AD_CATALOG,
    AD_EVENTS,
    read_or_empty,
    replace_partitions,
)

# Beta prior, equivalent to one clicker among five viewers.
PRIOR_CLICKERS, PRIOR_OTHERS = 1, 4
GRID_CELLS = 2_048
# Each refinement makes the grid up to GRID_CELLS times finer where the mass is concentrated.
REFINEMENTS = 3

_PLAN_SCHEMA = (
    "plan_date DATE, ad_id STRING, campaign_id BIGINT, viewers BIGINT, clickers BIGINT, "
    "traffic_share DOUBLE"
)


def _log_beta_cdf(a: float, b: float, rates: np.ndarray) -> np.ndarray:
    mean = a / (a + b)
    half_width = 15 * np.sqrt(mean * (1 - mean) / (a + b + 1))
    edges = np.linspace(
        max(mean - half_width, 0), min(mean + half_width, 1), GRID_CELLS + 1
    )
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cum_mass = np.append(0, np.cumsum(np.exp(log_density - log_density.max())))
    return np.log(np.maximum(np.interp(rates, edges, cum_mass / cum_mass[-1]), 1e-300))


def compute_win_probabilities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the probability that each of several independent Beta(a, b) rates is the highest.

    The CDF of the maximum is the product of the individual CDFs. The grid is refined to its
    quantiles, and each cell's mass is split in proportion to each log CDF's increase over the cell.
    Runtime is linear in the number of rates, and working memory is linear in the grid size.
    """
    levels = grid = np.linspace(0, 1, GRID_CELLS + 1)
    for refinement in range(REFINEMENTS + 1):
        log_max_cdf = sum(_log_beta_cdf(*params, grid) for params in zip(a, b))
        if refinement < REFINEMENTS:
            grid = np.concatenate(
                ([0], np.interp(levels[1:-1], np.exp(log_max_cdf), grid), [1])
            )
    cell_weights = np.diff(np.exp(log_max_cdf)) / np.maximum(
        np.diff(log_max_cdf), 1e-300
    )
    win_probs = [
        np.diff(_log_beta_cdf(*params, grid)) @ cell_weights for params in zip(a, b)
    ]
    return np.maximum(win_probs, 0) / sum(win_probs)


def count_cumulative_audiences(history: DataFrame) -> DataFrame:
    """Count each ad's cumulative distinct ``viewers`` and ``clickers`` as of each arrival date."""
    events = countable_rows(history).where("user_id IS NOT NULL")
    arrival_date = utc_date("arrived_at")
    is_click = F.col("is_click")
    dates = events.agg(F.collect_set(arrival_date)).scalar()
    daily_increments = materialize(
        events.groupBy("user_id", "ad_id")
        .agg(
            *(
                F.min(F.when(condition, arrival_date))
                for condition in (~is_click, is_click)
            )
        )
        .toDF("user_id", "ad_id", "viewed", "clicked")
        .where("viewed IS NOT NULL")
        .selectExpr(
            "ad_id",
            "stack(2, viewed, 1, 0, greatest(viewed, clicked), 0, int(clicked IS NOT NULL)) "
            "AS (plan_date, viewers, clickers)",
        )
        .groupBy("ad_id", "plan_date")
        .agg(*sum_aggs("viewers", "clickers")),
        "audience-gains",
    )
    date_spine = daily_increments.select("ad_id").distinct().withColumn("dates", dates)
    running_window = Window.partitionBy("ad_id").orderBy("plan_date")
    return (
        date_spine.selectExpr("ad_id", "explode(dates) AS plan_date", "true AS is_plan")
        .unionByName(daily_increments, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("viewers", "clickers")}
        )
        .where("is_plan AND viewers > 0")
        .drop("is_plan")
    )


def plan_traffic(history: DataFrame, catalog: DataFrame, output_path: str) -> DataFrame:
    """Append plans for new dates to ``output_path``, and return all. Stored plans are immutable.

    ``history`` must be the full event history. Ads without a campaign are allocated no traffic.
    """

    def allocate_traffic(ads: pd.DataFrame) -> pd.DataFrame:
        ads = ads.sort_values("ad_id")
        non_clickers = ads["viewers"] - ads["clickers"]
        shares = compute_win_probabilities(
            PRIOR_CLICKERS + ads["clickers"], PRIOR_OTHERS + non_clickers
        )
        return ads.assign(traffic_share=shares)

    existing = read_or_empty(history.sparkSession, output_path, _PLAN_SCHEMA)
    existing_dates = [
        row.plan_date for row in existing.select("plan_date").distinct().collect()
    ]
    plans = (
        count_cumulative_audiences(history)
        .where(~F.col("plan_date").isin(existing_dates))
        .join(
            catalog.where("campaign_id IS NOT NULL").select("ad_id", "campaign_id"),
            "ad_id",
        )
        # Each group has one row per ad in the campaign, regardless of traffic volume.
        .repartition(
            get_shuffle_partitions(history.sparkSession), "plan_date", "campaign_id"
        )
        .groupBy("plan_date", "campaign_id")
        .applyInPandas(allocate_traffic, _PLAN_SCHEMA)
    )
    return replace_partitions(
        plans.hint("rebalance", "plan_date"), output_path, "plan_date"
    )


def campaign_traffic_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving plan as of the end of each day in the history."""
    history = AD_EVENTS.load(spark, data_dir)
    catalog = AD_CATALOG.load(spark, data_dir)
    return plan_traffic(history, catalog, scratch_path(spark, "serving-plans"))
