"""Recommend ads using item-based collaborative filtering on co-clicks.

Implements the method of Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms"
(2004). Scores are the product of the user-by-ad click matrix and the ad-by-ad weight matrix.
Each task computes the product in blocks and emits only each user's top candidates. Ties are
broken by popularity.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.models.holdout import Backtest, report_evaluation, start_of_last_day
from adtally.operators.cooccurrence import baskets_to_coo_indices, count_shared_users
from adtally.operators.events import filter_complete_events
from adtally.operators.skew import lookup
from adtally.operators.timeline import Timeline, index_distinct_values, sum_before
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import AD_EVENTS, create_table

NUM_RECOMMENDATIONS = 5
# Added to an ad's total co-click count when normalising, to damp the weights of rarely clicked ads.
LINK_DAMPING = 50
# Approximate number of weights per broadcast block, and of scores a task holds in memory at once.
BLOCK_CELLS = 2_000_000


def _compute_coclick_weights(clicks: DataFrame) -> DataFrame:
    """Weight each co-clicked pair by the ``candidate``'s damped share of the ad's co-clicks."""
    total_coclicks = F.sum("shared").over(Window.partitionBy("ad_id"))
    return (
        count_shared_users(clicks)
        .where("ad_a != ad_b")
        .selectExpr("stack(2, ad_a, ad_b, ad_b, ad_a) AS (ad_id, candidate)", "shared")
        .select(
            "ad_id",
            "candidate",
            (F.col("shared") / (total_coclicks + LINK_DAMPING)).alias("weight"),
        )
    )


def _split_candidate_blocks(
    weights: DataFrame, ad_count: int, cells: int
) -> list[range]:
    """Split the candidates into index ranges of about ``cells`` weights each."""
    timeline = Timeline.of(weights.groupBy("candidate").count(), [], ["candidate"])
    blocks = timeline.annotate(before=sum_before("count")).groupBy(
        F.expr(f"before DIV {cells}")
    )
    starts = sorted(start for _, start in blocks.min("candidate").collect())[1:]
    return [range(*bounds) for bounds in zip([0, *starts], [*starts, ad_count])]


def _top_candidates_in_block(
    baskets: DataFrame, weights: DataFrame, block: range, top_n: int, cells: int
) -> DataFrame:
    """Return each user's ``top_n`` unclicked candidates in a block, with their ``score``."""
    block_weights = weights.where(
        F.col("candidate").between(block.start, block.stop - 1)
    ).toArrow()
    weights_by_ad = {
        ad: (group["candidate"].to_numpy() - block.start, group["weight"].to_numpy())
        for ad, group in block_weights.to_pandas().groupby("ad_id")
    }
    broadcast_weights = baskets.sparkSession.sparkContext.broadcast(weights_by_ad)

    def select_top_candidates(users: pd.DataFrame) -> pd.DataFrame:
        scores = np.zeros((len(users), len(block)))
        rows, ads = baskets_to_coo_indices(users["ads"])
        for ad, entries in sorted(pd.Series(rows).groupby(ads).indices.items()):
            if ad in broadcast_weights.value:
                candidates, values = broadcast_weights.value[ad]
                scores[rows[entries, None], candidates] += values
            if block.start <= ad < block.stop:
                scores[rows[entries], ad - block.start] = -np.inf
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
        return pd.DataFrame(
            {
                "user_id": users["user_id"].repeat(top_indices.shape[1]),
                "candidate": top_indices.ravel() + block.start,
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
        )

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slice_size = max(cells // max(len(block), 1), 1)
        for batch in batches:
            for offset in range(0, len(batch), slice_size):
                yield select_top_candidates(batch[offset : offset + slice_size])

    scored = baskets.mapInPandas(
        score_batches, "user_id STRING, candidate BIGINT, score DOUBLE"
    )
    return materialize(scored.where("score >= 0"), "best-in-block")


def rank_candidates(
    clicks: DataFrame, top_n: int = NUM_RECOMMENDATIONS, cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return each user's top unclicked ads by model score and by popularity (``is_baseline``).

    ``clicks`` has one row per ``user_id`` and clicked ``ad_id``.
    """
    popularity = clicks.groupBy("ad_id").agg(
        F.struct(-F.count("*"), "ad_id").alias("ad")
    )
    ranked_ads = index_distinct_values(popularity, "ad").selectExpr(
        "ad.ad_id", "place AS candidate"
    )
    ad_index = materialize(ranked_ads, "popular-ads")
    ad_count = ad_index.count()
    # From here on, ads are identified by their popularity rank.
    indexed_clicks = lookup(clicks, ad_index, ["ad_id"], "inner").selectExpr(
        "user_id", "candidate AS ad_id"
    )
    weights = materialize(_compute_coclick_weights(indexed_clicks), "ad-weights")
    ads_by_user = indexed_clicks.groupBy("user_id").agg(
        F.collect_list("ad_id").alias("ads")
    )
    baskets = materialize(ads_by_user, "baskets")

    blocks = _split_candidate_blocks(weights, ad_count, cells)
    top_per_block = (
        _top_candidates_in_block(baskets, weights, block, top_n, cells)
        for block in blocks
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "candidate")
    )
    model_recs = reduce(DataFrame.union, top_per_block).select(
        "user_id", rank, "candidate", F.lit(False)
    )
    # Take enough popular ads that top_n remain after excluding those the user already clicked.
    popular_sql = (
        f"array_except(sequence(0L, least(size(ads) + {top_n}, {ad_count}) - 1), ads)"
    )
    baseline_recs = baskets.selectExpr("user_id", f"posexplode({popular_sql})")
    all_recs = model_recs.union(
        baseline_recs.selectExpr("user_id", "pos + 1", "col", "true")
    )
    top_recs = all_recs.toDF("user_id", "place", "candidate", "is_baseline").where(
        f"place <= {top_n}"
    )
    return lookup(top_recs, ad_index, ["candidate"]).select(
        "user_id", "place", "ad_id", "is_baseline"
    )


def recommend_for_last_day(
    history: DataFrame, output_dir: str, top_n: int = NUM_RECOMMENDATIONS
) -> Backtest:
    """Recommend ads for each user who clicked before the last day.

    Results are written to ``output_dir/predictions``. A user counts as a hit if they click a
    recommended ad on the last day. The baseline recommends the most popular ads that the user
    hasn't clicked.
    """
    cutoff = start_of_last_day(history)
    all_clicks = filter_complete_events(history).where("is_click")
    train_df = (
        all_clicks.where(F.col("ts") < cutoff).select("user_id", "ad_id").distinct()
    )
    ranked = materialize(
        rank_candidates(materialize(train_df, "clicked-ads"), top_n), "ranked-ads"
    )
    model_recs = ranked.where("NOT is_baseline").drop("is_baseline")

    test_df = (
        all_clicks.where(F.col("ts") >= cutoff).select("user_id", "ad_id").distinct()
    )
    hits = ranked.join(test_df, ["user_id", "ad_id"]).agg(
        F.expr("count(DISTINCT IF(is_baseline, NULL, user_id)) AS model"),
        F.expr("count(DISTINCT IF(is_baseline, user_id, NULL)) AS baseline"),
    )
    return Backtest(
        create_table(model_recs, f"{output_dir}/predictions"),
        report_evaluation(hits, "hits", output_dir),
    )


def ad_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ads for each user who clicked before the last day of the history."""
    history = AD_EVENTS.load(spark, data_dir)
    return recommend_for_last_day(
        history, scratch_path(spark, "recommendations")
    ).predictions
