"""Per-ad CTR adjusted for the click propensity of the ad's audience."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.rates import count_ctr, sum_aggs
from adtally.inputs import load_events
from adtally.operators.audience import viewer_counts
from adtally.operators.skew import lookup
from adtally.operators.timeline import Timeline, sum_overall
from adtally.sources.scratch import cached, materialize

ITERATIONS = 10


def _fit_ad_rates(user_ad_counts: DataFrame) -> DataFrame:
    adjusted_ctr = F.expr("sum(clicks) / sum(impressions * eagerness) AS adjusted_ctr")
    ad_rates = user_ad_counts.groupBy("ad_id").agg(
        *sum_aggs("impressions", "clicks"), adjusted_ctr
    )
    return materialize(ad_rates, "ad-appeal")


def adjust_for_audience(events: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return each ad's raw CTR and its estimated CTR for viewers of average click propensity.

    A user's clicks on an ad are modelled as impressions * ad rate * user propensity
    (``eagerness``), and the two factors are fitted alternately. A pseudocount of one observed and
    one expected click shrinks the propensity of users with few impressions towards 1.
    """
    user_ad_counts = materialize(viewer_counts(events), "viewer-counts")
    ad_rates = _fit_ad_rates(user_ad_counts.withColumn("eagerness", F.lit(1.0)))
    timeline = Timeline.of(user_ad_counts, ["user_id"], ["ad_id"])
    # Partition by user once. Iterations don't reshuffle these rows if ad_rates can be broadcast.
    with cached(timeline.rows) as by_user:
        for _ in range(iterations - 1):
            with_rates = lookup(
                by_user, ad_rates.select("ad_id", "adjusted_ctr"), ["ad_id"]
            )
            totals = replace(timeline, rows=with_rates).annotate(
                observed=sum_overall("clicks"),
                expected=sum_overall(F.expr("impressions * adjusted_ctr")),
            )
            ad_rates = _fit_ad_rates(
                totals.selectExpr("*", "(1 + observed) / (1 + expected) AS eagerness")
            )
    raw_ctr = count_ctr().alias("raw_ctr")
    return ad_rates.select("ad_id", "impressions", "clicks", raw_ctr, "adjusted_ctr")


def audience_adjusted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience-adjusted CTR of every ad in the history."""
    return adjust_for_audience(load_events(spark, data_dir))
