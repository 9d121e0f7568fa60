"""Campaign-level reports, using the ad catalog to map ads to campaigns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.functions.rates import count_ctr, event_count_aggs, sum_aggs
from adtally.inputs import load_countable_rows, load_events
from adtally.operators.audience import count_audiences
from adtally.operators.skew import lookup
from adtally.sources.scratch import materialize
from adtally.sources.tables import AD_CATALOG

# Critical value for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def summarize_campaign_days(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report delivery, CTR, previous-day CTR and the most clicked ad per campaign and day.

    Ads without a campaign, including those missing from the catalog, are grouped under a null
    ``campaign_id``.
    """
    dated_events = events.withColumn("event_date", utc_date("ts"))
    delivery = (
        dated_events.groupBy("ad_id", "event_date")
        .agg(*event_count_aggs())
        .join(catalog, "ad_id", "left")
        .groupBy("campaign_id", "event_date")
        .agg(
            *sum_aggs("impressions", "clicks"),
            F.count("*").alias("ads"),
            F.expr(
                "min_by(ad_id, struct(-clicks, ad_id)) FILTER (WHERE clicks > 0) AS top_ad"
            ),
        )
    )
    reach = (
        lookup(dated_events, catalog, ["ad_id"])
        .groupBy("campaign_id", "event_date")
        .agg(F.count_distinct("user_id"))
        .toDF("reached_by", "reached_on", "users")
    )
    previous_day_window = Window.partitionBy("campaign_id").orderBy(
        F.unix_date("event_date")
    )
    previous_day_window = previous_day_window.rangeBetween(-1, -1)
    join_condition = F.expr("campaign_id <=> reached_by AND event_date = reached_on")
    return delivery.join(reach, join_condition).select(
        "campaign_id",
        "event_date",
        "impressions",
        "clicks",
        "ads",
        "users",
        count_ctr(),
        F.max(count_ctr()).over(previous_day_window).alias("previous_ctr"),
        "top_ad",
    )


def campaign_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily campaign report from the event history."""
    events = load_countable_rows(spark, data_dir)
    return summarize_campaign_days(events, AD_CATALOG.load(spark, data_dir))


def compare_with_controls(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run a two-proportion z-test of each ad's user-level CTR against its campaign's control.

    The control is the ad with the most viewers. The test compares users rather than impressions,
    because one user's impressions aren't independent.
    """
    audiences = count_audiences(events).join(
        catalog.filter("campaign_id IS NOT NULL"), "ad_id"
    )
    campaign_ads = materialize(audiences, "campaign-ads")
    controls = campaign_ads.groupBy("campaign_id").agg(
        F.expr(
            "min_by(struct(ad_id, viewers, clickers), struct(-viewers, ad_id)) AS control"
        )
    )
    standard_error = "sqrt(pooled * (1 - pooled) * (1 / viewers + 1 / control.viewers))"
    return (
        campaign_ads.join(controls, "campaign_id")
        .filter("ad_id != control.ad_id")
        .selectExpr(
            "*",
            "clickers / viewers AS user_ctr",
            "control.clickers / control.viewers AS control_ctr",
            "(clickers + control.clickers) / (viewers + control.viewers) AS pooled",
        )
        .selectExpr(
            "ad_id",
            "campaign_id",
            "control.ad_id AS control_ad",
            "viewers",
            "clickers",
            "user_ctr",
            "control_ctr",
            f"try_divide(user_ctr - control_ctr, {standard_error}) AS z",
        )
        .withColumn("significant", (F.abs("z") > SIGNIFICANT_Z).eqNullSafe(True))
    )


def campaign_ad_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each ad in the event history against its campaign's control ad."""
    events = load_events(spark, data_dir)
    return compare_with_controls(events, AD_CATALOG.load(spark, data_dir))
