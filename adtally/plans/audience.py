"""Ad reach metrics, computed exactly or estimated from HLL sketches or a user sample."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.inputs import load_events
from adtally.operators.audience import count_audiences, user_sketch, viewer_counts
from adtally.operators.cooccurrence import count_shared_users
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import read_or_empty, replace_partitions, create_table

SAMPLE_FRACTION = 0.1
_SAMPLE_BUCKETS = 1_000_000


def measure_reach(events: DataFrame) -> DataFrame:
    """Compute distinct viewers, frequency, clickers and exclusive viewers per ad."""
    viewers = viewer_counts(events)
    ad_counts = viewers.groupBy("ad_id").agg(
        F.sum("impressions").alias("impressions"),
        F.count("*").alias("viewers"),
        F.expr("count_if(clicks > 0) AS clickers"),
        F.expr("count_if(impressions >= 3) AS viewers_3plus"),
    )
    exclusive_counts = (
        viewers.groupBy("user_id")
        .agg(F.count("*").alias("ads"), F.min("ad_id").alias("ad_id"))
        .filter("ads = 1")
        .groupBy("ad_id")
        .agg(F.count("*").alias("exclusive_viewers"))
    )
    return (
        ad_counts.join(exclusive_counts, "ad_id", "left")
        .fillna({"exclusive_viewers": 0})
        .selectExpr(
            "*", "impressions / viewers AS frequency", "clickers / viewers AS user_ctr"
        )
    )


def reach_and_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's exact reach and frequency over the event history."""
    return measure_reach(load_events(spark, data_dir))


def measure_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared viewer count and Jaccard index for each ad pair with a common viewer."""
    pair_counts = materialize(
        count_shared_users(events.filter("NOT is_click")), "shared-viewers"
    )
    ad_reach = pair_counts.filter("ad_a = ad_b").select("ad_a", "shared")
    return (
        pair_counts.filter("ad_a != ad_b")
        .join(ad_reach.toDF("ad_a", "viewers_a"), "ad_a")
        .join(ad_reach.toDF("ad_b", "viewers_b"), "ad_b")
        .selectExpr(
            "ad_a",
            "ad_b",
            "viewers_a",
            "viewers_b",
            "shared AS shared_viewers",
            "shared / (viewers_a + viewers_b - shared) AS jaccard",
        )
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap between ads, where matching by user credits the wrong ad."""
    return measure_overlap(load_events(spark, data_dir))


def upsert_daily_sketches(events: DataFrame, output_path: str) -> DataFrame:
    """Merge the viewers in ``events`` into the stored HLL sketch for each ad and day.

    Returns the full sketch table. The upsert is idempotent and accepts late-arriving events in
    any later call.
    """
    keys = ["ad_id", "event_date"]
    views = events.filter("NOT is_click").withColumn("event_date", utc_date("ts"))
    updates = materialize(
        views.groupBy(*keys).agg(user_sketch().alias("viewers")), "new-sketches"
    )
    affected_dates = [
        row.event_date for row in updates.select("event_date").distinct().collect()
    ]
    existing = read_or_empty(events.sparkSession, output_path, updates.schema)
    merged = (
        updates.unionByName(existing.filter(F.col("event_date").isin(affected_dates)))
        .groupBy(*keys)
        .agg(F.hll_union_agg("viewers").alias("viewers"))
    )
    return replace_partitions(
        merged.hint("rebalance", "event_date"), output_path, "event_date"
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative reach per ad."""
    date_window = Window.partitionBy("ad_id").orderBy(F.unix_date("event_date"))

    def estimate_reach(start: int) -> Column:
        merged = F.hll_union_agg("viewers").over(
            date_window.rangeBetween(start, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged)

    return sketches.select(
        "ad_id",
        "event_date",
        F.hll_sketch_estimate("viewers").alias("daily_reach"),
        estimate_reach(-2).alias("reach_3d"),
        estimate_reach(Window.unboundedPreceding).alias("reach_to_date"),
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the event history and estimate multi-day reach from them alone."""
    events = load_events(spark, data_dir)
    return reach_from_sketches(
        upsert_daily_sketches(events, scratch_path(spark, "reach-sketches"))
    )


def sample_users(events: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Return all events for a ``fraction`` of users, sampled deterministically by user ID hash."""
    # The salt keeps the sample independent of other user ID hashes, such as shard assignment.
    bucket = F.pmod(F.xxhash64(F.lit("user sample"), "user_id"), F.lit(_SAMPLE_BUCKETS))
    return events.filter(bucket < fraction * _SAMPLE_BUCKETS)


def estimate_from_sample(
    events: DataFrame, output_path: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Write a user sample to ``output_path`` and estimate each ad's user-level CTR from it."""
    sample = create_table(sample_users(events, fraction).distinct(), output_path)
    sample_counts = count_audiences(sample).toDF(
        "ad_id", "sampled_viewers", "sampled_clickers"
    )
    served_ads = events.filter("NOT is_click").select("ad_id").distinct()
    return (
        served_ads.join(sample_counts, "ad_id", "left")
        .fillna(0)
        .withColumn("user_ctr", F.try_divide("sampled_clickers", "sampled_viewers"))
    )


def sampled_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's user-level CTR from a deterministic 10% sample of the history's users."""
    events = load_events(spark, data_dir)
    return estimate_from_sample(events, scratch_path(spark, "sampled-events"))
