"""Match signals from the event history and a breakdown of matches by cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.rates import event_count_aggs
from adtally.inputs import load_events
from adtally.operators.bloom import BloomSpec, match_with_bloom
from adtally.operators.events import HISTORY_ORDER, kind_name
from adtally.operators.matching import (
    match_seen_users,
    opposite_kind_signals,
    to_signals,
)
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import KNOWN_USERS, create_table


def write_signals(
    events: DataFrame, output_path: str, known_users: DataFrame | None = None
) -> DataFrame:
    """Write the seen-before signals of ``events`` as a table that the smoothing jobs can read."""
    signals = to_signals(match_seen_users(events, HISTORY_ORDER, known_users))
    return create_table(signals.select("seq", "clicked", "ad_id", "ts"), output_path)


def match_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seen-before signals from the event history, seeded with users from earlier runs."""
    events = load_events(spark, data_dir)
    known_users = KNOWN_USERS.load(spark, data_dir)
    return write_signals(events, scratch_path(spark, "signals"), known_users)


def match_opposite_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate signals with one match per (user, ad) that has both an impression and a click."""
    return opposite_kind_signals(load_events(spark, data_dir))


def match_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events from previously seen users, using a Bloom filter sized for the event history."""
    events = load_events(spark, data_dir)
    matched = match_with_bloom(
        events.distinct(), BloomSpec().fitted_to(events), HISTORY_ORDER
    )
    return matched.select("seq", "ad_id", kind_name(), "matched")


def explain_matches(events: DataFrame) -> DataFrame:
    """Split each ad's seen-before matches into impression-click pairs, repeats and cross-ad ones.

    The causes are derived from counts. Among a user's events for an ad, all but the first of each
    kind are repeats, and the first of the second kind completes the pair. The earliest event is a
    cross-ad match, unless it is the user's first event overall.
    """
    ad_counts = (
        events.drop("ts")
        .distinct()
        .groupBy("user_id", "ad_id")
        .agg(*event_count_aggs())
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("users"),
            F.expr("count_if(impressions > 0 AND clicks > 0) AS paired"),
            F.expr("sum(greatest(impressions - 1, 0)) AS repeat_impressions"),
            F.expr("sum(greatest(clicks - 1, 0)) AS repeat_clicks"),
        )
    )
    new_user_counts = (
        events.groupBy("user_id")
        .agg(F.min_by("ad_id", F.struct(*HISTORY_ORDER)).alias("ad_id"))
        .groupBy("ad_id")
        .agg(F.count("*").alias("newcomers"))
    )
    cause_columns = ("paired", "repeat_impressions", "repeat_clicks", "other_ad")
    return (
        ad_counts.join(new_user_counts, "ad_id", "left")
        .withColumn("other_ad", F.col("users") - F.zeroifnull("newcomers"))
        .selectExpr("ad_id", f"{' + '.join(cause_columns)} AS matches", *cause_columns)
    )


def match_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the seen-before matches in the event history by cause."""
    return explain_matches(load_events(spark, data_dir))
