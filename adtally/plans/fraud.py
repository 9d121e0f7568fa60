"""Invalid traffic detection: click bursts, heavy hitters and coordinated click rings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, to_micros, micros_between, add_seconds
from adtally.functions.rates import event_count_aggs
from adtally.inputs import load_events
from adtally.operators.events import HISTORY_ORDER, has_known_kind
from adtally.operators.overlap import find_linked_groups
from adtally.operators.skew import lookup
from adtally.operators.timeline import (
    Timeline,
    count_in_range,
    last_before,
    build_sweep_timeline,
)
from adtally.sources.scratch import materialize, scratch_path
from adtally.sources.tables import AD_EVENTS, create_table

# A click is part of a burst if its user has at least this many prior clicks within BURST_SECONDS.
BURST_CLICKS = 5
BURST_SECONDS = MINUTE
DOUBLE_CLICK_SECONDS = 2

HEAVY_USER_MIN_SHARE = 0.001
# Number of hash buckets to allocate per possible heavy user.
COUNTERS_PER_HEAVY_USER = 64

# Two users are linked if they clicked the same ad in the same second at least this many times.
RING_MIN_SHARED_SLOTS = 3


def find_invalid_clicks(events: DataFrame) -> DataFrame:
    """Return invalid clicks with a ``reason`` of ``burst`` (which takes precedence) or ``double``.

    Both checks consider all earlier clicks, including those that are themselves invalid.
    """
    clicks = events.filter("is_click").drop("is_click")
    burst_clicks = (
        build_sweep_timeline(
            clicks,
            ["user_id"],
            enters=F.col("ts"),
            leaves=add_seconds("ts", BURST_SECONDS),
        )
        .annotate(recent=count_in_range("enters", "leaves"))
        .filter(f"enters AND recent >= {BURST_CLICKS}")
        .selectExpr(*clicks.columns, "true AS in_burst")
    )
    double_clicks = (
        Timeline.of(clicks, ["user_id", "ad_id"], HISTORY_ORDER)
        .annotate(previous=last_before("ts"))
        .filter(micros_between("previous", "ts") <= to_micros(DOUBLE_CLICK_SECONDS))
        .selectExpr(*clicks.columns, "false AS in_burst")
    )
    reason = F.expr("IF(bool_or(in_burst), 'burst', 'double') AS reason")
    return burst_clicks.unionByName(double_clicks).groupBy(*clicks.columns).agg(reason)


def filter_clicks(events: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid clicks to ``quarantine_path``; report each ad's CTR with and without them."""
    invalid_clicks = create_table(find_invalid_clicks(events), quarantine_path)
    invalid_counts = invalid_clicks.groupBy("ad_id").agg(
        F.expr("count_if(reason = 'burst') AS burst_clicks"),
        F.expr("count_if(reason = 'double') AS double_clicks"),
    )
    return (
        events.select("seq", "ad_id", "is_click")
        .distinct()
        .groupBy("ad_id")
        .agg(*event_count_aggs())
        .join(invalid_counts, "ad_id", "left")
        .fillna(0)
        .withColumn("valid_clicks", F.expr("clicks - burst_clicks - double_clicks"))
        .selectExpr(
            "* EXCEPT (clicks)",
            "try_divide(clicks, impressions) AS raw_ctr",
            "try_divide(valid_clicks, impressions) AS valid_ctr",
        )
    )


def click_burst_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR over the event history with and without double clicks and bursts."""
    return filter_clicks(
        load_events(spark, data_dir), scratch_path(spark, "removed-clicks")
    )


def find_heavy_users(
    history: DataFrame, min_share: float = HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Find users who account for at least ``min_share`` of the rows of an event kind.

    Two passes avoid counting every user. The first counts rows in a fixed number of user hash
    buckets. A heavy user's bucket must also meet the threshold, so the second pass counts only
    the users in those few buckets.
    """
    num_buckets = int(COUNTERS_PER_HEAVY_USER / min_share)
    bucketed_events = history.filter(has_known_kind() & F.isnotnull("user_id")).select(
        "kind",
        "user_id",
        F.pmod(F.xxhash64("user_id"), F.lit(num_buckets)).alias("counter"),
    )
    # At most 1 / min_share buckets per kind can meet the threshold, bounding the broadcast size.
    heavy_buckets = (
        bucketed_events.groupBy("kind", "counter")
        .count()
        .withColumn("kind_rows", F.sum("count").over(Window.partitionBy("kind")))
        .filter(F.expr("count / kind_rows") >= min_share)
    )
    return (
        bucketed_events.join(F.broadcast(heavy_buckets), ["kind", "counter"])
        .groupBy("kind", "user_id")
        .agg(
            F.count("*").alias("estimated_rows"), F.max("kind_rows").alias("kind_rows")
        )
        .filter(F.expr("estimated_rows / kind_rows") >= min_share)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 0.1% of the impressions or clicks in the event history."""
    return find_heavy_users(AD_EVENTS.load(spark, data_dir))


def find_click_rings(
    events: DataFrame, min_shared_slots: int = RING_MIN_SHARED_SLOTS
) -> DataFrame:
    """Find users with repeated synchronized clicks and assign each to a click ring.

    A *slot* is an (ad, second) pair. Users who clicked in at least ``min_shared_slots`` of the
    same slots are linked, and a ring is a connected component of the resulting graph.
    """
    user_slots = materialize(
        events.filter("is_click")
        .groupBy("user_id", "ad_id", F.unix_seconds("ts").alias("second"))
        .agg(F.min("seq").alias("seq")),
        "slot-visits",
    )
    # Use the lowest click seq as the slot ID. Drop single-user slots, which cannot link users.
    slots = (
        user_slots.groupBy("ad_id", "second")
        .agg(F.min("seq").alias("slot"), F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    shared_slots = lookup(user_slots, slots, ["ad_id", "second"], "inner").select(
        "user_id", "slot", "crowd"
    )
    ring_members = find_linked_groups(
        materialize(shared_slots, "shared-slots"), min_shared_slots
    )
    ring_sizes = ring_members.groupBy("group_id").count()
    return lookup(ring_members, ring_sizes, ["group_id"], "inner").selectExpr(
        "user_id", "group_id AS ring_id", "count AS ring_size", "links"
    )


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click rings in the event history."""
    return find_click_rings(load_events(spark, data_dir))
