"""Match events by user and convert the matches to signals.

Under the *seen-before* rule, an event is a match if its user has any earlier event of either kind,
so a click that arrives before its impression still counts. This rule assumes a new user id per
impression: a returning user's next impression would also count as a click. Use the *opposite-kind*
rule for traffic with returning users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.events import EVENT_COLUMNS, HISTORY_ORDER
from adtally.operators.timeline import Timeline, sum_before


def match_seen_users(
    events: DataFrame,
    order_by: Sequence[str] = HISTORY_ORDER,
    known_users: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate events and replace ``user_id`` with a ``matched`` flag (seen-before rule).

    Users in ``known_users`` are treated as seen before the first event.
    """
    user_activity = events.selectExpr(*EVENT_COLUMNS, "true AS is_event")
    if known_users is not None:
        placeholders = (
            "0 AS seq",
            "false AS is_click",
            "timestamp(0) AS ts",
            "false AS is_event",
        )
        seed_rows = known_users.selectExpr("user_id", *placeholders)
        user_activity = user_activity.unionByName(seed_rows, allowMissingColumns=True)
    return (
        Timeline.of(user_activity, ["user_id"], ["is_event", *order_by])
        .annotate(earlier=sum_before(F.lit(1)))
        .filter("is_event")
        .selectExpr("seq", "ad_id", "is_click", "ts", "earlier > 0 AS matched")
    )


def to_signals(matched_events: DataFrame) -> DataFrame:
    """Emit a signal per impression (``clicked`` false) and per matched event (``clicked`` true)."""
    return (
        matched_events.selectExpr("*", "explode(array(false, true)) AS clicked")
        .filter("IF(clicked, matched, NOT is_click)")
        .drop("matched")
    )


def opposite_kind_signals(events: DataFrame) -> DataFrame:
    """Build signals using the opposite-kind rule.

    Each user and ad with both event kinds yields one match, at the later of the first impression
    and the first click.
    """
    sort_key = F.struct(*HISTORY_ORDER)
    is_click = F.col("is_click")
    matches = (
        events.groupBy("user_id", "ad_id")
        .agg(
            F.min(F.when(~is_click, sort_key)).alias("shown"),
            F.min(F.when(is_click, sort_key)).alias("answered"),
        )
        .filter("shown IS NOT NULL AND answered IS NOT NULL")
        .withColumn("later", F.greatest("shown", "answered"))
        .select("later.seq", F.lit(True).alias("clicked"), "ad_id", "later.ts")
    )
    impressions = events.filter(~is_click).select("seq", "ad_id", "ts").distinct()
    return matches.unionByName(impressions.withColumn("clicked", F.lit(False)))
