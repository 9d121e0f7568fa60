"""Attribute clicks to impressions of the same user and ad without a join.

A join would pair every impression of a high-volume user with every click. These operators scan
the ordered events of each user and ad instead, so their cost is linear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import MINUTE, to_micros, micros_between, add_seconds
from adtally.operators.events import EVENT_COLUMNS, TOPIC_ORDER
from adtally.operators.timeline import (
    Timeline,
    first_after,
    count_in_range,
    last_before,
    sum_before,
    build_sweep_timeline,
)

# Maximum number of seconds between an impression and the click attributed to it.
ATTRIBUTION_WINDOW = 30 * MINUTE

_USER_AD_KEY = ("user_id", "ad_id")


def event_outcomes(events: DataFrame, window: int = ATTRIBUTION_WINDOW) -> DataFrame:
    """Add ``clicked``, ``clicked_at`` and ``exposure``, which are only meaningful for impressions.

    An impression is clicked if the next event for its user and ad is a click within ``window``
    seconds, so each click is attributed at most once. ``exposure`` is the 1-based running count
    of the user's impressions of the ad.
    """
    is_impression = ~F.col("is_click")
    annotated = Timeline.of(events, _USER_AD_KEY, TOPIC_ORDER).annotate(
        next_ts=first_after("ts"),
        next_is_click=first_after("is_click"),
        seen_before=sum_before(is_impression.cast("int")),
    )
    within_window = micros_between("ts", "next_ts") <= to_micros(window)
    is_attributed = is_impression & F.col("next_is_click") & within_window
    return annotated.select(
        *EVENT_COLUMNS,
        is_attributed.eqNullSafe(True).alias("clicked"),
        F.when(is_attributed, F.col("next_ts")).alias("clicked_at"),
        (F.col("seen_before") + 1).alias("exposure"),
    )


def impression_outcomes(
    events: DataFrame, window: int = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return ``event_outcomes`` filtered to impressions."""
    return event_outcomes(events, window).filter("NOT is_click")


def find_neighbouring_impressions(events: DataFrame) -> DataFrame:
    """Return each click with its previous and next impressions as ``(ts, seq)`` structs.

    ``before`` is the latest impression at or before the click's timestamp, and ``after`` is the
    earliest one after it. Either is null if there is no such impression.
    """
    impression = F.when(~F.col("is_click"), F.struct("ts", "seq"))
    return (
        Timeline.of(events, _USER_AD_KEY, TOPIC_ORDER)
        .annotate(before=last_before(impression), after=first_after(impression))
        .filter("is_click")
    )


def click_delays(events: DataFrame, window: int = ATTRIBUTION_WINDOW) -> DataFrame:
    """Return ``ad_id``, ``ts`` and ``delay_micros`` for clicks within the attribution window."""
    return (
        find_neighbouring_impressions(events)
        .select("ad_id", "ts", micros_between("before.ts", "ts").alias("delay_micros"))
        .filter(F.col("delay_micros") <= to_micros(window))
    )


def count_nearby_clicks(
    events: DataFrame, seconds_before: float, seconds_after: float
) -> DataFrame:
    """Return each impression with the count of ``clicks`` in range and their ``first_click_seq``.

    The range extends from ``seconds_before`` the impression to ``seconds_after`` it, inclusive.
    A click may be counted for several impressions.
    """
    is_click = F.col("is_click")
    timeline = build_sweep_timeline(
        events,
        _USER_AD_KEY,
        enters=F.when(is_click, add_seconds("ts", -seconds_after)),
        asks=F.when(~is_click, F.col("ts")),
        leaves=F.when(is_click, add_seconds("ts", seconds_before)),
    )
    # Clicks leave the range in FIFO order, so the next to leave is the earliest one in range.
    annotated = timeline.annotate(
        clicks=count_in_range("enters", "leaves"),
        next_to_leave=first_after(F.when(F.col("leaves"), F.col("seq"))),
    )
    return annotated.filter("asks").selectExpr(
        "seq",
        *_USER_AD_KEY,
        "ts",
        "clicks",
        "IF(clicks > 0, next_to_leave, NULL) AS first_click_seq",
    )
