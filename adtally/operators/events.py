"""Convert wire records and history rows to events, and encode events as wire records.

An *event* is ``(seq, user_id, ad_id, is_click, ts)``. A *signal* is ``(seq, ad_id, clicked, ts)``:
``clicked`` is false for an impression and true for a match. Ids are strings and are compared
exactly, so ``7``, ``07`` and the empty string are three different ads.

Redelivery produces exact duplicates of events and signals. They are not removed up front because
most operators can deduplicate in a shuffle they already need. Any function that takes ``events``
or ``signals`` counts duplicates once; one that takes ``rows`` counts every delivery.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.wire import (
    SEPARATOR,
    extract_ad_id,
    encode_payload,
    is_malformed,
    extract_user_id,
)
from adtally.sources.topics import CLICKS_TOPIC, IMPRESSIONS_TOPIC

IMPRESSION = "impression"
CLICK = "click"

EVENT_COLUMNS = ("seq", "user_id", "ad_id", "is_click", "ts")

# Sort keys that define a total order on events. The two topics have independent sequence numbers,
# so TOPIC_ORDER breaks timestamp ties by sorting impressions before clicks.
HISTORY_ORDER = ("ts", "seq")
TOPIC_ORDER = ("ts", "is_click", "seq")

MalformedPolicy = Literal["drop", "keep", "fail"]


def kind_name() -> Column:
    """Return the event kind as a string column named ``kind``."""
    return F.when(F.col("is_click"), CLICK).otherwise(IMPRESSION).alias("kind")


def has_known_kind() -> Column:
    """Return whether a history row's ``kind`` is exactly ``impression`` or ``click``."""
    return F.expr(f"kind IS NOT NULL AND kind IN ('{IMPRESSION}', '{CLICK}')")


def is_countable() -> Column:
    """Return whether a history row has a known kind and non-null ``ad_id`` and ``ts``."""
    return has_known_kind() & F.expr("ad_id IS NOT NULL AND ts IS NOT NULL")


def is_complete_event() -> Column:
    """Return whether a history row is countable and has a non-null ``user_id``."""
    return is_countable() & F.isnotnull("user_id")


def handle_malformed(records: DataFrame, policy: MalformedPolicy) -> DataFrame:
    """Apply ``policy`` to wire records with no ad id: drop them, keep them, or fail the query."""
    payload = F.col("payload")
    if policy == "drop":
        return records.filter(~is_malformed(payload))
    if policy == "keep":
        return records
    if policy == "fail":
        message = F.format_string(
            "malformed record %s of topic %s, payload bytes: %s",
            "seq",
            "topic",
            F.hex(payload),
        )
        return records.filter(F.assert_true(~is_malformed(payload), message).isNull())
    raise ValueError(
        f"the policy for malformed records is drop, keep or fail, not {policy!r}"
    )


def decode_records(
    records: DataFrame, on_malformed: MalformedPolicy = "drop"
) -> DataFrame:
    """Decode batch or streaming wire records into events.

    Malformed records, if kept, have a null ``ad_id``.
    """
    payload = F.col("payload")
    return handle_malformed(records, on_malformed).select(
        "seq",
        extract_user_id(payload).alias("user_id"),
        extract_ad_id(payload).alias("ad_id"),
        (F.col("topic") == CLICKS_TOPIC).alias("is_click"),
        "ts",
    )


def unpublishable_reason() -> Column:
    """Return the reason a history row would fail an encode/decode round trip, or null if valid."""
    user_id, ad_id = F.col("user_id"), F.col("ad_id")
    return (
        F.when(~has_known_kind(), "unknown_kind")
        .when(user_id.isNull(), "no_user")
        .when(ad_id.isNull() | (ad_id == ""), "no_ad")
        .when(
            user_id.contains(SEPARATOR) | ad_id.contains(SEPARATOR), "separator_in_id"
        )
    )


def encode_events(history: DataFrame) -> DataFrame:
    """Encode the publishable history rows as wire records."""
    return history.filter(unpublishable_reason().isNull()).select(
        "seq",
        F.col("arrived_at").alias("ts"),
        encode_payload("user_id", "ad_id").alias("payload"),
        F.when(F.col("kind") == CLICK, CLICKS_TOPIC)
        .otherwise(IMPRESSIONS_TOPIC)
        .alias("topic"),
    )


def countable_rows(history: DataFrame) -> DataFrame:
    """Return the countable history rows, replacing ``kind`` with ``is_click``.

    Duplicates and rows with a null ``user_id`` are retained.
    """
    return (
        history.filter(is_countable())
        .withColumn("is_click", F.col("kind") == CLICK)
        .drop("kind")
    )


def filter_complete_events(history: DataFrame) -> DataFrame:
    """Return the countable history rows that have a ``user_id``, as events."""
    return countable_rows(history).filter("user_id IS NOT NULL").select(*EVENT_COLUMNS)


def deduplicate_signals(signals: DataFrame) -> DataFrame:
    """Drop signals with a null ``ad_id`` and deduplicate the rest."""
    return signals.filter("ad_id IS NOT NULL").distinct()
