"""Tests for decoding and encoding wire-format records. The corrupt payloads are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.functions.rates import format_report_line
from adtally.operators.events import decode_records, encode_events
from adtally.plans.quality import find_invalid_records
from adtally.sources.topics import from_kafka_rows, union_topics, to_kafka_rows
from tests import traffic
from tests.results import collect_sorted_rows

RANDOM_PAYLOADS = st.lists(st.sampled_from(b",,,a\x80\xa0\xc2\xe2\xed\xf0\xff")).map(
    bytes
)


def records(spark, payloads):
    click_log = traffic.create_dataframe(
        spark, "click_log", [(seq, 0, p) for seq, p in enumerate(payloads)]
    )
    return union_topics(click_log.limit(0), click_log)


def fields(spark, payloads, policy="keep"):
    events = decode_records(records(spark, payloads), policy)
    return [
        row[1:] for row in collect_sorted_rows(events.select("seq", "user_id", "ad_id"))
    ]


def test_fields_are_parsed_verbatim(spark):
    cases = {
        b"u,3": ("u", "3"),
        b"u,3,x": ("u", "3"),
        b"u, 3": ("u", " 3"),
        b",3": ("", "3"),
        b"u,,x": ("u", ""),
        b"u,\n": ("u", "\n"),
        b"u,": ("u", None),
        b"u": ("u", None),
        b"": ("", None),
        None: (None, None),
    }
    assert fields(spark, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(RANDOM_PAYLOADS, min_size=40))
def test_splitting_bytes_matches_splitting_decoded_text(spark, payloads):
    texts = [payload.decode("utf-8", "replace") for payload in payloads]
    assert fields(spark, payloads) == [
        (*text.rstrip(",").split(","), None)[:2] for text in texts
    ]


def test_malformed_record_policies(spark):
    payloads = [b"u,3", b"cut off", b",3"]
    assert fields(spark, payloads, "drop") == [("u", "3"), ("", "3")]
    assert fields(spark, payloads[:1], "fail") == [("u", "3")]
    warnings = find_invalid_records(records(spark, payloads), "drop")
    assert collect_sorted_rows(warnings.select("fault")) == [("empty_user",)]
    with pytest.raises(PySparkException, match="malformed record 1 of topic clicks"):
        find_invalid_records(records(spark, payloads), "fail").count()
    with pytest.raises(ValueError, match="drop, keep or fail"):
        fields(spark, payloads, "ignore")


def test_encode_decode_round_trip_preserves_ids(spark):
    ids = ["u", "", " ", "é\U0001f600", "line\n", "a,b", None]
    rows = traffic.history([(user, ad, "click", 0) for user in ids for ad in ids])
    decoded = decode_records(
        encode_events(traffic.create_dataframe(spark, "ad_events", rows)), "fail"
    )
    assert collect_sorted_rows(decoded.select("seq", "user_id", "ad_id")) == [
        row[:3]
        for row in rows
        if row[1] in ids[:5] and row[2] in ids[:5] and row[2] != ""
    ]


def test_kafka_rows_round_trip_through_wire_records(spark):
    kafka_rows = spark.createDataFrame(
        [("clicks", 0, 5, b"u,1"), ("clicks", 1, 5, b"v,2")],
        "topic STRING, partition INT, offset BIGINT, value BINARY",
    ).withColumn("timestamp", F.timestamp_micros(F.lit(9)))
    assert collect_sorted_rows(decode_records(from_kafka_rows(kafka_rows))) == [
        (5, "u", "1", True, 9),
        (2**48 + 5, "v", "2", True, 9),
    ]
    assert collect_sorted_rows(
        to_kafka_rows(from_kafka_rows(kafka_rows))
    ) == collect_sorted_rows(kafka_rows.select("topic", "value"))


def test_format_report_line(spark):
    rates = spark.createDataFrame(
        [("3", 0.25), ("7", None)], "ad_id STRING, ctr DOUBLE"
    )
    assert collect_sorted_rows(rates.select(format_report_line())) == [
        ("Ad: 3 Clickthrough: 0.25",),
        ("Ad: 7 Clickthrough: null",),
    ]
