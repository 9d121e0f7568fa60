"""Tests for how the jobs configure Spark's Kafka connector. No broker is required."""

from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from adtally.sources.tables import AD_EVENTS
from adtally.sources.topics import stream_kafka
from adtally.streaming import transport
from tests.results import collect_sorted_rows


def record_calls(monkeypatch, builder):
    recorded = {}
    monkeypatch.setattr(
        builder, "format", lambda self, name: recorded.update({name: True}) or self
    )
    monkeypatch.setattr(
        builder, "options", lambda self, **options: recorded.update(options) or self
    )
    monkeypatch.setattr(
        builder, "option", lambda self, *pair: recorded.update([pair]) or self
    )
    return recorded


def test_reads_both_topics_from_latest_offsets_in_bounded_batches(spark, monkeypatch):
    recorded = record_calls(monkeypatch, DataStreamReader)
    columns = "1 partition, 5L offset, timestamp(0) timestamp, binary('u,A') value, 'clicks' topic"
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: spark.sql(f"SELECT {columns}")
    )
    records_df = stream_kafka(spark, "broker:9092", failOnDataLoss="false")
    assert collect_sorted_rows(records_df) == [(2**48 + 5, 0, b"u,A", "clicks")]
    assert recorded == {
        "kafka": True,
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "impressions,clicks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "20000000",
        "failOnDataLoss": "false",
    }


def test_publishes_events_by_topic_without_message_key(spark, tmp_path, monkeypatch):
    history_df = AD_EVENTS.stream(spark, str(tmp_path))
    writers = {}
    recorded = record_calls(monkeypatch, DataStreamWriter)
    monkeypatch.setattr(
        transport, "run_queries", lambda *_, **kwargs: writers.update(kwargs)
    )
    transport.run_kafka_publisher(history_df, "out", "broker:9092")
    assert recorded["kafka"] and recorded["kafka.bootstrap.servers"] == "broker:9092"
    assert writers["kafka"]._df.dtypes == [("topic", "string"), ("value", "binary")]
