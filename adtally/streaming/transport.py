"""Move events between tables and topics, quarantining invalid records instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.functions.wire import is_malformed
from adtally.operators.events import (
    decode_records,
    encode_events,
    kind_name,
    unpublishable_reason,
)
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import (
    AD_EVENTS,
    CLICK_LOG,
    IMPRESSION_LOG,
    read_with_schema_of,
)
from adtally.sources.topics import stream_folders, to_kafka_rows
from adtally.streaming.runner import DRAIN, Run, run_queries, table_writer


def _find_unpublishable_rows(history: DataFrame) -> DataFrame:
    return history.withColumn("reason", unpublishable_reason()).filter(
        "reason IS NOT NULL"
    )


def run_publisher(history: DataFrame, output: str, run: Run = Run()) -> DataFrame:
    """Publish a stream of history rows exactly once to ``output/topics``, partitioned by topic.

    Rows whose ids wouldn't round-trip through encoding go to ``output/rejected`` with a reason.
    """
    records = encode_events(history)
    topics_path = f"{output}/topics"
    run_queries(
        history.sparkSession,
        output,
        run,
        topics=table_writer(records, topics_path, "topic"),
        rejected=table_writer(_find_unpublishable_rows(history), f"{output}/rejected"),
    )
    return read_with_schema_of(records, topics_path)


def run_kafka_publisher(
    history: DataFrame, output: str, bootstrap_servers: str, run: Run = Run()
) -> None:
    """Like ``run_publisher``, but publish to Kafka topics with at-least-once delivery."""
    kafka_writer = to_kafka_rows(encode_events(history)).writeStream.format("kafka")
    run_queries(
        history.sparkSession,
        output,
        run,
        kafka=kafka_writer.option("kafka.bootstrap.servers", bootstrap_servers),
        rejected=table_writer(_find_unpublishable_rows(history), f"{output}/rejected"),
    )


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored event history and return the resulting topic messages."""
    history = AD_EVENTS.stream(spark, AD_EVENTS.path_in(data_dir), max_bytes=None)
    return run_publisher(history, scratch_path(spark, "published"), DRAIN).selectExpr(
        "topic", "seq", "string(payload) AS message", "length(payload) AS n_bytes"
    )


def run_landing(records: DataFrame, output: str, run: Run = Run()) -> DataFrame:
    """Decode wire records and write them exactly once to ``output/events``, partitioned by date.

    Malformed records go to ``output/quarantine`` with their raw payloads intact.
    """
    events = decode_records(records).select(
        kind_name(), "seq", "user_id", "ad_id", "ts", utc_date("ts").alias("event_date")
    )
    malformed = records.filter(is_malformed(F.col("payload")))
    run_queries(
        records.sparkSession,
        output,
        run,
        events=table_writer(events, f"{output}/events", "event_date"),
        quarantine=table_writer(malformed, f"{output}/quarantine"),
    )
    return read_with_schema_of(events, f"{output}/events")


def topics_to_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored impression and click logs and return the resulting event table."""
    log_paths = (table.path_in(data_dir) for table in (IMPRESSION_LOG, CLICK_LOG))
    # Ingestion has no aggregation, so a batch of any size parallelizes across the cluster.
    records = stream_folders(spark, *log_paths, max_bytes=None)
    return run_landing(records, scratch_path(spark, "landed"), DRAIN)
