"""Readers for the impression and click topics, as wire records ``(seq, ts, payload, topic)``.

A topic is backed by Kafka or by a directory of Parquet files. All readers return the same schema,
so jobs are independent of the source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.sources.files import Storage
from adtally.sources.tables import CLICK_LOG, IMPRESSION_LOG, MAX_BATCH_BYTES

IMPRESSIONS_TOPIC = "impressions"
CLICKS_TOPIC = "clicks"

# A record's seq packs its Kafka offset into the low bits and its partition into the high bits.
OFFSET_BITS = 48
# Limits the micro-batch size while a job catches up on a backlog after an outage.
MAX_KAFKA_BATCH = 20_000_000


def union_topics(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union two batch or streaming logs into wire records tagged by topic, keeping duplicates."""
    tagged_clicks = clicks.withColumn("topic", F.lit(CLICKS_TOPIC))
    return impressions.withColumn("topic", F.lit(IMPRESSIONS_TOPIC)).unionByName(
        tagged_clicks
    )


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored logs of both topics as a batch DataFrame."""
    return union_topics(
        IMPRESSION_LOG.load(spark, data_dir), CLICK_LOG.load(spark, data_dir)
    )


def stream_folders(
    spark: SparkSession,
    impressions: str,
    clicks: str,
    bookmarks: str | None = None,
    max_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream each topic from its own directory, up to ``max_bytes`` per topic per micro-batch.

    If a ``bookmarks`` directory is given, start from the latest records; see ``skip_backlog``.
    """
    logs = []
    for table, path in ((IMPRESSION_LOG, impressions), (CLICK_LOG, clicks)):
        log = table.stream(spark, path, max_bytes=max_bytes)
        logs.append(
            skip_backlog(log, path, f"{bookmarks}/{table.name}") if bookmarks else log
        )
    return union_topics(*logs)


def skip_backlog(stream: DataFrame, source_dir: str, bookmark_dir: str) -> DataFrame:
    """Filter out the files that were already in ``source_dir`` when the stream first started.

    The first call saves the latest file modification time in ``bookmark_dir``. Later calls reuse
    that cutoff, so files that arrive while a job is down are processed on restart.
    """
    spark = stream.sparkSession
    bookmark_storage = Storage(spark, bookmark_dir)
    if markers := bookmark_storage.find(bookmark_dir, "after=*"):
        cutoff_millis = int(markers[0].rpartition("=")[2])
    else:
        cutoff_millis = Storage(spark, source_dir).last_change_millis(source_dir)
        bookmark_storage.touch(f"{bookmark_dir}/after={cutoff_millis}")
    return stream.filter(
        F.unix_millis("_metadata.file_modification_time") > cutoff_millis
    )


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, **options: str
) -> DataFrame:
    """Stream both topics from Kafka, starting at the latest offsets unless a checkpoint exists.

    Requires the ``spark-sql-kafka`` connector. ``options`` are forwarded to it.
    """
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": f"{IMPRESSIONS_TOPIC},{CLICKS_TOPIC}",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": str(MAX_KAFKA_BATCH),
    }
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**defaults | options).load()
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to wire records."""
    seq = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    return kafka_df.select(
        seq.alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("value").alias("payload"),
        "topic",
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert wire records to unkeyed rows for Spark's Kafka sink."""
    return records.select("topic", F.col("payload").alias("value"))
