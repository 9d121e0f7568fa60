"""Traffic volume and windowed CTR for the impression and click topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import SECOND, period_start
from adtally.functions.rates import event_count_aggs, format_report_line
from adtally.functions.wire import is_malformed
from adtally.operators.events import CLICK, IMPRESSION, decode_records, kind_name
from adtally.operators.timeline import Timeline, last_before
from adtally.operators.windows import Windows, ctr_from_counts, windowed_counts
from adtally.sources.scratch import materialize
from adtally.sources.topics import CLICKS_TOPIC, load_records


def count_records_in_windows(
    records: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Count records per kind, sliding window and ad, with malformed ones under a null ``ad_id``."""
    events = decode_records(records, on_malformed="keep")
    counts = windowed_counts(events, ["is_click", "ad_id"], windows)
    return counts.select(kind_name(), "window_start", "window_end", "ad_id", "records")


def windowed_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic log's records per ad in 60-second windows that slide every 5 seconds."""
    return count_records_in_windows(load_records(spark, data_dir))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Compute windowed CTR and its report ``line`` from ``count_records_in_windows`` output.

    ``counts`` should already be materialized.
    """
    impressions, clicks = (
        counts.filter(F.isnotnull("ad_id") & (F.col("kind") == kind))
        for kind in (IMPRESSION, CLICK)
    )
    return ctr_from_counts(impressions, clicks).select("*", format_report_line())


def windowed_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the windowed streaming job's expected output in batch from the topic logs."""
    counts = materialize(windowed_counts_by_kind(spark, data_dir), "windowed-counts")
    return report_from_counts(counts)


def count_arrivals(records: DataFrame) -> DataFrame:
    """Compute the traffic volume of each non-empty second and the ``idle_seconds`` before it."""
    payload = F.col("payload")
    counts_per_second = (
        records.withColumn("is_click", F.col("topic") == CLICKS_TOPIC)
        .groupBy(period_start("ts", SECOND).alias("batch_start"))
        .agg(
            *event_count_aggs(),
            F.count_if(is_malformed(payload)).alias("malformed"),
            F.sum(F.zeroifnull(F.length(payload))).alias("n_bytes"),
        )
    )
    timeline = Timeline.of(
        materialize(counts_per_second, "seconds"), [], ["batch_start"]
    )
    return (
        timeline.annotate(previous=last_before(F.unix_seconds("batch_start")))
        .withColumn("idle_seconds", F.expr("unix_seconds(batch_start) - previous - 1"))
        .drop("previous")
    )


def arrival_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the topic logs as the one-second micro-batches a streaming job would receive."""
    return count_arrivals(load_records(spark, data_dir))
