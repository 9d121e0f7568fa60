"""Micro-batch metrics for the smoothing job: input count, backlog and latency."""

import json
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import to_micros, seconds_between
from adtally.operators.events import decode_records
from adtally.operators.smoothing import DEFAULT_ALPHA
from adtally.sources.files import Storage
from adtally.sources.scratch import scratch_path
from adtally.sources.topics import load_records
from adtally.streaming.matching import with_user_totals
from adtally.streaming.replay import FEED_SECONDS, Replay
from adtally.streaming.runner import Run, run_batches
from adtally.streaming.smoothed import Smoother

# Arrivals are counted in 100 ms buckets.
_STEP_MICROS = 100_000
_LOG_SCHEMA = (
    "batch_id BIGINT, output_at BIGINT, arrivals ARRAY<STRUCT<at: BIGINT, n: BIGINT>>"
)


def read_batch_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return each batch's input event count (``intake``) and arrival-to-output latency.

    ``backlog`` counts the events that had arrived by ``output_at`` but were output in later batches.
    """
    arrivals = (
        spark.read.schema(_LOG_SCHEMA)
        .json(f"{output}/pace")
        .selectExpr(
            "batch_id", "timestamp_micros(output_at) AS output_at", "inline(arrivals)"
        )
        .withColumn("at", F.timestamp_micros("at"))
    )
    latency = seconds_between("at", "output_at")
    batch_metrics = arrivals.groupBy("batch_id", "output_at").agg(
        F.sum("n").alias("intake"),
        (F.sum(latency * F.col("n")) / F.sum("n")).alias("mean_delay_seconds"),
        F.max(latency).alias("max_delay_seconds"),
    )
    # The unpartitioned running sum sees only a few rows per second of runtime, at any traffic level.
    backlog_deltas = batch_metrics.selectExpr(
        "*", "output_at AS at", "-intake AS n"
    ).unionByName(arrivals.select("at", "n"), allowMissingColumns=True)
    return (
        backlog_deltas.withColumn("backlog", F.sum("n").over(Window.orderBy("at")))
        .filter("batch_id IS NOT NULL")
        .drop("at", "n")
    )


def run_smoothing_with_metrics(
    records: DataFrame, output: str, run: Run = Run(), alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run the smoothing job, log metrics to ``output/pace`` and return ``read_batch_metrics``.

    Each record's ``ts`` must be the time it reached its topic, such as a broker timestamp.
    """
    spark = records.sparkSession
    smoother = Smoother(spark, output, alpha, console=False)
    storage = Storage(spark, output)
    storage.make_folder(f"{output}/pace")

    def smooth_and_log(batch: DataFrame, batch_id: int) -> None:
        smoother.match_and_add(batch, batch_id)
        entry = {"batch_id": batch_id, "output_at": to_micros(time.time())}
        buckets = batch.filter("is_event").groupBy(
            F.expr(f"unix_micros(ts) DIV {_STEP_MICROS}")
        )
        counts = buckets.agg(
            F.expr("unix_micros(min(ts)) AS at"), F.expr("count(*) AS n")
        )
        entry["arrivals"] = [row.asDict() for row in counts.select("at", "n").collect()]
        storage.write_text(f"{output}/pace/{batch_id}.json", json.dumps(entry))

    stream = with_user_totals(decode_records(records))
    run_batches(stream, smooth_and_log, output, run, "update", self_contained=True)
    return read_batch_metrics(spark, output)


def benchmark_smoothing(
    records: DataFrame, output: str, feed_seconds: int = FEED_SECONDS
) -> DataFrame:
    """Feed stored records to the job at a constant rate, drain the backlog and return metrics."""
    replay = Replay.of_topics(records.sparkSession)

    def run_job(run: Run) -> DataFrame:
        timestamped = replay.stream().withColumn(
            "ts", F.col("_metadata.file_modification_time")
        )
        return run_smoothing_with_metrics(timestamped, output, run)

    with replay.feeding(records.drop("ts"), feed_seconds):
        run_job(Run(feed_seconds))
    return run_job(replay.run)


def live_pace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the smoothing job on the stored logs with a one-second trigger interval."""
    return benchmark_smoothing(
        load_records(spark, data_dir), scratch_path(spark, "live-pace")
    )
