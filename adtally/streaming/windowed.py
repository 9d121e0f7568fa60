"""Windowed CTR job: compute each ad's CTR over a one-minute window that slides every 5 seconds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import MICROS_PER_SECOND, timestamp_literal
from adtally.inputs import get_time_range
from adtally.operators.windows import WINDOWED_CTR_SCHEMA, Windows, compute_ctr
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import WIRE_RECORDS
from adtally.sources.topics import load_records, skip_backlog
from adtally.sources.versioned import VersionedTable
from adtally.streaming.holdback import WatermarkStep, run_windowed_aggregation
from adtally.streaming.replay import (
    END_OF_TIME_MICROS,
    FEED_SECONDS,
    Replay,
    replay_logs,
)
from adtally.streaming.runner import (
    DEFAULT_LATENESS,
    DEFAULT_RUN_SECONDS,
    Run,
    write_batch_report,
)

_log = logging.getLogger(__name__)


def run_windowed_ctr(
    records: DataFrame,
    output: str,
    run: Run = Run(),
    windows: Windows = Windows(),
    lateness: float = DEFAULT_LATENESS,
    console: bool = False,
) -> DataFrame:
    """Aggregate wire records and write each window's CTR once, to ``output/windows`` and as text.

    A window closes when both topics are ``lateness`` seconds past its end. A late record still
    counts toward its remaining open windows and is written to ``output/late``. Windows that are
    open when the job stops are finalized by the next run.
    """
    table = VersionedTable(
        records.sparkSession, f"{output}/windows", WINDOWED_CTR_SCHEMA
    )

    def write_windows(closed_windows: DataFrame, step: WatermarkStep) -> None:
        rates = table.write(step.batch_id, compute_ctr(closed_windows))
        write_batch_report(rates, output, step.batch_id, console)

    run_windowed_aggregation(records, output, run, lateness, windows, write_windows)
    return table.read_all()


def windowed_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs and return the CTR for every window."""
    replay = replay_logs(spark, data_dir, end=True)
    return run_windowed_ctr(
        replay.stream(), scratch_path(spark, "windowed-ctr"), replay.run
    )


def windowed_ctr_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed CTR from a job that starts at the latest records and restarts once.

    The first third of the logs' time range is backlog that the job skips. It processes the second
    third, is down while the last third arrives, and then catches up from its checkpoint.
    """
    records = load_records(spark, data_dir)
    ts = F.col("ts")
    min_ts, max_ts = get_time_range(records)
    phase_micros = (max_ts - min_ts) // (3 * MICROS_PER_SECOND) * MICROS_PER_SECOND
    start_ts = timestamp_literal(min_ts + phase_micros)
    stop_ts = timestamp_literal(min_ts + 2 * phase_micros)
    replay = Replay.of_topics(spark)
    output = scratch_path(spark, "windowed-ctr")

    def subscribe() -> DataFrame:
        return skip_backlog(replay.stream(), replay.folder, f"{output}/bookmarks")

    replay.publish(records.filter(ts < start_ts), batches=1)
    subscribe()
    replay.publish(records.filter((ts >= start_ts) & (ts < stop_ts)), batches=1)
    run_windowed_ctr(subscribe(), output, replay.run)
    replay.publish(records.filter(ts >= stop_ts), batches=1, end=True)
    return run_windowed_ctr(subscribe(), output, replay.run)


def with_processing_time(records: DataFrame) -> DataFrame:
    """Replace each wire record's ``ts``, which may be null, with its micro-batch's timestamp.

    Spark checkpoints the batch timestamp, so a retried batch gets the same values. A replay's
    end-of-stream marker keeps its original timestamp.
    """
    end_ts = timestamp_literal(END_OF_TIME_MICROS)
    processing_ts = F.when(F.col("ts") == end_ts, end_ts).otherwise(
        F.current_timestamp()
    )
    return records.withColumn("ts", processing_ts)


def with_heartbeat(records: DataFrame) -> DataFrame:
    """Add a wall-clock heartbeat every second so that windows close while the topics are idle."""
    rate_stream = (
        records.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    heartbeats = rate_stream.select(F.current_timestamp().alias("ts"))
    return records.unionByName(heartbeats, allowMissingColumns=True)


def replay_on_wall_clock(
    records: DataFrame,
    output: str,
    run_seconds: float = DEFAULT_RUN_SECONDS,
    feed_seconds: int = FEED_SECONDS,
) -> DataFrame:
    """Replay stored records at a steady rate through the job, windowing by processing time.

    The run stops when the replay ends or after ``run_seconds``. Either way it drains the records
    that have arrived, closes the open windows and logs how many records it ingested.
    """
    spark = records.sparkSession
    replay = Replay.of_topics(spark)

    def run_job(run: Run) -> DataFrame:
        stream = with_heartbeat(with_processing_time(replay.stream()))
        return run_windowed_ctr(stream, output, run, lateness=0)

    with replay.feeding(records.drop("ts"), feed_seconds, cut_off=run_seconds):
        run_job(Run(min(run_seconds, feed_seconds)))
    ingested_count = WIRE_RECORDS.read(spark, replay.folder).count()
    total_count = records.count()
    level = logging.INFO if ingested_count == total_count else logging.WARNING
    _log.log(level, "%s: took in %d of %d records", output, ingested_count, total_count)
    replay.end()
    return run_job(replay.run)


def wall_clock_ctr_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs' payloads for up to 180 seconds and return CTR by processing-time window."""
    return replay_on_wall_clock(
        load_records(spark, data_dir), scratch_path(spark, "wall-clock")
    )
