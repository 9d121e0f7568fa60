"""Start streaming queries and stop them on timeout or once the input is drained."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.functions.clock import format_interval
from adtally.operators.skew import known_size
from adtally.session import overridden
from adtally.sources.files import Storage
from adtally.sources.report import print_report, write_report
from adtally.sources.scratch import cached
from adtally.sources.tables import read_with_schema_of
from adtally.sources.versioned import VersionedTable

DEFAULT_RUN_SECONDS = 180
# Allowed lateness in seconds for out-of-order records, e.g. across the partitions of a topic.
DEFAULT_LATENESS = 10
# Versions retained per state table, so that readers of an older version can still finish.
RETAINED_STATE_VERSIONS = 10

_log = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
# Applied unless set on the session. State is kept off-heap because it can include every user.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Also merge sessions before the shuffle, to reduce skew from hot users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local disk, Spark's default manager spawns several processes for each checkpoint file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Run:
    """Stop conditions, trigger interval and other runtime settings for a streaming job."""

    # Timeout in seconds; None runs until the input is drained, or indefinitely.
    seconds: float | None = DEFAULT_RUN_SECONDS
    # Trigger interval in seconds; None processes the data available at startup and stops.
    trigger: float | None = 1
    # Whether to stop as soon as a trigger finds no new data.
    until_drained: bool = False
    # Number of state partitions; None uses the session setting. Fixed after the first run.
    partitions: int | None = None
    # Seconds of event time an idle topic may lag before the job stops waiting for it.
    topic_patience: float = 120


DRAIN = Run(seconds=None, trigger=None)


def _is_drained(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def _await_termination(queries: Sequence[StreamingQuery], run: Run) -> None:
    """Block until a stop condition is met, propagating the exception of any failed query."""
    deadline = float("inf") if run.seconds is None else time.monotonic() + run.seconds
    while time.monotonic() < deadline:
        running = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]
        if all(run.until_drained and _is_drained(query) for query in running):
            return


def _await_batch_commit(query: StreamingQuery) -> None:
    """Wait for the in-flight micro-batch to commit, since stopping the query would interrupt it.

    A busy query may already have started another batch by then. The next run reprocesses it.
    """

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress and progress["batchId"]

    initial_batch_id = get_last_batch_id()
    while not query.awaitTermination(_POLL_SECONDS / 10):
        if (
            not query.status["isTriggerActive"]
            or get_last_batch_id() != initial_batch_id
        ):
            return


def _log_dropped_rows(query: StreamingQuery, output: str) -> None:
    operators = (
        operator for batch in query.recentProgress for operator in batch.stateOperators
    )
    if dropped := sum(operator.numRowsDroppedByWatermark for operator in operators):
        _log.warning(
            "%s: %d rows of the last batches were too late and dropped", output, dropped
        )


def run_queries(
    spark: SparkSession, output: str, run: Run, **writers: DataStreamWriter
) -> None:
    """Run named queries concurrently, each with its own checkpoint under ``output``."""
    defaults = _STATE_DEFAULTS | (
        _LOCAL_DISK_DEFAULTS if Storage(spark, output).is_local else {}
    )
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if run.partitions:
        settings["spark.sql.shuffle.partitions"] = run.partitions
    trigger_options = {"availableNow": True}
    if run.trigger is not None:
        trigger_options = {"processingTime": format_interval(run.trigger)}

    queries = []
    try:
        # Each query copies the session config when it starts.
        with overridden(spark, settings):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{output}/checkpoints/{name}"
                )
                queries.append(writer.trigger(**trigger_options).start())
        _await_termination(queries, run)
        for query in queries:
            _await_batch_commit(query)
            _log_dropped_rows(query, output)
    finally:
        for query in queries:
            query.stop()


def run_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    run: Run,
    mode: str = "append",
    self_contained: bool = False,
) -> None:
    """Call ``batch_handler(batch_df, batch_id)`` for every non-empty micro-batch.

    Spark retries a failed batch with the same id, so ``batch_handler`` should write to versioned
    tables to stay idempotent. Set ``self_contained`` if it sorts only the batch's own rows, which
    lets small batches skip hot key detection.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() runs the stateful operators once and in full, whatever the handler reads.
        with cached(batch_df):
            if row_count := batch_df.count():
                with known_size(row_count if self_contained else None):
                    batch_handler(batch_df, batch_id)
                _log.info("%s: batch %d done, %d rows", output, batch_id, row_count)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    run_queries(stream.sparkSession, output, run, main=writer)


def table_writer(stream: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table exactly once, via the file sink commit log."""
    return (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )


def run_to_table(stream: DataFrame, output: str, name: str, run: Run) -> DataFrame:
    """Append a stream to the table ``name`` under ``output``, and return that table."""
    path = f"{output}/{name}"
    run_queries(stream.sparkSession, output, run, main=table_writer(stream, path))
    return read_with_schema_of(stream, path)


def state_table(spark: SparkSession, path: str, schema: str) -> VersionedTable:
    """Return a state table that each micro-batch rewrites from the previous batch's version."""
    return VersionedTable(spark, path, schema, keep=RETAINED_STATE_VERSIONS)


def write_batch_report(
    rates: DataFrame, output: str, batch_id: int, console: bool
) -> None:
    """Write a batch's report to its directory under ``output/report`` and optionally print it."""
    report_dir = f"{output}/report/batch={batch_id}"
    write_report(rates, report_dir, mode="overwrite")
    if console:
        print_report(rates.sparkSession, report_dir)
