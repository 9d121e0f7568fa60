"""Replay stored rows as a time-ordered stream to run the streaming jobs on historical data.

Rows are range-partitioned into files, which are fed to a standard file stream source a few at a
time. A bounded stream can be terminated with an *end marker*: a sentinel row with only a far-future
timestamp. It is never counted, and advances every watermark past all open windows.
"""

import math
import re
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.operators.events import decode_records
from adtally.sources.files import Storage
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import WIRE_RECORDS, Table
from adtally.sources.topics import CLICKS_TOPIC, load_records
from adtally.streaming.runner import DRAIN, Run

# About 30,000 years after the epoch.
END_OF_TIME_MICROS = 10**18

DEFAULT_BATCHES = 3
# Minimum rows per file when splitting a micro-batch into several files (at most one per core).
MIN_FILE_ROWS = 5_000
# More micro-batches are used when files would otherwise exceed this many rows.
MAX_FILE_ROWS = 2_000_000
# Maximum number of concurrent file moves.
FILE_MOVE_THREADS = 32
# Number of seconds over which the stored logs are fed to a live run.
FEED_SECONDS = 20


def is_time_marker() -> Column:
    """Match timestamp-only rows such as the end marker. Every data row has a ``seq``."""
    return F.isnull("seq")


def parse_events_and_markers(records: DataFrame) -> DataFrame:
    """Decode a stream of wire records, keeping well-formed events and time markers."""
    return decode_records(records, "keep").filter(
        F.isnotnull("ad_id") | is_time_marker()
    )


def _parse_part_number(file: str) -> int:
    return int(re.search(r"/part-(\d+)[^/]*$", file)[1])


class Replay:
    """Replays rows of ``table`` via a directory, ordered by ``sort_keys`` (time column first)."""

    def __init__(
        self, spark: SparkSession, table: Table, sort_keys: Sequence[Column | str]
    ):
        self._spark = spark
        self._table = table
        self._order = sort_keys
        self.folder = scratch_path(spark, "replay")
        self._storage = Storage(spark, self.folder)
        self._storage.make_folder(self.folder)
        self._files_per_batch = 1
        self._last_delivery_millis = 0

    @classmethod
    def of_topics(cls, spark: SparkSession) -> "Replay":
        """Create a replay of wire records, with impressions before clicks on timestamp ties."""
        return cls(spark, WIRE_RECORDS, ["ts", F.col("topic") == CLICKS_TOPIC, "seq"])

    def publish(
        self, df: DataFrame, batches: int = DEFAULT_BATCHES, end: bool = False
    ) -> "Replay":
        """Publish ``df`` as at least ``batches`` micro-batches, then the end marker if ``end``."""
        row_count = df.count()
        cores = self._spark.sparkContext.defaultParallelism
        self._files_per_batch = max(
            1, min(cores, row_count // (batches * MIN_FILE_ROWS))
        )
        num_files = max(
            batches * self._files_per_batch, math.ceil(row_count / MAX_FILE_ROWS)
        )
        if end:
            df = df.unionByName(self._end_marker(), allowMissingColumns=True)

        # The row ID breaks ties, so even a large run of exact duplicates is split across files.
        with_id = df.withColumn("_row", F.monotonically_increasing_id())
        staged = self._stage(
            with_id.repartitionByRange(num_files, *self._order, "_row").drop("_row")
        )
        for offset in range(0, len(staged), self._files_per_batch):
            self._deliver(staged[offset : offset + self._files_per_batch])
        return self

    @contextmanager
    def feeding(
        self, df: DataFrame, seconds: int, cut_off: float = math.inf
    ) -> Iterator[None]:
        """Deliver an equal, unordered chunk of ``df`` every second while the ``with`` block runs.

        There is no backpressure: each micro-batch reads everything that has arrived so far.
        Chunks scheduled after ``cut_off`` seconds are never delivered.
        """
        num_files = seconds * max(1, math.ceil(df.count() / (seconds * MAX_FILE_ROWS)))
        staged, self._files_per_batch = self._stage(df.repartition(num_files)), None

        def feed() -> None:
            start_time = time.monotonic()
            for second in range(math.ceil(min(seconds, cut_off))):
                time.sleep(max(0.0, start_time + second - time.monotonic()))
                self._deliver(staged[second::seconds])

        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(feed)
            yield
            future.result()

    def end(self) -> None:
        """Publish the end marker."""
        self._deliver(self._stage(self._end_marker()))

    def _end_marker(self) -> DataFrame:
        marker = self._spark.range(0, 1, 1, 1).select(
            timestamp_literal(END_OF_TIME_MICROS)
        )
        return marker.toDF(self._order[0])

    def _stage(self, df: DataFrame) -> list[str]:
        """Write one file per partition and return the paths in partition order."""
        staging_dir = scratch_path(self._spark, "replay-staging")
        df.write.option("maxRecordsPerFile", 0).parquet(staging_dir)
        return sorted(self._storage.find(staging_dir, "part-*"), key=_parse_part_number)

    def _deliver(self, files: Sequence[str]) -> None:
        """Move files to the source directory with increasing mtimes, which set the read order."""
        first_mtime = max(self._last_delivery_millis + 1, time.time_ns() // 1_000_000)
        mtimes = range(first_mtime, first_mtime + len(files))
        targets = [f"{self.folder}/{mtime}.parquet" for mtime in mtimes]
        with ThreadPoolExecutor(FILE_MOVE_THREADS) as pool:
            list(pool.map(self._storage.move, files, targets, mtimes))
        self._last_delivery_millis = mtimes.stop

    def stream(self) -> DataFrame:
        return self._table.stream(self._spark, self.folder, self._files_per_batch)

    @property
    def run(self) -> Run:
        """The run config that drains all published data with the session's state partition count."""
        return DRAIN


def replay_logs(spark: SparkSession, data_dir: str, end: bool = False) -> Replay:
    """Create a replay and publish the stored logs of both topics to it."""
    return Replay.of_topics(spark).publish(load_records(spark, data_dir), end=end)
