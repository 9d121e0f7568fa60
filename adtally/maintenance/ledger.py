"""Split the event history into incremental loads and track which ones a table has committed.

A load holds the rows that arrived on one UTC date or, if a job runs before the date is over, since
its last run. The write-ahead ledger records each load's arrival range and row count before it is
applied, so an interrupted load is retried with the same rows and new rows in a committed range are
detected.
"""

from collections.abc import Callable, Iterator
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import (
    DAY,
    timestamp_literal,
    to_micros,
    period_number,
    utc_date,
)
from adtally.sources.files import Storage
from adtally.sources.scratch import scratch_path

_MIN_SENTINEL = -(2**62)


class LedgerEntry(NamedTuple):
    # The load's latest arrival time in epoch microseconds, used as its table version.
    version: int
    rows: int

    @property
    def day(self) -> int:
        return version_to_epoch_day(self.version)


class Load(NamedTuple):
    version: int
    rows: DataFrame
    # Distinct UTC dates of the rows by event time, not arrival time.
    event_dates: list[date]

    @property
    def day(self) -> int:
        return version_to_epoch_day(self.version)


def version_to_epoch_day(version: int) -> int:
    """Convert a load version to its date, in days since the epoch."""
    return version // to_micros(DAY)


def _is_replay_of_loads(batch: LedgerEntry, entries: list[LedgerEntry]) -> bool:
    """Return whether ``batch`` matches consecutive same-day loads in last version and row count."""
    same_day = [
        entry
        for entry in entries
        if entry.day == batch.day and entry.version <= batch.version
    ]
    cumulative_counts = accumulate(entry.rows for entry in reversed(same_day))
    return batch.rows in cumulative_counts and same_day[-1].version == batch.version


def iter_pending_loads(
    history: DataFrame, path: str, is_committed: Callable[[int], bool]
) -> Iterator[Load]:
    """Yield the loads in ``history`` not yet committed to the table at ``path``, oldest first.

    Raises ``ValueError`` if the rows in a recorded load's range don't match the ledger.
    """
    spark = history.sparkSession
    ledger_path = f"{path}/_ledger"
    storage = Storage(spark, ledger_path)
    marker_names = (
        marker.rpartition("/")[2] for marker in storage.find(ledger_path, "*_*")
    )
    entries = sorted(LedgerEntry(*map(int, name.split("_"))) for name in marker_names)
    interrupted = (
        entries.pop() if entries and not is_committed(entries[-1].version) else None
    )
    committed_watermark = entries[-1].version if entries else _MIN_SENTINEL
    started_watermark = interrupted.version if interrupted else committed_watermark

    arrival = F.unix_micros("arrived_at")
    day = period_number("arrived_at", DAY)
    batch_stats = history.groupBy(
        day, arrival <= committed_watermark, arrival <= started_watermark
    ).agg(F.max(arrival), F.count("*"), F.collect_set(utc_date("ts")))
    event_dates_by_batch = {
        LedgerEntry(*row[3:5]): row[5] for row in batch_stats.collect()
    }
    for batch in event_dates_by_batch:
        if batch.version <= committed_watermark and not _is_replay_of_loads(
            batch, entries
        ):
            raise ValueError(
                f"{path} has loads later than unknown rows of epoch day {batch.day}"
            )
    pending = sorted(
        batch for batch in event_dates_by_batch if batch.version > committed_watermark
    )
    if interrupted and pending[:1] != [interrupted]:
        raise ValueError(
            f"{path} first needs the same rows of epoch day {interrupted.day} again"
        )
    if not pending:
        return

    # Partition new rows by arrival date in one pass, so each load scans only its own partition.
    staging_path = scratch_path(spark, "loads")
    new_rows = history.filter(
        F.col("arrived_at") > timestamp_literal(committed_watermark)
    ).withColumn("day", day)
    new_rows.write.partitionBy("day").parquet(staging_path)
    for batch in pending:
        storage.touch(f"{ledger_path}/{batch.version}_{batch.rows}")
        day_rows = spark.read.schema(history.schema).parquet(
            f"{staging_path}/day={batch.day}"
        )
        in_range = F.col("arrived_at").between(
            timestamp_literal(committed_watermark + 1), timestamp_literal(batch.version)
        )
        yield Load(
            batch.version, day_rows.filter(in_range), event_dates_by_batch[batch]
        )
        committed_watermark = batch.version
