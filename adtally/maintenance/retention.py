"""Event retention: keep raw events for a few days and daily counts indefinitely.

Raw rows are partitioned by load and event date, so expiry drops whole partitions without rewriting
data. Each load rolls expired rows up into the summaries table, which contains no user ids.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.functions.rates import event_count_aggs, sum_aggs
from adtally.maintenance.ledger import version_to_epoch_day, iter_pending_loads
from adtally.operators.events import countable_rows
from adtally.sources.files import Storage
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import AD_EVENTS
from adtally.sources.versioned import VersionedTable

RETAINED_DAYS = 3

_RAW_SCHEMA = (
    "seq BIGINT, user_id STRING, ad_id STRING, is_click BOOLEAN, ts TIMESTAMP, "
    "arrived_at TIMESTAMP, event_day INT"
)
_SUMMARY_SCHEMA = (
    "ad_id STRING, event_day INT, impressions BIGINT, clicks BIGINT, folded_on DATE"
)

_log = logging.getLogger(__name__)


def _daily_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("ad_id", "event_day").agg(*event_count_aggs())


class RetainedHistory:
    """Raw events in ``path/events`` and their daily rollups in ``path/summaries``.

    ``days`` is the retention period and must not change after the first load.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = RETAINED_DAYS):
        self._path = path
        self._days = days
        self._storage = Storage(spark, path)
        self._raw = VersionedTable(spark, f"{path}/events", _RAW_SCHEMA, ["event_day"])
        # Written last, so it acts as the commit marker for each load.
        self._summaries = VersionedTable(spark, f"{path}/summaries", _SUMMARY_SCHEMA)

    def load(self, history: DataFrame) -> None:
        """Ingest pending loads, rolling up the rows dated at least ``days`` before each load.

        Expired partitions are deleted immediately, but only if this instance wrote them. Those from
        earlier runs are never read again, and ``expired_folders`` lists them for external cleanup.
        """
        for load in iter_pending_loads(history, self._path, self._summaries.has):
            events = countable_rows(load.rows).withColumn(
                "event_day", F.unix_date(utc_date("ts"))
            )
            is_expired = F.col("event_day") <= load.day - self._days
            rollup = _daily_counts(
                events.unionByName(self.raw_rows()).filter(is_expired)
            )
            self._raw.write(load.version, events.filter(~is_expired))
            rollup_date = F.date_from_unix_date(F.lit(load.day))
            self._summaries.write(
                load.version, rollup.withColumn("folded_on", rollup_date)
            )
            for version in self._raw.written:
                for folder in self.expired_folders(version):
                    self._storage.remove(folder)
        for folder in self.expired_folders():
            _log.warning("%s is folded and due for deletion", folder)

    def expired_folders(self, version: int | str = "*") -> list[str]:
        """List partition folders that are rolled up but not yet deleted, for one load or all."""
        latest_version = self._summaries.latest()
        if latest_version is None:
            return []
        folders = self._storage.find(self._raw.path, f"v={version}/event_day=*")
        cutoff_day = version_to_epoch_day(latest_version) - self._days
        return [
            folder for folder in folders if int(folder.rpartition("=")[2]) <= cutoff_day
        ]

    def raw_rows(self) -> DataFrame:
        """Return the raw rows from committed loads that have not been rolled up yet."""
        latest_version = self._summaries.latest()
        if latest_version is None:
            return self._raw.read([])
        committed = self._raw.read_all(before=latest_version + 1)
        return committed.filter(
            F.col("event_day") > version_to_epoch_day(latest_version) - self._days
        )

    def daily_rates(self) -> DataFrame:
        """Return each ad's daily counts, CTR and rollup dates, combining raw and rolled-up data."""
        raw = _daily_counts(self.raw_rows()).selectExpr(
            "*", "impressions + clicks AS raw_rows"
        )
        return (
            raw.unionByName(self._summaries.read_all(), allowMissingColumns=True)
            .groupBy("ad_id", F.date_from_unix_date("event_day").alias("event_date"))
            .agg(
                *sum_aggs("impressions", "clicks"),
                F.try_divide(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
                F.zeroifnull(F.sum("raw_rows")).alias("raw_rows"),
                F.min("folded_on").alias("first_folded_on"),
                F.max("folded_on").alias("last_folded_on"),
            )
        )


def event_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history as daily loads with three-day raw retention, and return daily CTR."""
    retained = RetainedHistory(spark, scratch_path(spark, "retained"))
    retained.load(AD_EVENTS.load(spark, data_dir))
    return retained.daily_rates()
