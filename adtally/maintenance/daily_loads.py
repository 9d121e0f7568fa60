"""Incremental daily loads, where a load is the set of rows that arrived on one UTC date.

Tables are append-only, with one version per load, so late events are cheap to handle and a crash
leaves no partially merged state. Rows that are already loaded are skipped, and a partially loaded
date is completed by the next run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR, utc_date
from adtally.functions.rates import count_ctr
from adtally.maintenance.ledger import iter_pending_loads
from adtally.operators.events import countable_rows, is_complete_event
from adtally.operators.windows import count_by_period
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import AD_EVENTS
from adtally.sources.versioned import VersionedTable

# Rows that match on these columns are duplicates of one event, regardless of seq.
EVENT_DEDUP_KEY = ("user_id", "ad_id", "kind", "ts")

_COMPACTED_SCHEMA = (
    f"{AD_EVENTS.schema}, copies BIGINT, is_new BOOLEAN, event_date DATE"
)
_HOURLY_SCHEMA = (
    "ad_id STRING, hour_start TIMESTAMP, load_date DATE, version INT, "
    "impressions BIGINT, clicks BIGINT, event_date DATE"
)


def compact_events(history: DataFrame, path: str) -> DataFrame:
    """Merge pending loads into a deduplicated event table, and return that table.

    An event keeps the ``seq`` and ``arrived_at`` of its first delivery, and ``copies`` counts all
    deliveries. Duplicates of a stored event are appended as count deltas, which are summed on read.
    Incomplete events are written to ``path/quarantine``.
    """
    spark = history.sparkSession
    table = VersionedTable(
        spark, f"{path}/events", _COMPACTED_SCHEMA, ["is_new", "event_date"]
    )
    quarantine = VersionedTable(spark, f"{path}/quarantine", AD_EVENTS.schema)
    is_complete = is_complete_event()

    # The quarantine table is written last, so it acts as the commit marker for each load.
    for load in iter_pending_loads(history, path, quarantine.has):
        existing = (
            table.read_all(before=load.version)
            .filter(F.col("is_new") & F.col("event_date").isin(load.event_dates))
            .select(*EVENT_DEDUP_KEY, F.col("seq").alias("stored_seq"))
        )
        merged = (
            load.rows.filter(is_complete)
            .groupBy(*EVENT_DEDUP_KEY)
            .agg(
                F.min(F.struct("arrived_at", "seq")).alias("first"),
                F.count("*").alias("copies"),
            )
            .join(existing, list(EVENT_DEDUP_KEY), "left")
            .selectExpr("*", "first.arrived_at", "nvl(stored_seq, first.seq) AS seq")
            .withColumns(
                {"is_new": F.isnull("stored_seq"), "event_date": utc_date("ts")}
            )
        )
        table.write(load.version, merged)
        quarantine.write(load.version, load.rows.filter(~is_complete))

    rows = table.read_all()
    deltas = (
        rows.filter("NOT is_new")
        .groupBy("seq")
        .agg(F.sum("copies").alias("later_copies"))
    )
    return (
        rows.filter("is_new")
        .join(deltas, "seq", "left")
        .selectExpr(*quarantine.columns, "copies + zeroifnull(later_copies) AS copies")
    )


def compact_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event history through incremental daily loads."""
    return compact_events(
        AD_EVENTS.load(spark, data_dir), scratch_path(spark, "compacted")
    )


def restate_hours(history: DataFrame, path: str) -> DataFrame:
    """Merge pending loads into the hourly CTR table, and return all versions of every hour.

    A load with late-arriving rows for an hour appends a new ``version`` with the updated totals.
    Superseded versions are retained so that any report can be reproduced as first published.
    """
    table = VersionedTable(history.sparkSession, path, _HOURLY_SCHEMA, ["event_date"])
    key_cols = ["ad_id", "hour_start"]
    cumulative_cols = ("version", "impressions", "clicks")

    for load in iter_pending_loads(history, path, table.has):
        # These columns never decrease, so their maxima are the latest version's values.
        previous_totals = (
            table.read_all(before=load.version)
            .filter(F.col("event_date").isin(load.event_dates))
            .groupBy(*key_cols)
            .agg(
                *(
                    F.max(name).alias(f"past_{name}")
                    for name in ("load_date", *cumulative_cols)
                )
            )
        )
        restated = (
            count_by_period(countable_rows(load.rows), HOUR, "hour_start")
            .selectExpr("*", f"date_from_unix_date({load.day}) AS load_date")
            .withColumn("event_date", utc_date("hour_start"))
            .join(previous_totals, key_cols, "left")
            .withColumn("version", F.expr("IF(past_load_date = load_date, 0, 1)"))
            .withColumns(
                {
                    name: F.expr(f"{name} + zeroifnull(past_{name})")
                    for name in cumulative_cols
                }
            )
        )
        table.write(load.version, restated)

    # A date loaded over several runs repeats its version. Keep the row with the highest counts.
    count_window = Window.partitionBy(*key_cols).orderBy(F.expr("impressions + clicks"))
    return (
        table.read_all()
        .withColumn("next", F.lead("version").over(count_window))
        .filter("NOT next <=> version")
        .select("*", count_ctr(), F.isnull("next").alias("is_latest"))
        .drop("event_date", "next")
    )


def hourly_ctr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history as daily loads, and return every version of the hourly CTR."""
    return restate_hours(
        AD_EVENTS.load(spark, data_dir), scratch_path(spark, "hourly-ctr")
    )
