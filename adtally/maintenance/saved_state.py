"""Upserts into the state persisted by earlier runs: moving averages and known users.

Each merge writes a full snapshot as a new table version, so readers never see a partial update.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import DAY, add_seconds
from adtally.functions.rates import smoothed_ctr
from adtally.inputs import get_latest_arrival_time, load_signals
from adtally.operators.events import filter_complete_events
from adtally.operators.skew import lookup
from adtally.operators.smoothing import AVERAGES, DEFAULT_ALPHA, final_averages
from adtally.sources.scratch import scratch_path
from adtally.sources.tables import AD_EVENTS, KNOWN_USERS, SAVED_AVERAGES
from adtally.sources.versioned import VersionedTable

USER_RETENTION = 30 * DAY

MERGED_AVERAGES_SCHEMA = (
    "ad_id STRING, click_ma DOUBLE, impression_ma DOUBLE, ctr DOUBLE, saved_at TIMESTAMP, "
    "new_signals BIGINT, action STRING"
)
MERGED_USERS_SCHEMA = f"{KNOWN_USERS.schema}, status STRING"


def _current(table: VersionedTable, initial: DataFrame | None) -> DataFrame:
    return table.read_latest() if initial is None or table.versions() else initial


def merge_averages(
    signals: DataFrame,
    path: str,
    initial: DataFrame | None = None,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Upsert the moving averages at ``path`` using the signals newer than each ad's ``saved_at``.

    The table is seeded from ``initial`` if it doesn't exist yet. ``action`` and ``new_signals``
    record how this merge changed each ad.
    """
    table = VersionedTable(signals.sparkSession, path, MERGED_AVERAGES_SCHEMA)
    saved = _current(table, initial)
    with_saved_at = lookup(signals, saved.select("ad_id", "saved_at"), ["ad_id"])
    updates = final_averages(
        with_saved_at.filter("saved_at IS NULL OR ts > saved_at"), alpha
    )

    new_signals = F.zeroifnull("n")
    decay = F.pow(1 - alpha, new_signals)
    averages = (
        (F.zeroifnull(f"saved.{name}") * decay + F.zeroifnull(f"added.{name}")).alias(
            name
        )
        for name in AVERAGES
    )
    action = F.when(F.isnull("saved_at"), "inserted").when(F.isnull("n"), "unchanged")
    merged = saved.alias("saved").join(updates.alias("added"), "ad_id", "full")
    merged = merged.select(
        "ad_id",
        *averages,
        F.coalesce("last_ts", "saved_at").alias("saved_at"),
        new_signals.alias("new_signals"),
        action.otherwise("updated").alias("action"),
    )
    return table.write_next(merged.select("*", smoothed_ctr()))


def merge_saved_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored signals into a copy of the saved averages, and return the result."""
    saved = SAVED_AVERAGES.load(spark, data_dir)
    path = scratch_path(spark, "averages")
    return merge_averages(load_signals(spark, data_dir), path, initial=saved)


def merge_users(
    history: DataFrame,
    path: str,
    initial: DataFrame | None = None,
    retention: int = USER_RETENTION,
) -> DataFrame:
    """Upsert the users in ``history`` into ``path`` and expire those idle beyond ``retention``.

    If the table doesn't exist yet, it is seeded from ``initial``, which may have duplicate users.
    Idle time is measured up to the latest arrival. Users with a null ``last_seen`` are retained.
    """
    table = VersionedTable(history.sparkSession, path, MERGED_USERS_SCHEMA)
    existing = _current(table, initial).selectExpr(
        "user_id", "last_seen", "true AS listed"
    )
    active = filter_complete_events(history).selectExpr(
        "user_id", "ts AS last_seen", "false AS listed"
    )
    status = F.when(F.bool_and("listed"), "idle").when(F.bool_or("listed"), "returned")
    retention_cutoff = add_seconds(get_latest_arrival_time(history), -retention)
    return table.write_next(
        existing.unionByName(active)
        .groupBy("user_id")
        .agg(
            F.max("last_seen").alias("last_seen"),
            status.otherwise("new").alias("status"),
        )
        .filter(~(F.col("last_seen") < retention_cutoff).eqNullSafe(True))
    )


def merge_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event history into a copy of the known users, and return the result."""
    known_users = KNOWN_USERS.load(spark, data_dir)
    path = scratch_path(spark, "users")
    return merge_users(AD_EVENTS.load(spark, data_dir), path, initial=known_users)
