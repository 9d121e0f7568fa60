"""Load cleaned query inputs from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.operators.events import (
    filter_complete_events,
    countable_rows,
    decode_records,
)
from adtally.sources.tables import AD_EVENTS, AD_SIGNALS
from adtally.sources.topics import load_records


def load_countable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history rows for raw counts, which include duplicate deliveries and ignore user IDs."""
    return countable_rows(AD_EVENTS.load(spark, data_dir))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event history, dropping incomplete events."""
    return filter_complete_events(AD_EVENTS.load(spark, data_dir))


def load_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode events from the stored logs of both topics."""
    return decode_records(load_records(spark, data_dir))


def load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored match signals."""
    return AD_SIGNALS.load(spark, data_dir)


def get_latest_arrival_time(history: DataFrame) -> Column:
    """Return the latest collector arrival time as a literal, unaffected by device clock skew."""
    return timestamp_literal(history.agg(F.unix_micros(F.max("arrived_at"))).first()[0])


def get_time_range(df: DataFrame, column: str = "ts") -> tuple[int, int]:
    """Return the min and max of ``column`` in epoch microseconds, or (0, 0) for empty input."""
    epoch_micros = F.unix_micros(column)
    return tuple(
        df.agg(
            F.zeroifnull(F.min(epoch_micros)), F.zeroifnull(F.max(epoch_micros))
        ).first()
    )
