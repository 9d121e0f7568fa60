"""UTC time arithmetic, independent of the session time zone. Durations are in seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def to_micros(seconds: float) -> int:
    """Convert a duration to whole microseconds."""
    return round(seconds * MICROS_PER_SECOND)


def format_interval(seconds: float) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(seconds)} microseconds"


def period_number(ts: Column | str, period: int) -> Column:
    """Return the index of the epoch-aligned period containing ``ts``; negative before the epoch."""
    return F.floor(F.unix_seconds(ts) / period)


def period_start(ts: Column | str, period: int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period, such as its UTC hour."""
    return F.timestamp_seconds(period_number(ts, period) * period)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def add_seconds(ts: Column | str, seconds: float) -> Column:
    """Add ``seconds`` to the timestamp ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal without converting through Python's local time zone."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))
