"""Commands that run a batch job or a query."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from adtally.catalog import all_queries
from adtally.cli.options import CommandRegistry
from adtally.maintenance import backfills, daily_loads, retention, saved_state
from adtally.models.allocation import plan_traffic
from adtally.operators.windows import Windows
from adtally.sources.tables import (
    AD_CATALOG,
    AD_EVENTS,
    AD_SIGNALS,
    KNOWN_USERS,
    SAVED_AVERAGES,
    Table,
    create_table,
)

COMMANDS = CommandRegistry()


def _read_validated(spark: SparkSession, table: Table, path: str) -> DataFrame:
    table.check(spark, path)
    return table.read(spark, path)


@COMMANDS.add("history", "output", "window", "slide", "dates")
def _backfill_windows(spark: SparkSession, args: Namespace) -> None:
    """Backfill windowed CTR from the event history, partitioned by date."""
    history = _read_validated(spark, AD_EVENTS, args.history)
    backfills.backfill_windows(
        history, args.output, Windows(args.window, args.slide), args.dates
    )


@COMMANDS.add("history", "output", "alpha")
def _backfill_series(spark: SparkSession, args: Namespace) -> None:
    """Backfill each ad's smoothed CTR series from the event history."""
    history = _read_validated(spark, AD_EVENTS, args.history)
    backfills.backfill_series(history, args.output, args.alpha)


@COMMANDS.add("history", "output")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge daily loads into a deduplicated event table."""
    daily_loads.compact_events(
        _read_validated(spark, AD_EVENTS, args.history), args.output
    )


@COMMANDS.add("history", "output")
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Merge daily loads into a versioned hourly CTR table."""
    daily_loads.restate_hours(
        _read_validated(spark, AD_EVENTS, args.history), args.output
    )


@COMMANDS.add("history", "output", "retained-days")
def _retain(spark: SparkSession, args: Namespace) -> None:
    """Store daily loads and roll up events past the retention period into daily counts."""
    retained_history = retention.RetainedHistory(spark, args.output, args.retained_days)
    retained_history.load(_read_validated(spark, AD_EVENTS, args.history))


@COMMANDS.add("history", "catalog", "output")
def _plan_traffic(spark: SparkSession, args: Namespace) -> None:
    """Allocate each campaign's traffic by each ad's probability of being the best."""
    history = _read_validated(spark, AD_EVENTS, args.history)
    plan_traffic(history, _read_validated(spark, AD_CATALOG, args.catalog), args.output)


@COMMANDS.add("signals", "initial", "output", "alpha")
def _merge_averages(spark: SparkSession, args: Namespace) -> None:
    """Merge new signals into the saved moving averages."""
    signals = _read_validated(spark, AD_SIGNALS, args.signals)
    initial = (
        _read_validated(spark, SAVED_AVERAGES, args.initial) if args.initial else None
    )
    saved_state.merge_averages(signals, args.output, initial, args.alpha)


@COMMANDS.add("history", "initial", "output")
def _merge_users(spark: SparkSession, args: Namespace) -> None:
    """Update the table of known users from the event history."""
    initial = (
        _read_validated(spark, KNOWN_USERS, args.initial) if args.initial else None
    )
    saved_state.merge_users(
        _read_validated(spark, AD_EVENTS, args.history), args.output, initial
    )


@COMMANDS.add("name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run the named query on a data directory and write its result as Parquet."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query {args.name!r}; the command 'list' shows all"
        )
    create_table(query(spark, args.data), args.output)


@COMMANDS.add()
def _list(_spark: SparkSession, _args: Namespace) -> None:
    """List all queries with a one-line summary of each."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{query.__doc__.splitlines()[0]}")
