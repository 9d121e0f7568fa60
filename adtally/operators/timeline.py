"""Skew-tolerant window functions: running sums, maxima, and previous and next values per key.

A standard window sorts each key in a single task. A ``Timeline`` splits hot keys into consecutive
chunks, evaluates the window within each chunk, and combines the result with a one-row summary of
every other chunk. With no hot keys, it falls back to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.operators.skew import IS_HOT, CHUNK, split_hot_keys
from adtally.sources.scratch import materialize


@dataclass(frozen=True)
class WindowAggregate:
    """A window function that can be computed per chunk and then merged across chunks."""

    value: Column
    # Applies the window function to a column of either input rows or chunk summaries.
    over: Callable[[str, WindowSpec], Column]
    # Aggregates a column into a chunk summary, given the rows' sort key.
    summarize: Callable[[str, Column], Column]
    # Merges the chunk-local result with the cross-chunk result, which may be null.
    combine: Callable[[str, str], Column]


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column | str) -> WindowAggregate:
    """Sum ``value`` over the key's preceding rows, defaulting to 0."""
    return WindowAggregate(
        _to_column(value),
        over=lambda name, window: F.zeroifnull(
            F.sum(name).over(_preceding_frame(window))
        ),
        summarize=lambda name, _: F.sum(name),
        combine=lambda local, cross_chunk: F.col(local) + F.zeroifnull(cross_chunk),
    )


def sum_overall(value: Column | str) -> WindowAggregate:
    """Sum ``value`` over all rows of the key."""
    return WindowAggregate(
        _to_column(value),
        over=lambda name, window: F.sum(name).over(_unbounded_frame(window)),
        summarize=lambda name, _: F.sum(name),
        combine=lambda local, cross_chunk: F.coalesce(cross_chunk, local),
    )


def max_before(value: Column | str) -> WindowAggregate:
    """Take the maximum ``value`` over the key's preceding rows."""
    return WindowAggregate(
        _to_column(value),
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summarize=lambda name, _: F.max(name),
        combine=F.greatest,
    )


def last_before(value: Column | str) -> WindowAggregate:
    """Take the last non-null ``value`` from the key's preceding rows."""
    return WindowAggregate(
        _to_column(value),
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda name, sort_key: F.max_by(
            name, F.when(F.isnotnull(name), sort_key)
        ),
        combine=F.coalesce,
    )


def first_after(value: Column | str) -> WindowAggregate:
    """Take the first non-null ``value`` from the key's following rows."""
    return WindowAggregate(
        _to_column(value),
        # Use lead() because an unbounded following frame would be re-evaluated for every row.
        over=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summarize=lambda name, sort_key: F.min_by(
            name, F.when(F.isnotnull(name), sort_key)
        ),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. These columns must be non-null."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Build a timeline, splitting hot keys and deduplicating on ``keys`` and ``order_by``.

        Duplicates are adjacent in a sorted chunk, so dropping them needs no extra shuffle.
        ``rows`` is evaluated more than once: materialize it first if that is expensive.
        """
        chunked = split_hot_keys(rows, keys, order_by)
        is_split = chunked is not None
        timeline = cls(
            chunked if is_split else rows, tuple(keys), tuple(order_by), is_split
        )
        previous = F.struct(
            *(F.lag(name).over(timeline.in_piece).alias(name) for name in order_by)
        )
        is_duplicate = previous == F.struct(*order_by)
        deduped = (
            timeline.rows.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )
        return replace(timeline, rows=deduped)

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a chunk."""
        # Including IS_HOT lets Spark push a filter on it below the shuffle.
        return [*self.keys, CHUNK, IS_HOT] if self.is_split else [*self.keys]

    @property
    def in_piece(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def annotate(self, **folds: WindowAggregate) -> DataFrame:
        """Return the rows with a column added for each window aggregate in ``folds``."""
        rows = self.rows.withColumns({name: agg.value for name, agg in folds.items()})
        chunk_window = self.in_piece
        local = rows.withColumns(
            {name: agg.over(name, chunk_window) for name, agg in folds.items()}
        )
        if not self.is_split:
            return local

        sort_key = F.struct(*self.order)
        summaries = (
            agg.summarize(name, sort_key).alias(name) for name, agg in folds.items()
        )
        by_chunk = Window.partitionBy(*self.keys).orderBy(CHUNK)
        carry_columns = (
            agg.over(name, by_chunk).alias(f"_{name}") for name, agg in folds.items()
        )
        # One row per hot-key chunk, so the number of chunk boundaries limits the broadcast size.
        cross_chunk = (
            rows.filter(IS_HOT)
            .groupBy(*self.partition)
            .agg(*summaries)
            .select(*self.partition, *carry_columns)
        )
        return (
            local.join(F.broadcast(cross_chunk), self.partition, "left")
            .withColumns(
                {name: agg.combine(name, f"_{name}") for name, agg in folds.items()}
            )
            .drop(CHUNK, IS_HOT, *(f"_{name}" for name in folds))
        )


def index_distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values with zero-based rank ``place`` and count ``places``."""
    values = materialize(rows.select(column).distinct(), f"distinct-{column}")
    timeline = Timeline.of(values, [], [column])
    return timeline.annotate(place=sum_before(F.lit(1)), places=sum_overall(F.lit(1)))


def build_sweep_timeline(
    events: DataFrame, keys: Sequence[str], **markers: Column
) -> Timeline:
    """Build a sweep-line timeline with one row per event and marker, at the marker's timestamp.

    This answers range queries without a range join: an event adds 1 on entering the range and
    subtracts 1 on leaving it, so a running sum counts the events in range. Each row has the
    timestamp in ``at`` and a boolean column per marker. Null timestamps produce no row. Ties are
    broken by the order in which the markers are passed, then by ``seq``, which must uniquely
    identify the events of a marker.
    """
    exploded = events.select(
        "*", F.posexplode(F.array(*markers.values())).alias("mark", "at")
    )
    timeline = Timeline.of(
        exploded.filter("at IS NOT NULL"), keys, ("at", "mark", "seq")
    )
    flags = (f"mark = {index} AS {name}" for index, name in enumerate(markers))
    return replace(timeline, rows=timeline.rows.selectExpr("*", *flags))


def count_in_range(
    start_marker: str, end_marker: str, only: Column | None = None
) -> WindowAggregate:
    """Count events on a sweep timeline that have passed ``start_marker`` but not ``end_marker``."""
    delta = F.expr(f"int({start_marker}) - int({end_marker})")
    return sum_before(delta if only is None else F.when(only, delta))
