"""Detect hot keys and distribute their rows across tasks to mitigate data skew.

A single ad or anonymous user id can account for a third of the traffic. Aggregations tolerate this
because Spark partially aggregates before the shuffle. Window functions and joins don't, so they
use the partitioning in this module. Key sizes are estimated from a sample. A bad estimate
unbalances tasks but never changes a result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.session import get_shuffle_partitions
from adtally.sources.scratch import cached, materialize_with_size_check

CHUNK = "_piece"
IS_HOT = "_is_hot"

# Session config key for the minimum rows per chunk. A key is split if it fills two chunks.
MIN_CHUNK_ROWS_SETTING = "spark.adtally.minPieceRows"
MIN_CHUNK_ROWS = 20_000
CHUNKS_PER_PARTITION = 4
# Chunk size grows with the input to stay within this limit, which bounds the broadcasts below.
MAX_CHUNKS = 16_384
SAMPLES_PER_CHUNK = 64

_known_size: ContextVar[int | None] = ContextVar("known_size", default=None)


@contextmanager
def known_size(rows: int | None) -> Iterator[None]:
    """Declare an approximate upper bound on table row counts within a ``with`` block."""
    token = _known_size.set(rows)
    try:
        yield
    finally:
        _known_size.reset(token)


def _get_min_chunk_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(MIN_CHUNK_ROWS)))


def may_be_skewed(spark: SparkSession) -> bool:
    """Return True unless the ``known_size`` hint is small enough for a single task."""
    max_rows = _known_size.get()
    return max_rows is None or max_rows > CHUNKS_PER_PARTITION * _get_min_chunk_rows(
        spark
    )


def _profile_if_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    profile_fn: Callable[[DataFrame, int], DataFrame],
) -> tuple[DataFrame | None, int]:
    """Return a snapshot of ``profile_fn(sample, samples_per_chunk)`` and its row count.

    Returns ``(None, 0)`` if no key fills two chunks. ``rows`` is scanned once: it is sampled at
    the rate needed for the minimum chunk size, then downsampled for larger chunks.
    """
    spark = rows.sparkSession
    if not may_be_skewed(spark):
        return None, 0
    min_chunk_rows = _get_min_chunk_rows(spark)
    num_chunks = min(CHUNKS_PER_PARTITION * get_shuffle_partitions(spark), MAX_CHUNKS)
    fraction = min(min_chunk_rows, SAMPLES_PER_CHUNK) / min_chunk_rows
    with cached(rows.sample(fraction=fraction, seed=0)) as sample:
        histogram = sample.groupBy(
            F.xxhash64(F.lit(0), *keys) % (4 * num_chunks)
        ).count()
        bucket_sizes = [int(count / fraction) for _, count in histogram.collect()]
        chunk_rows = max(min_chunk_rows, sum(bucket_sizes) // num_chunks)
        if max(bucket_sizes, default=0) <= 2 * chunk_rows:
            return None, 0
        samples_per_chunk = min(chunk_rows, SAMPLES_PER_CHUNK)
        subsample = sample.sample(
            fraction=min(1.0, samples_per_chunk / chunk_rows / fraction), seed=1
        )
        return _snapshot_small_table(profile_fn(subsample, samples_per_chunk))


def _snapshot_small_table(rows: DataFrame) -> tuple[DataFrame, int]:
    """Collect a table with at most one row per chunk, and return a snapshot and its row count."""
    table = rows.toArrow()
    return (
        rows.sparkSession.createDataFrame(table, rows.schema).coalesce(1),
        table.num_rows,
    )


def _assign_chunks(
    rows: DataFrame,
    bounds: DataFrame,
    num_bounds: int,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``IS_HOT`` and ``CHUNK``, the number of the key's boundaries at or before each row."""
    # With no keys, all rows share one join key. A literal would turn the hash join into a nested
    # loop join.
    join_key = (F.xxhash64(*keys) if keys else F.xxhash64(*order_by) % 1).alias("_key")
    sort_key = F.struct(*order_by).alias("_position")
    key_bounds = bounds.groupBy(join_key).agg(
        F.sort_array(F.collect_list(sort_key)).alias("_cuts")
    )
    chunked = rows.select("*", join_key, sort_key, F.lit(0).alias(CHUNK))
    chunked = chunked.join(F.broadcast(key_bounds), "_key", "left")
    # Unroll the binary search so that it stays within Spark codegen.
    for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
        increment_sql = f"IF(get(_cuts, {CHUNK} + {step - 1}) <= _position, {step}, 0)"
        chunked = chunked.withColumn(CHUNK, F.expr(f"{CHUNK} + {increment_sql}"))
    return chunked.select(*rows.columns, CHUNK, F.isnotnull("_cuts").alias(IS_HOT))


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Range-partition each hot key into similarly sized chunks, or return None if no key is hot.

    Adds ``IS_HOT`` and ``CHUNK``, which increases with ``order_by`` and is 0 for non-hot keys.
    Boundaries use all ``order_by`` columns, so even rows with the same timestamp can be split.
    Rows of a key that tie on ``order_by`` must be exact duplicates; some of them may be dropped.
    """

    def select_bounds(sample: DataFrame, samples_per_chunk: int) -> DataFrame:
        row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        selected = sample.withColumn("_place", row_num).filter(
            f"_place % {samples_per_chunk} = 0"
        )
        return selected.drop("_place").distinct()

    bounds, num_bounds = _profile_if_skewed(rows, keys, select_bounds)
    if num_bounds == 0:
        return None
    # A run of duplicates can't be split, but one that fills a chunk is selected as a boundary.
    # Keeping a single row per boundary therefore deduplicates it before the shuffle.
    others = rows.join(F.broadcast(bounds), [*keys, *order_by], "left_anti").select(
        *rows.columns
    )
    return _assign_chunks(
        others.unionByName(bounds), bounds, num_bounds, keys, order_by
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner- or left-join skewed ``rows`` to a lookup ``table`` with few rows per key.

    Broadcasts the table if its measured size allows, and otherwise falls back to ``salted_join``.
    """
    materialized, is_small = materialize_with_size_check(table, "lookup")
    if is_small:
        return rows.join(F.broadcast(materialized), list(keys), how)
    return salted_join(rows, materialized, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` across as many tasks as it needs.

    Only the ``table`` rows of hot keys are replicated. The salt is a hash of the row and its input
    partition id, so exact duplicates are also distributed and task retries assign the same salts.
    """

    def estimate_task_counts(sample: DataFrame, samples_per_chunk: int) -> DataFrame:
        counts = sample.groupBy(*keys).agg(
            F.ceil(F.count("*") / samples_per_chunk).alias("_tasks")
        )
        return counts.filter("_tasks > 1")

    hot_keys, num_hot_keys = _profile_if_skewed(
        rows.select(*keys), keys, estimate_task_counts
    )
    if num_hot_keys == 0:
        return rows.join(table, list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_task_counts = df.join(F.broadcast(hot_keys), list(keys), "left")
        return with_task_counts.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_tasks", F.lit(1))
    salted = add_salt(
        rows, F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts)
    )
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
