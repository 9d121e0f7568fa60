"""Match previously seen users with a Bloom filter, in fixed memory and without storing user ids.

There are no false negatives. False positives occur at the configured error rate, as long as the
number of users does not exceed the filter's capacity. Sizing follows Broder and Mitzenmacher,
"Network Applications of Bloom Filters" (2004).

The filter is sharded by user, and Spark routes each event to its shard. In streaming queries the
shards are kept in Spark's state store. Results are the same as processing the events
sequentially, regardless of partitioning or batching.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adtally.functions.clock import period_number

DEFAULT_CAPACITY = 100_000
DEFAULT_ERROR_RATE = 0.01
MIN_SHARDS = 32
ROWS_PER_SHARD = 1_000_000
# In smaller shards, random skew in the number of users would inflate the false positive rate.
MIN_SHARD_CAPACITY = 1_000

_EVENT_SCHEMA = "seq BIGINT, ad_id STRING, is_click BOOLEAN, ts BIGINT"
_ROUTED_SCHEMA = f"{_EVENT_SCHEMA}, user_hash BIGINT, period BIGINT, matched BOOLEAN"
_MATCHED_SCHEMA = f"{_EVENT_SCHEMA}, matched BOOLEAN"
_MATCHED_COLUMNS = ["seq", "ad_id", "is_click", "ts", "matched"]
_STATE_SCHEMA = "period BIGINT, current BINARY, previous BINARY"


def optimal_num_bits(capacity: float, error_rate: float = DEFAULT_ERROR_RATE) -> int:
    """Return the minimum number of bits needed to hold ``capacity`` users at ``error_rate``."""
    return math.ceil(-capacity * math.log(error_rate) / math.log(2) ** 2)


def optimal_num_hashes(error_rate: float = DEFAULT_ERROR_RATE) -> int:
    """Return the optimal number of hash functions (bits set per user)."""
    return max(1, round(-math.log2(error_rate)))


@dataclass(frozen=True)
class BloomSpec:
    """Bloom filter sizing parameters. These can't change once a stream has a checkpoint.

    If ``rotation`` is set, users are retained for the current and previous periods of that many
    seconds, and ``capacity`` is per period. Otherwise the filter is never reset.
    """

    capacity: int = DEFAULT_CAPACITY
    error_rate: float = DEFAULT_ERROR_RATE
    rotation: int | None = None
    min_shards: int = MIN_SHARDS

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 < self.error_rate < 1:
            raise ValueError(
                "a Bloom filter needs a positive capacity and an error rate in (0, 1)"
            )

    @property
    def shards(self) -> int:
        return max(self.min_shards, math.ceil(self.capacity / ROWS_PER_SHARD))

    @property
    def shard_bytes(self) -> int:
        return math.ceil(
            optimal_num_bits(self.capacity / self.shards, self.error_rate) / 8
        )

    def fitted_to(self, events: DataFrame) -> "BloomSpec":
        """Return a copy, scaled up if needed for the user and row counts of a batch DataFrame."""
        period = period_number("ts", self.rotation) if self.rotation else F.lit(0)
        user_count, row_count = (
            events.groupBy(period.alias("period"))
            .agg(
                F.approx_count_distinct("user_id").alias("users"),
                F.count("*").alias("rows"),
            )
            .agg(F.zeroifnull(F.max("users")), F.zeroifnull(F.sum("rows")))
            .first()
        )
        # 25% headroom covers five standard errors of the approximate distinct count.
        return replace(
            self, capacity=max(self.capacity, math.ceil(user_count * 1.25))
        ).spread_for(row_count)

    def spread_for(self, row_count: int) -> "BloomSpec":
        """Return a copy with enough shards to process ``row_count`` rows in one batch."""
        shards = max(self.min_shards, math.ceil(row_count / ROWS_PER_SHARD))
        capacity = max(self.capacity, shards * MIN_SHARD_CAPACITY)
        return replace(self, capacity=capacity, min_shards=shards)


class _BloomShard:
    """One shard's bit arrays for the current period and, with rotation, the previous period."""

    def __init__(self, spec: BloomSpec, state: tuple[int, bytes, bytes] | None = None):
        self._size = spec.shard_bytes
        self._hashes = optimal_num_hashes(spec.error_rate)
        self._period, current, self._previous = state or (None, b"", b"")
        self._current = bytearray(current)

    def saved(self) -> tuple[int, bytes, bytes]:
        return self._period, bytes(self._current), bytes(self._previous)

    def match(self, events: pd.DataFrame, order_by: Sequence[str]) -> pd.DataFrame:
        """Set ``matched`` for events not already matched, and add their users to the filter."""
        events = events.sort_values(list(order_by), ignore_index=True)
        for period, unmatched in events[~events["matched"]].groupby("period"):
            self._advance(int(period))
            events.loc[unmatched.index, "matched"] = self._add(
                unmatched["user_hash"].to_numpy()
            )
        return events[_MATCHED_COLUMNS]

    def _advance(self, period: int) -> None:
        if self._period is None or period > self._period:
            self._previous = self._current if self._period == period - 1 else b""
            self._period, self._current = period, bytearray(self._size)

    def _add(self, user_hashes: np.ndarray) -> np.ndarray:
        """Insert users in order and return whether each tested as present before its insertion."""
        start = user_hashes & 0xFFFFFFFF
        stride = (user_hashes >> 32) & 0xFFFFFFFF
        bits = (start[:, None] + stride[:, None] * np.arange(self._hashes)) % (
            8 * self._size
        )
        byte_offsets = bits // 8
        masks = (1 << bits % 8).astype(np.uint8)

        def check_bits(bit_array: bytes) -> np.ndarray:
            return (np.frombuffer(bit_array, np.uint8)[byte_offsets] & masks) > 0

        set_in_batch = (
            pd.Series(bits.ravel()).duplicated().to_numpy().reshape(bits.shape)
        )
        is_present = (check_bits(self._current) | set_in_batch).all(axis=1)
        if self._previous:
            is_present |= check_bits(self._previous).all(axis=1)
        np.bitwise_or.at(np.frombuffer(self._current, np.uint8), byte_offsets, masks)
        return is_present


def _group_by_shard(
    events: DataFrame, spec: BloomSpec, order_by: Sequence[str]
) -> GroupedData:
    """Group events by Bloom filter shard.

    A user's repeat events within an Arrow batch and period are guaranteed matches, so they can go
    to any shard, which limits skew. Non-streaming input is sorted, so a hot user sends one event
    per task to their own shard. Streaming input sends one per Arrow batch of a bounded micro-batch.
    """
    is_sorted = not events.isStreaming

    def mark_repeat_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key_columns = ["user_hash", "period"]
        last_key = None
        for batch in batches:
            sorted_batch = batch.sort_values(list(order_by))
            matched = sorted_batch.duplicated(key_columns)
            if is_sorted and last_key is not None:
                matched |= (sorted_batch[key_columns] == last_key).all(axis=1)
            last_key = batch[key_columns].iloc[-1]
            yield sorted_batch.assign(matched=matched)

    period = (
        period_number("ts", spec.rotation) if spec.rotation else F.lit(0).cast("long")
    )
    hashed = events.select(
        "seq",
        "ad_id",
        "is_click",
        F.unix_micros("ts").alias("ts"),
        F.xxhash64("user_id").alias("user_hash"),
        period.alias("period"),
    )
    if is_sorted:
        # A retried task must produce the same Arrow batches, or it would route events differently.
        # A streaming source replays rows in a deterministic order, but a shuffle doesn't.
        hashed = hashed.sortWithinPartitions("user_hash", *order_by)
    shard = F.expr(f"pmod(xxhash64(IF(matched, seq, user_hash)), {spec.shards})")
    routed = hashed.mapInPandas(mark_repeat_users, _ROUTED_SCHEMA)
    return routed.withColumn("shard", shard).groupBy("shard")


def match_with_bloom(
    events: DataFrame, spec: BloomSpec, order_by: Sequence[str]
) -> DataFrame:
    """Replace ``user_id`` with a ``matched`` flag in deduplicated batch or streaming events."""

    def match_shard(shard_events: pd.DataFrame) -> pd.DataFrame:
        return _BloomShard(spec).match(shard_events, order_by)

    def match_shard_with_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        shard = _BloomShard(spec, state.getOption)
        matched = shard.match(pd.concat(batches), order_by)
        state.update(shard.saved())
        yield matched

    shards = _group_by_shard(events, spec, order_by)
    if events.isStreaming:
        matched = shards.applyInPandasWithState(
            match_shard_with_state,
            _MATCHED_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    else:
        matched = shards.applyInPandas(match_shard, _MATCHED_SCHEMA)
    return matched.withColumn("ts", F.timestamp_micros("ts"))
