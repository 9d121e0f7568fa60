"""Bloom filter cascade: exact set membership over a known universe, at a few bits per member.

Based on Larisch et al., "CRLite" (2017). The first Bloom filter stores the members, the second
stores the non-members that are false positives of the first, the third stores the members that are
false positives of the second, and so on until no false positives remain. The first level to reject
a key determines whether it is a member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrays import mix64, lengths_to_offsets
from adtally.llm.tasks import share
from adtally.sources.scratch import materialize


def _digest(key: Column) -> Column:
    """Hash a key to 128 bits, so that collisions are negligible even with trillions of keys."""
    return F.struct(
        F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b")
    )


@dataclass(frozen=True)
class Level:
    """A Bloom filter of ``size`` bits. ``depth`` seeds its hashes, so they differ per level."""

    depth: int
    size: int
    hashes: int
    words: np.ndarray | None = None

    def _bits(
        self, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seed = mix64(mix64(a) + np.uint64(self.depth)) ^ b.view(np.uint64)
        for _ in range(self.hashes):
            seed = mix64(seed)
            word, bit = np.divmod(seed % np.uint64(self.size), np.uint64(64))
            yield word.view(np.int64), np.uint64(1) << bit

    def admits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.all(
            [self.words[word] & mask for word, mask in self._bits(a, b)], axis=0
        )

    def filled(self, digests: DataFrame) -> "Level":
        """Return a copy of this level populated with ``digests``."""

        def emit_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for word, mask in self._bits(
                    batch["a"].to_numpy(), batch["b"].to_numpy()
                ):
                    yield pa.record_batch([word, mask.view(np.int64)], ["word", "bits"])

        bitmasks = digests.mapInArrow(emit_bitmasks, "word LONG, bits LONG")
        table = bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(self.size // 64, np.uint64)
        words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
        return replace(self, words=words)

    def admitted(self, digests: DataFrame) -> DataFrame:
        broadcast = share(digests.sparkSession, self)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(
                    broadcast.value.admits(*(c.to_numpy() for c in batch.columns))
                )

        return digests.mapInArrow(probe, digests.schema)


@dataclass(frozen=True)
class BloomCascade:
    """Membership filter that is exact within its universe and a plain Bloom filter outside it."""

    levels: tuple[Level, ...]

    def _listed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(a), bool)
        remaining = np.arange(len(a))
        for level in self.levels:
            remaining = remaining[level.admits(a[remaining], b[remaining])]
            is_member[remaining] = level.depth % 2 == 0
        return is_member

    def contains_each(self, spark: SparkSession, keys: Column) -> Column:
        """Map an array of keys to a boolean array indicating whether each is a member."""
        broadcast = share(spark, self)

        def probe(digests: pa.Array) -> pa.Array:
            a, b = (field.to_numpy() for field in digests.flatten().flatten())
            offsets = lengths_to_offsets(
                digests.value_lengths().fill_null(0).to_numpy()
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), broadcast.value._listed(a, b)
            )

        return F.arrow_udf(probe, "ARRAY<BOOLEAN>").asNondeterministic()(
            F.transform(keys, _digest)
        )


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    max_rate: float = 1 / 16,
    max_bytes: int = 128 << 20,
) -> BloomCascade:
    """Build a cascade separating the ``key`` values of ``members`` from the rest of ``universe``.

    Duplicate keys are allowed. The universe is scanned twice, and only keys that pass the first
    level are shuffled. Each level's false positive rate is at most about ``max_rate``. The cascade
    is broadcast, so a ``ValueError`` is raised if it would exceed ``max_bytes``. The default fits
    about 30 million members.
    """

    def hash_keys(keys: DataFrame) -> DataFrame:
        return keys.select(_digest(F.col("key")).alias("digest")).select("digest.*")

    included = materialize(hash_keys(members).distinct(), "listed-keys")
    excluded = hash_keys(universe)
    included_count = included.count()
    excluded_count = excluded.agg(F.approx_count_distinct("a")).head()[0]
    levels = []
    while included_count:
        # A lower false positive rate would cost more bits here than it saves on the next level.
        fp_rate = min(max_rate, included_count / max(excluded_count, 1))
        num_bits = 64 * math.ceil(
            -included_count * math.log(fp_rate) / math.log(2) ** 2 / 64
        )
        if num_bits + sum(level.size for level in levels) > 8 * max_bytes:
            raise ValueError(f"the list needs a cascade of more than {max_bytes} bytes")
        levels.append(
            Level(len(levels), num_bits, max(round(-math.log2(fp_rate)), 1)).filled(
                included
            )
        )
        false_positives = levels[-1].admitted(excluded)
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, ["a", "b"], "left_anti"
            )
        included, excluded = materialize(false_positives, "false-positives"), included
        included_count, excluded_count = included.count(), included_count
    return BloomCascade(tuple(levels))
