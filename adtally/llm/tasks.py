"""Run vectorised Python inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adtally.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Serialises a value and its class definitions with cloudpickle. Unpickles as the bare value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits narrow rows, but a text batch is copied several times, off-heap and in the
    Python worker. The setting is not restored, because Spark reads it only at query execution.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of roughly ``chunk_bytes`` of text each, without splitting any text."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)])


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to ``text_or_empty`` in an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        bounds = chunk_bounds(texts, chunk_bytes)
        results = pa.concat_arrays(
            [function(texts[start:stop]) for start, stop in bounds]
        )
        # The Python worker outlives the task, so release pooled memory for subsequent work.
        pa.default_memory_pool().release_unused()
        return results

    limit_batch_bytes(SparkSession.active())
    # Mark as nondeterministic so the optimizer won't copy the costly UDF into downstream filters.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_or_empty())
