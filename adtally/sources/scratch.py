"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``, where each Spark
application creates its own subdirectory. Returned DataFrames read from that subdirectory, so it is
retained until the application exits.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from adtally.sources.files import Storage
from adtally.sources.tables import quoted, create_table

BROADCAST_BYTES = 32 << 20
# Assumed ratio of a table's in-memory size to its size on disk.
COMPRESSION_RATIO = 32

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


@cache
def _create_scratch_dir(spark: SparkSession, shared_folder: str) -> str:
    return Storage(spark, shared_folder).make_temporary_folder(
        shared_folder, prefix="adtally-"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_create_scratch_dir(spark, _get_scratch_root(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate their lineage.

    Parquet gives downstream steps column pruning, filter pushdown and accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, label)
    materialized = create_table(rows, path)
    _materialized_paths[materialized] = path
    return materialized


def drop_materialized(materialized: DataFrame) -> None:
    """Delete the files behind a DataFrame from ``materialize``. It must not be read again."""
    path = _materialized_paths.pop(materialized)
    Storage(materialized.sparkSession, path).remove(path)


def _row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's size in a hash table, in bytes."""
    size_exprs = [f"{32 + 8 * len(schema)}L"]
    for field in schema:
        column = quoted(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"nvl(octet_length({column}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"2L * nvl(octet_length(string({column})), 0)")
    return " + ".join(size_exprs)


def _estimate_scan_bytes(rows: DataFrame) -> float:
    """Return the source relation's size, or infinity unless the plan only projects and filters."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_relation = plan.nodeName() in ("LogicalRelation", "LocalRelation")
    return int(str(plan.stats().sizeInBytes())) if is_relation else math.inf


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only projects and filters stored data, making it cheap to reread."""
    return _estimate_scan_bytes(rows) < math.inf


def materialize_with_size_check(rows: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it is small enough to broadcast.

    Plain scans of very small files skip materialization.
    """
    if _estimate_scan_bytes(rows) * COMPRESSION_RATIO <= BROADCAST_BYTES:
        return rows, True
    materialized = materialize(rows, label)
    if _estimate_scan_bytes(materialized) > BROADCAST_BYTES:
        return materialized, False
    [(size,)] = (
        materialized.coalesce(1)
        .selectExpr(f"nvl(sum({_row_size_sql(rows.schema)}), 0)")
        .collect()
    )
    return materialized, size <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, label: str) -> DataFrame:
    """Prepare ``rows`` for a join, adding a broadcast hint if the measured size allows it."""
    materialized, can_broadcast = materialize_with_size_check(rows, label)
    return F.broadcast(materialized) if can_broadcast else materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
