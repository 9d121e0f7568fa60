"""Global running totals that avoid shuffling the whole table into a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.sources.scratch import materialize


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add ``output_col``, the sum of ``weight`` over preceding rows. Also return the grand total.

    Rows are range-partitioned by ``order_cols``, and each partition offsets its window sum by the
    totals of the preceding partitions. The partitions are materialized so their boundaries stay
    stable across task retries. The input is scanned twice and should be cheap to read.
    """
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "ranges")
    totals = dict(materialized_df.groupBy("_range").agg(F.sum(weight)).collect())
    num_partitions = max(totals, default=0) + 1
    offsets = list(
        accumulate((totals.get(i, 0) for i in range(num_partitions)), initial=0)
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[_range]"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = materialized_df.repartitionById(num_partitions, "_range").withColumn(
        output_col, partition_offset + F.sum(weight).over(window) - weight
    )
    return result_df.drop("_range"), offsets[-1]


def collect_in_blocks(
    df: DataFrame, order_cols: Sequence[str], size: Column, limit: int
) -> Iterator[pa.Table]:
    """Collect ``df`` in blocks whose total ``size`` exceeds ``limit`` by at most one row."""
    offset_df, total = with_running_total(df, order_cols, size, "_before")
    if total > limit:
        offset_df = materialize(offset_df, "blocks")
    for start in range(0, total, limit):
        block = offset_df.filter(
            F.col("_before").between(start, start + limit - 1)
        ).toArrow()
        if block.num_rows:
            yield block
