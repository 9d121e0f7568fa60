"""Map-side join of values to stored documents, without shuffling text or broadcasting a table.

The join key is a row's *address*: its position in its Parquet file, given as a ``block`` of the
file and a ``row`` offset in that block. It doesn't depend on how a scan is split into tasks. The
lookup table is partitioned by block, and each task that scans the documents reads only the blocks
it needs.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.folders import resolve_filesystem
from adtally.sources.scratch import is_plain_scan, materialize

# Maximum rows per block, which bounds the number of lookup values a task holds in memory.
BLOCK_ROWS = 1 << 20


def _with_address(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    row_offset = metadata["row_index"] % BLOCK_ROWS
    block = F.md5(
        F.concat_ws("#", metadata["file_path"], metadata["row_index"] - row_offset)
    )
    return df.withColumns({"block": block, "row": row_offset})


def addressed(rows: DataFrame) -> DataFrame:
    """Add ``block`` and ``row``, materializing ``rows`` first unless it is a plain Parquet scan."""
    if is_plain_scan(rows):
        try:
            return _with_address(rows)
        except AnalysisException:
            pass  # Non-Parquet formats don't expose a row index.
    return _with_address(materialize(rows, "addressed"))


def write_lookup_blocks(values: DataFrame, lookup_dir: str) -> None:
    """Write a new lookup table partitioned by block. Expects at most one row per address."""
    values.repartition("block").write.partitionBy("block").parquet(lookup_dir)


def _read_block(lookup_dir: str, block: str, name: str) -> pa.Table:
    filesystem, root = resolve_filesystem(lookup_dir)
    schema = pa.schema({"row": pa.int64(), name: pa.int64()})
    try:
        table = pq.read_table(
            f"{root}/block={block}",
            filesystem=filesystem,
            schema=schema,
            use_threads=False,
        )
    except FileNotFoundError:
        return schema.empty_table()
    return table.sort_by("row")


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        block_codes = batch["block"].dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.diff(block_codes, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch["block"][start].as_py(), batch[start:stop]


def join_lookup_blocks(
    batches: Iterator[pa.RecordBatch], lookup_dir: str, name: str
) -> Iterator[pa.RecordBatch]:
    """Inner-join a task's ``addressed`` rows to the lookup table, adding long column ``name``."""
    for block, chunks in groupby(_split_by_block(batches), itemgetter(0)):
        keys, values = (
            col.to_numpy() for col in _read_block(lookup_dir, block, name).columns
        )
        for _, chunk in chunks:
            probe_keys = chunk["row"].to_numpy()
            indices = np.searchsorted(keys, probe_keys)
            matched = np.searchsorted(keys, probe_keys, side="right") > indices
            if matched.any():
                yield chunk.filter(matched).append_column(
                    name, pa.array(values[indices[matched]])
                )
