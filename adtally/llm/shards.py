"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are ordered by id, terminated with end-of-text and concatenated into one token stream,
which is split into fixed-length sequences. A keyed permutation assigns each sequence a *slot*, its
position in the training order, and each shard stores a range of slots at a fixed stride. A trainer
reads the shards sequentially and needs only a slot number to resume.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.addresses import addressed, write_lookup_blocks, join_lookup_blocks
from adtally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from adtally.llm.documents import doc_key
from adtally.llm.feistel import permute
from adtally.llm.folders import resolve_filesystem, published
from adtally.llm.ordering import with_running_total
from adtally.llm.tasks import chunk_bounds, share, text_or_empty
from adtally.llm.tokenizer import TOKENIZER_CHUNK_BYTES, Tokenizer, token_count
from adtally.session import get_shuffle_partitions
from adtally.sources.scratch import materialize
from adtally.sources.tables import create_table

MANIFEST_FILENAME = "manifest.json"
INDEX_COLUMNS = (
    "slot",
    "sequence_id",
    "shard",
    "byte_offset",
    "n_tokens",
    "n_docs",
    "first_doc_id",
    "crc32",
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Stored as the manifest, which is written last."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _split_into_fragments(
    docs: pa.RecordBatch, tokenizer: Tokenizer, layout: ShardLayout
) -> pa.RecordBatch:
    """Tokenise documents and split them at sequence boundaries, using their ``start`` offsets."""
    tokens, counts = tokenizer.encode(docs["text"])
    starts = docs["start"].to_numpy()
    seq_len = layout.sequence_length
    n_fragments = (starts + counts - 1) // seq_len - starts // seq_len + 1
    rows = lengths_to_segment_ids(n_fragments)
    sequence_ids = ranges(starts // seq_len, n_fragments)
    fragment_starts = np.maximum(sequence_ids * seq_len, starts[rows])
    fragment_ends = np.minimum((sequence_ids + 1) * seq_len, (starts + counts)[rows])
    return pa.record_batch(
        {
            "slot": permute(sequence_ids, layout.n_sequences, layout.key),
            "start": fragment_starts,
            "doc_id": docs["doc_id"].take(rows),
            "tokens": to_binary_array(
                tokens, lengths_to_offsets(fragment_ends - fragment_starts)
            ),
        }
    )


def _write_shard(
    folder: str, layout: ShardLayout, shard: int, fragments: Iterator[dict]
) -> list[tuple]:
    """Write one shard from its sorted fragments and return its index rows."""
    padding = np.full(layout.sequence_length, layout.end_of_text, layout.dtype)
    index_rows = []
    with published(folder, _shard_name(shard)) as file:
        for slot, group in groupby(fragments, itemgetter("slot")):
            # Deduplicate by offset: an input file listed twice produces duplicate fragments.
            parts = list({part["start"]: part for part in group}.values())
            content = b"".join(part["tokens"] for part in parts)
            n_tokens = len(content) // padding.itemsize
            sequence = content + padding[n_tokens:].tobytes()
            location = (
                parts[0]["start"] // len(padding),
                shard,
                len(index_rows) * layout.stride,
            )
            summary = (n_tokens, len(parts), parts[0]["doc_id"], zlib.crc32(sequence))
            index_rows.append((slot, *location, *summary))
            file.write(sequence)
    return index_rows


def _write_document_offsets(texts: DataFrame, tokenizer: Broadcast, folder: str) -> int:
    """Write each document's ``start`` offset, keyed by row address. Return the total token count.

    Only the first of any duplicate rows gets an offset, so the rest are never split or shuffled.
    """
    token_counts = (
        texts.select(doc_key(), token_count(tokenizer), "block", "row")
        .groupBy("key", "n_tokens")
        .agg(F.min(F.struct("block", "row")).alias("address"))
    )
    offsets, total_tokens = with_running_total(
        materialize(token_counts, "token-counts"), ["key"], F.col("n_tokens"), "start"
    )
    write_lookup_blocks(
        offsets.select("key.doc_id", "start", "n_tokens", "address.*"), folder
    )
    return total_tokens


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
) -> DataFrame:
    """Write shards, an index and a manifest to a new ``folder`` accessible to all executors.

    Returns the index, with one row of ``INDEX_COLUMNS`` per sequence. A separate ``documents``
    table maps each ``doc_id`` to its ``start`` offset and ``n_tokens``. The shards depend
    only on the documents and the arguments, not on partitioning or retries.

    Texts are tokenised twice, once to count and once to write, and only their tokens are shuffled.
    Documents that are not read directly from Parquet files are materialized first.

    A null or empty text yields one end-of-text token, and a long text spans multiple sequences. The
    last sequence is padded with end-of-text. Null ids sort first, and duplicate rows are written
    once. Empty input produces no shards.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequence_length and sequences_per_shard must be positive")
    fs, root = resolve_filesystem(folder)
    if fs.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(folder)

    broadcast_tokenizer = share(docs.sparkSession, tokenizer)
    texts = addressed(docs.select(F.col("doc_id").cast("long"), "text"))
    offsets_path = f"{folder}/documents"
    total_tokens = _write_document_offsets(texts, broadcast_tokenizer, offsets_path)
    layout = ShardLayout(
        total_tokens,
        sequence_length,
        sequences_per_shard,
        tokenizer.dtype.str,
        tokenizer.end_of_text,
        key,
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in join_lookup_blocks(batches, offsets_path, "start"):
            for start, stop in chunk_bounds(batch["text"], TOKENIZER_CHUNK_BYTES):
                yield _split_into_fragments(
                    batch[start:stop], broadcast_tokenizer.value, layout
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (fragment for batch in batches for fragment in batch.to_pylist())
        for shard, group in groupby(
            fragments, lambda part: part["slot"] // sequences_per_shard
        ):
            columns = zip(*_write_shard(folder, layout, shard, group))
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in columns], list(INDEX_COLUMNS)
            )

    # Slots are contiguous, so partition ranges can be computed without a sampling pass.
    n_partitions = max(
        min(layout.n_shards, get_shuffle_partitions(docs.sparkSession)), 1
    )
    partition_id = F.expr(
        f"int((slot DIV {sequences_per_shard}) * {n_partitions} DIV {max(layout.n_shards, 1)})"
    )
    index_rows = (
        texts.withColumn("text", text_or_empty())
        .mapInArrow(
            split_documents, "slot LONG, start LONG, doc_id LONG, tokens BINARY"
        )
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            write_partition, ", ".join(f"{name} LONG" for name in INDEX_COLUMNS)
        )
    )
    index = create_table(index_rows, f"{folder}/index")
    if (index.agg(F.sum("n_tokens")).head()[0] or 0) != total_tokens:
        raise RuntimeError(
            "the documents changed between counting and writing their tokens"
        )
    with published(folder, MANIFEST_FILENAME) as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    return index


def read_layout(folder: str) -> ShardLayout:
    """Read the manifest of a fully written shard folder."""
    fs, root = resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILENAME}") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, resuming at ``first_slot`` with a single seek."""
    layout = read_layout(folder)
    fs, root = resolve_filesystem(folder)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)
