"""Benchmark decontamination: detect short benchmark items inside long documents.

MinHash estimates Jaccard similarity, which is near zero for an item inside a long document.
Following Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and the
containment threshold becomes a Jaccard threshold for each partition. Documents are split into
passages of the partition's size, which keeps that threshold high regardless of document length.

The item index is broadcast, so the corpus is never shuffled.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import to_list_array, lengths_to_offsets, ranges
from adtally.llm.documents import unique_column_name, expand_struct
from adtally.llm.ordering import collect_in_blocks
from adtally.llm.shingles import Shingles, generate_hash_multipliers
from adtally.llm.tasks import map_texts, share
from adtally.sources.scratch import materialize


class SizePartition(NamedTuple):
    """Key for items with more than ``size / 2`` and at most ``size`` ``width``-word shingles."""

    width: int
    size: int


def signature_length(threshold: float, miss_rate: float) -> int:
    """Return the number of MinHashes needed to bound the false negative rate by ``miss_rate``.

    The union of an item with q shingles and a passage has fewer than 3q shingles. Each MinHash
    therefore matches that of some passage with probability at least ``threshold / 3``, wherever
    the shared shingles occur in the document.
    """
    return math.ceil(math.log(miss_rate) / math.log1p(-threshold / 3))


@dataclass(frozen=True)
class _Postings:
    """Inverted index mapping ``minhashes[i]`` to ``items[offsets[i]:offsets[i + 1]]``."""

    minhashes: pd.Index
    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[int], signatures: np.ndarray) -> "_Postings":
        hashes = signatures.ravel()
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        posting_items = np.repeat(items, signatures.shape[1])[np.argsort(hashes)]
        return cls(pd.Index(unique_hashes), lengths_to_offsets(counts), posting_items)

    def hits(self, rows: np.ndarray, minhashes: np.ndarray) -> set[tuple[int, int]]:
        """Return the (row, item) pairs that share at least one of ``minhashes``."""
        indices = self.minhashes.get_indexer(minhashes)
        rows = rows[indices >= 0]
        indices = indices[indices >= 0]
        counts = self.offsets[indices + 1] - self.offsets[indices]
        items = self.items[ranges(self.offsets[indices], counts)]
        return set(zip(np.repeat(rows, counts).tolist(), items.tolist()))


class _ItemIndex:
    """Index of the MinHash signatures and shingle sets for one block of benchmark items."""

    def __init__(self, items: pa.Table, threshold: float, multipliers: np.ndarray):
        self.threshold = threshold
        self.multipliers = multipliers
        self.item_ids = items["item_id"].combine_chunks()
        shingle_sets = items["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy()
        self.sets = Shingles(
            shingle_sets.flatten().to_numpy().view(np.uint64), lengths_to_offsets(sizes)
        )
        flat_signatures = (
            items["signature"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        signatures = flat_signatures.reshape(-1, len(multipliers))
        members = defaultdict(list)
        for item, (width, size) in enumerate(
            zip(items["width"].to_pylist(), sizes.tolist())
        ):
            members[SizePartition(width, 1 << (size - 1).bit_length())].append(item)
        self.partitions = {
            key: _Postings.of(ids, signatures[ids]) for key, ids in members.items()
        }

    def _candidates(
        self, partition: SizePartition, shingles: Shingles
    ) -> set[tuple[int, int]]:
        rows, passages = shingles.passages(
            partition.size, self.threshold * partition.size / 2
        )
        postings = self.partitions[partition]
        pairs = set()
        for multiplier in self.multipliers:
            pairs |= postings.hits(rows, (passages * multiplier).min(axis=0))
        return pairs

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, with their exact containment scores."""
        words = Shingles.of_words(texts)
        shingles_by_width = {
            width: words.widened(width)
            for width in {key.width for key in self.partitions}
        }
        sorted_hashes, matches = {}, []
        for partition in self.partitions:
            shingles = shingles_by_width[partition.width]
            for row, item in self._candidates(partition, shingles):
                if (row, partition.width) not in sorted_hashes:
                    sorted_hashes[row, partition.width] = np.sort(shingles.of_text(row))
                doc_hashes = sorted_hashes[row, partition.width]
                item_hashes = self.sets.of_text(item)
                in_doc = (
                    doc_hashes.take(
                        np.searchsorted(doc_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                if in_doc.mean() >= self.threshold:
                    matches.append((row, item, in_doc.mean()))
        table = np.array(
            sorted(matches), [("row", int), ("item", int), ("share", float)]
        )
        fields = [self.item_ids.take(table["item"]), pa.array(table["share"])]
        entries = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return to_list_array(entries, table["row"], len(texts))


def _sketch_items(shingle_words: int, multipliers: np.ndarray) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = Shingles.of_words(texts)
        widths = np.clip(np.diff(words.offsets), 1, shingle_words).tolist()
        shingles_by_width = {width: words.widened(width) for width in set(widths)}
        shingle_sets = [
            np.unique(shingles_by_width[width].of_text(row))
            for row, width in enumerate(widths)
        ]
        max_hash = np.iinfo(np.uint64).max
        signatures = [
            (hashes[:, None] * multipliers).min(axis=0, initial=max_hash)
            for hashes in shingle_sets
        ]
        list_arrays = [
            pa.array([hashes.view(np.int64) for hashes in column], pa.list_(pa.int64()))
            for column in (shingle_sets, signatures)
        ]
        fields = [pa.array(widths, pa.int32()), *list_arrays]
        return pa.StructArray.from_arrays(fields, ["width", "shingles", "signature"])

    return map_texts(
        compute_sketches, "width INT, shingles ARRAY<BIGINT>, signature ARRAY<BIGINT>"
    )


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_hashes: int = 2_000_000,
) -> DataFrame:
    """Add ``contaminated``, ``containment`` and ``matches`` columns to ``docs``.

    A document matches an item in ``items`` (``item_id``, ``text``) if it contains at least a
    ``threshold`` fraction of the item's distinct shingles, ignoring case and punctuation.
    ``matches`` lists those items by ID with their exact containment scores, and ``containment`` is
    the highest score, or 0. There are no false positives, and a match at the threshold is missed
    with probability at most ``miss_rate``.

    Items are indexed in blocks of about ``block_hashes`` shingles and MinHashes, which bounds
    memory use per task. Each additional block costs one more pass over the documents.

    An item shorter than a shingle is matched as a single phrase. Documents and items with null
    text or no words never match. Duplicate items are listed once, and every row of ``docs`` is
    returned.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and miss_rate must be shares, and shingle_words positive"
        )
    multipliers = generate_hash_multipliers(signature_length(threshold, miss_rate))
    item_texts = items.select(F.col("item_id").cast("bigint"), "text")
    sketches = expand_struct(
        item_texts, _sketch_items(shingle_words, multipliers)
    ).drop("text")
    sketches = materialize(sketches.where("size(shingles) > 0"), "item-sketches")
    hash_count = F.size("shingles") + len(multipliers)
    blocks = collect_in_blocks(
        sketches, ["item_id", "signature"], hash_count, block_hashes
    )

    matches_col = unique_column_name(docs, "found")
    no_matches = F.array().cast("ARRAY<STRUCT<item_id: BIGINT, containment: DOUBLE>>")
    annotated_docs = docs.withColumn(matches_col, no_matches)
    for block_number, block in enumerate(blocks):
        index = share(docs.sparkSession, _ItemIndex(block, threshold, multipliers))
        block_matches = map_texts(
            lambda texts, index=index: index.value.search(texts),
            annotated_docs.schema[matches_col].dataType.simpleString(),
        )
        if block_number:
            # Truncate the lineage, or one task would run all passes with every block in memory.
            annotated_docs = materialize(annotated_docs, "searched")
        annotated_docs = annotated_docs.withColumn(
            matches_col, F.array_union(matches_col, block_matches)
        )

    result = F.struct(
        (F.size(matches_col) > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.col(matches_col)["containment"]), F.lit(0.0)).alias(
            "containment"
        ),
        F.sort_array(matches_col).alias("matches"),
    )
    return expand_struct(annotated_docs, result).drop(matches_col)
