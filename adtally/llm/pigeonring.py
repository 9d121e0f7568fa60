"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle.

Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018): arrange the
m segments of two fingerprints in a ring. If they differ in at most d bits, there is a start segment
from which the first l segments differ in at most l * d / m bits, for every l.

A prefix of that chain provides the shuffle keys, the full chain prunes candidate pairs within each
task, and only the remaining pairs get the exact Hamming distance check.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.sources.scratch import broadcast_if_small, materialize

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
# Sample one in this many fingerprints to estimate bucket sizes.
SAMPLE_STEP = 32


def _build_mask(start: int, steps: Iterable[int], step_bits: int = SEGMENT_BITS) -> int:
    step_mask = (1 << step_bits) - 1
    return sum(
        step_mask << (SEGMENT_BITS * start + step_bits * step) % 64 for step in steps
    )


def _distance_budget(length: int, max_distance: int) -> int:
    return length * max_distance // SEGMENTS


def build_key_masks(
    max_distance: int, key_chain: int, parts: int = 1
) -> list[tuple[int, int]]:
    """Return (start segment, mask of bits that must match) for each way to stay within budget.

    In a chain of ``key_chain`` segments with a distance budget of b bits, at most b segments
    differ. A distance of 3 and a chain of 5 give 24 masks of 32 bits. The same applies when each
    segment is split into ``parts``: half segments over the full ring give 560 masks of 52 bits.
    """
    chain = range(key_chain * parts)
    budgets = [_distance_budget(step // parts + 1, max_distance) for step in chain]
    allowed = [
        differing
        for differing in combinations(chain, budgets[-1])
        if all(distance < budgets[step] for distance, step in enumerate(differing))
    ]
    return [
        (start, _build_mask(start, set(chain) - set(differing), SEGMENT_BITS // parts))
        for start in range(SEGMENTS)
        for differing in allowed
    ]


def find_viable_chains(
    xors: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of the fingerprint XORs whose chain from ``starts`` stays within budget."""
    candidates = np.arange(len(xors))
    for length in range(SEGMENTS - 1, 0, -1):
        masks = np.array(
            [_build_mask(start, range(length)) for start in range(SEGMENTS)], np.uint64
        )
        distances = np.bitwise_count(xors[candidates] & masks[starts[candidates]])
        candidates = candidates[distances <= _distance_budget(length, max_distance)]
    return candidates


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per source node, preserving the connected components."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def _find_edges_in_tiles(entries: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Find edges by comparing each entry with the later ones in its tile, one offset at a time."""
    tiles, starts, nodes = (column.to_numpy() for column in entries.columns)
    fingerprints = nodes.view(np.uint64)
    src_nodes, dst_nodes = [nodes[:0]], [nodes[:0]]
    probes = np.arange(len(tiles))
    for offset in range(1, len(tiles)):
        probes = probes[probes + offset < len(tiles)]
        probes = probes[tiles[probes] == tiles[probes + offset]]
        if len(probes) == 0:
            break
        xors = fingerprints[probes] ^ fingerprints[probes + offset]
        candidates = find_viable_chains(xors, starts[probes], max_distance)
        matches = probes[candidates[np.bitwise_count(xors[candidates]) <= max_distance]]
        src_nodes.append(nodes[matches])
        dst_nodes.append(nodes[matches + offset])
    edges = _build_spanning_forest(np.concatenate(src_nodes), np.concatenate(dst_nodes))
    return pa.record_batch(list(edges), names=["a", "b"])


def _build_bucket_entries(
    nodes_df: DataFrame, masks: list[tuple[int, int]]
) -> DataFrame:
    structs = [
        f"named_struct('start', {start}, 'mask', {np.uint64(mask).astype(np.int64)}L)"
        for start, mask in masks
    ]
    return nodes_df.selectExpr(
        "bits", f"inline(array({', '.join(structs)}))"
    ).selectExpr("xxhash64(start, mask, bits & mask) AS bucket", "start", "bits")


def _build_sized_entries(
    nodes_df: DataFrame, masks: list[tuple[int, int]], group_size: int
) -> tuple[DataFrame, int]:
    """Return bucket entries with a ``groups`` count (null unless skewed), and the maximum count."""
    step = min(SAMPLE_STEP, group_size)
    sample_df = nodes_df.filter(F.pmod(F.xxhash64("bits"), F.lit(step)) == 0)
    skewed_df = materialize(
        _build_bucket_entries(sample_df, masks)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") * step / group_size).alias("groups"))
        .filter("groups > 2"),
        "crowded-buckets",
    )
    entries_df = _build_bucket_entries(nodes_df, masks).join(
        broadcast_if_small(skewed_df, "crowds"), "bucket", "left"
    )
    return entries_df, skewed_df.agg(F.max("groups")).head()[0] or 1


def assign_buckets(
    nodes_df: DataFrame,
    max_distance: int,
    key_chain: int,
    group_size: int,
    max_groups: int,
) -> DataFrame:
    """Bucket the fingerprints in ``bits`` so every near-duplicate pair shares at least one bucket.

    Members of a bucket with more than ``max_groups`` groups are rebucketed by half-segment keys.
    These ignore only four bits per differing bit, so at a distance of 3 the new buckets have at
    most 4,096 members, regardless of skew.
    """
    entries_df, peak_groups = _build_sized_entries(
        nodes_df, build_key_masks(max_distance, key_chain), group_size
    )
    if peak_groups <= max_groups:
        return entries_df
    is_oversized = F.coalesce("groups", F.lit(1)) > max_groups
    members_df = materialize(
        entries_df.filter(is_oversized).select("bits").distinct(), "crowd-members"
    )
    rebucketed_df, _ = _build_sized_entries(
        members_df, build_key_masks(max_distance, SEGMENTS, parts=2), group_size
    )
    return entries_df.filter(~is_oversized).unionByName(rebucketed_df)


def find_near_duplicate_edges(
    nodes_df: DataFrame,
    max_distance: int = 3,
    key_chain: int = 5,
    group_size: int = 256,
    max_groups: int = 24,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting near duplicates among the distinct ``bits`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance``
    bits, but each task returns only a spanning forest of the pairs it finds. ``nodes_df`` is
    scanned up to three times.

    Skewed buckets are salted into groups of about ``group_size``, and each pair of groups is
    compared in its own tile. Buckets with more than ``max_groups`` groups fall back to longer
    keys, so the work per fingerprint doesn't grow with skew. These two settings and ``key_chain``
    affect only performance: a chain of 7 has more and longer keys, which suits corpora of many
    billions of documents.
    """
    if not (0 <= max_distance < SEGMENTS and 0 < key_chain <= SEGMENTS):
        raise ValueError(
            f"max_distance must be below {SEGMENTS}, and key_chain at most that"
        )
    tiles_df = (
        assign_buckets(nodes_df, max_distance, key_chain, group_size, max_groups)
        .withColumn("own", F.expr("pmod(hash(bits), nvl(groups, 1))"))
        .withColumn("other", F.expr("explode(sequence(0, nvl(groups, 1) - 1))"))
        .filter("groups IS NULL OR own != other")
        .withColumn(
            "tile", F.expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        # Encode the start segment in the key's low bits so hash collisions never mix two chains.
        .selectExpr("shiftleft(tile, 3) | start AS tile", "start", "bits")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            entries = pa.Table.from_batches([*pending_batches, batch])
            tiles = entries["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            yield _find_edges_in_tiles(entries[:last_tile_start], max_distance)
            pending_batches = entries[last_tile_start:].to_batches()
        if pending_batches:
            yield _find_edges_in_tiles(
                pa.Table.from_batches(pending_batches), max_distance
            )

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "a LONG, b LONG")
    )
