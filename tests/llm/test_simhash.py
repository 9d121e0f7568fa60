import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from adtally.llm.pigeonring import (
    assign_buckets,
    build_key_masks,
    find_near_duplicate_edges,
    find_viable_chains,
)
from adtally.llm.simhash import drop_near_duplicates, find_near_duplicate_clusters
from adtally.session import overridden
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


@pytest.mark.parametrize("parts", [1, 2])
@pytest.mark.parametrize(
    "distance, chain", [(3, 2), (3, 5), (3, 7), (3, 8), (2, 5), (2, 8), (1, 8), (0, 5)]
)
def test_pairs_within_hamming_distance_share_key_and_viable_chain(
    distance, chain, parts
):
    bit_flips = [
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    is_candidate = np.zeros(len(differences), bool)
    for start, mask in build_key_masks(distance, chain, parts):
        viable_indices = find_viable_chains(
            differences, np.full(len(differences), start), distance
        )
        is_candidate[
            viable_indices[differences[viable_indices] & np.uint64(mask) == 0]
        ] = True
    assert is_candidate.all()


def test_chain_filter_prunes_pairs_that_only_share_a_key():
    start, mask = build_key_masks(3, 5)[0]
    differences = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    )
    assert (
        len(
            find_viable_chains(
                differences & ~np.uint64(mask), np.full(100_000, start), 3
            )
        )
        < 10
    )


@pytest.mark.parametrize("max_groups", [1_000, 4])
def test_skewed_buckets_preserve_connected_components(spark, max_groups):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), rng.randint(3, 5)))
        for _ in range(400)
    }
    nodes = corpus.make_df(spark, [(~bits,) for bits in fingerprints], bits=pa.int64())
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        result = find_near_duplicate_edges(
            nodes, group_size=8, max_groups=max_groups
        ).collect()
    actual_edges = [(~a, ~b) for a, b in result]
    expected_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    expected = connected_components(fingerprints, expected_edges)
    assert (
        connected_components(fingerprints, actual_edges) == expected
        and 20 < len(set(expected.values())) < 300
    )


def test_skewed_key_avoids_all_pairs_comparison(spark):
    num_nodes = 2_000
    nodes = spark.range(num_nodes).selectExpr(f"xxhash64(id) & {2**32 - 1} AS bits")
    entries = assign_buckets(
        nodes, max_distance=3, key_chain=5, group_size=8, max_groups=4
    )
    pair_count = (
        entries.groupBy("bucket").count().selectExpr("sum(count * (count - 1) / 2)")
    )
    assert pair_count.head()[0] < 50 * num_nodes


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    rows = [row for row in corpus.edge_case_rows(1_000) if row[0] is not None]
    rows += [
        (900, "ONE"),
        (901, "one\x0b"),
        (902, "É two"),
        (903, "é  two"),
        (904, "é\xa0two"),
    ]
    for group in range(6):
        words = prose(rng, 300).split()
        for variant in range(12):
            rows.append((100 * group + 5 * variant % 12, " ".join(words)))
            words[rng.randrange(len(words))] = rng.choice(corpus.WORDS)
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = connected_components(fingerprints, edges)
    cluster_sizes = Counter(roots[doc_id] for doc_id, _ in rows)

    result = find_near_duplicate_clusters(
        corpus.with_conflicting_columns(documents(spark, rows))
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", roots[n], cluster_sizes[roots[n]])
        for n in sorted(fingerprints)
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_keeps_one_row_per_cluster(spark, no_broadcasts):
    rows = [
        (3, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (None, "d e"),
        (4, "d e"),
        (6, None),
        (7, ""),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, [*rows, (2, "another text")])
    )
    deduplicated = corpus.collect_and_check_passthrough(drop_near_duplicates(docs))
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [(2, "A b c"), (None, "d e"), (6, None), (2, "another text")]
    )


def test_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
