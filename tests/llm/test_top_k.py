import math
import random

import pyarrow as pa
import pytest

from adtally.llm import top_k
from adtally.llm.top_k import MAX_SCORE, exact_top_k, quantise
from tests.llm.corpus import make_df, with_conflicting_columns


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force(rows, queries, k):
    hits = []
    for query_id, query in queries:
        candidates = [row for row in rows if row[0] != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(hits)


def search(spark, rows, queries, k, **options):
    vectors = with_conflicting_columns(make_vectors_df(spark, rows))
    hits = exact_top_k(vectors, make_vectors_df(spark, queries), k, **options)
    return sorted(map(tuple, hits.collect()))


def test_top_k_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choices(range(-3, 4), k=rng.choice([2, 4, 4]))) for n in range(-50, 250)
    ]
    rows += [(n, [3, 3, 3, 3]) for n in range(300, 450)] + [(500, []), rows[7]]
    invalid_rows = [(600, None), (601, [1, None]), (None, [9, 9])]
    queries = rows[::15]
    actual = search(
        spark,
        rows + invalid_rows,
        queries * 2 + invalid_rows,
        5,
        bins=16,
        block_size=400,
    )
    assert actual == brute_force(rows, queries, 5)


def test_scores_and_ids_at_int64_limits(spark):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *(rng.randint(-(2**63), 2**63 - 1) for _ in range(60))]
    rows = [(n, [2**29, rng.randint(0, 1)]) for n in ids]
    assert search(spark, rows, rows[:4], 3, bins=2**16) == brute_force(
        rows, rows[:4], 3
    )


def test_large_magnitude_vectors_are_ranked_with_clamped_scores(spark):
    rows = [(0, [2**40 + 1]), (1, [2**40]), (2, [-(2**62)]), (3, [2**20 + 1])]
    scores = [hit[2:] for hit in search(spark, rows, rows[:1], 3, bins=2**16)]
    assert scores == [(1, MAX_SCORE), (3, (2**40 + 1) * (2**20 + 1)), (2, -MAX_SCORE)]


def test_prunes_ties_before_final_ranking(spark, monkeypatch):
    original_best = top_k._best
    monkeypatch.setattr(
        top_k,
        "_best",
        lambda vectors, queries, _: original_best(vectors, queries, 10**6),
    )
    rows = [(n, [1]) for n in range(5_000)]
    assert 3 <= len(search(spark, rows, rows[:1], 3)) <= 6


@pytest.mark.parametrize("count, asked", [(3, 2), (1, 1), (3, 0), (0, 2)])
def test_small_or_empty_input(spark, count, asked):
    rows = [(0, [1, -2]), (1, [-5, 3]), (2, [0, 0])]
    expected = brute_force(rows[:count], rows[:asked], 20)
    assert search(spark, rows[:count], rows[:asked], 20) == expected


def test_quantise_floors_values_and_drops_null_or_non_finite_embeddings(spark):
    rows = enumerate([[0.5, -0.001, 0.99], None, [None], [math.nan], [-math.inf], []])
    embeddings = make_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    assert dict(quantise(embeddings).collect()) == {0: [32, -1, 63], 5: []}
