import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.packing import (
    assign_bucketed_batches,
    find_optimal_boundaries,
    pack_documents,
)
from tests.llm import corpus


def total_padding(histogram, boundaries):
    return sum(
        count * (min(bound for bound in boundaries if bound >= length) - length)
        for length, count in histogram.items()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimise_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*splits, max_length)
        for count in range(num_buckets)
        for splits in combinations(shorter_lengths, count)
    ]
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert tuple(boundaries) in candidates
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, candidate) for candidate in candidates
    )


def test_batches_cover_all_tokens_and_fill_token_budget(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([7, rng.randint(1, 64), rng.randint(1, 300)]))
        for n in range(900)
    ]
    rows += [(900, None), (901, 0), (902, 128), (None, 5), (903, 9), (903, 9)]
    lengths = corpus.make_df(spark, rows, doc_id=pa.int64(), n_tokens=pa.int32())
    chunks = assign_bucketed_batches(
        lengths, max_length=64, buckets=4, token_budget=200
    ).collect()

    expected = [
        (doc_id, start // 64, start, min(size - start, 64))
        for doc_id, size in rows
        for start in range(0, size or 0, 64)
    ]
    assert Counter(chunk[:4] for chunk in chunks) == Counter(expected)
    boundaries = find_optimal_boundaries(Counter(size for *_, size in expected), 4)
    batches = defaultdict(list)
    for chunk in chunks:
        assert chunk.padded_length == min(
            bound for bound in boundaries if bound >= chunk.n_tokens
        )
        batches[chunk.batch_id, boundaries[chunk.bucket]].append(chunk.position)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in batches.values()
    )
    free_slots = [
        (length, 200 // length - len(positions))
        for (_, length), positions in batches.items()
    ]
    partial_batch_lengths = [length for length, free in free_slots if free]
    assert min(free for _, free in free_slots) == 0 and len(
        partial_batch_lengths
    ) == len(set(partial_batch_lengths))
    assert Counter(
        assign_bucketed_batches(lengths.repartition(7), 64, 4, 200).collect()
    ) == Counter(chunks)


def test_packing_preserves_document_token_counts(spark, tokenizer, encoding):
    rows = corpus.edge_case_rows(0)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    expected = Counter()
    for doc_id, text in rows:
        expected[doc_id] += len(encoding.encode_ordinary(text or "")) + 1
    token_counts = pack_documents(docs, tokenizer).groupBy("doc_id").sum("n_tokens")
    assert dict(token_counts.collect()) == expected


def test_empty_input(spark, tokenizer):
    assert pack_documents(corpus.documents(spark, []), tokenizer).collect() == []
