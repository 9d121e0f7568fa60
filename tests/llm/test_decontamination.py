import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm.decontamination import find_benchmark_items
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def benchmark(spark, items):
    return corpus.make_df(spark, items, item_id=pa.int64(), text=pa.string())


def tokenize(text):
    stripped = (
        "".join(filter(str.isalnum, token)) for token in (text or "").lower().split()
    )
    return [word for word in stripped if word]


def shingles(words, width):
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force(text, items):
    doc_shingles = {width: shingles(tokenize(text), width) for width in range(1, 6)}
    matches = set()
    for item_id, item in items:
        if width := min(len(tokenize(item)), 5):
            item_shingles = shingles(tokenize(item), width)
            matches.add(
                (item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles))
            )
    return [
        {"item_id": i, "containment": score}
        for i, score in sorted(matches)
        if score >= 0.8
    ]


@pytest.mark.parametrize("block_hashes", [2_000_000, 1_500])
def test_matches_brute_force_search(spark, block_hashes):
    rng = random.Random(0)
    items = list(
        enumerate(prose(rng, n) for n in [3, 5, 6, 9, 14, 20, 37, 60, 150, 400] * 2)
    )
    rows = corpus.edge_case_rows(1_000)
    for doc_id in range(200):
        words = rng.choice(items)[1].split()
        index = rng.randrange(len(words))
        word = words[index]
        words[index] = rng.choice(
            [f"{word.upper()}!", "other", f"{word} {prose(rng, 300)}"]
        )
        padding = [prose(rng, rng.choice([0, 5, 50, 3_000])) for _ in range(2)]
        rows.append((doc_id, "\n".join([padding[0], " ".join(words), padding[1]])))
    items += [items[4], (50, None), (51, " ... ")]

    docs = corpus.with_conflicting_columns(documents(spark, rows)).withColumn(
        "matches", F.lit("old")
    )
    scored_docs = find_benchmark_items(
        docs, benchmark(spark, items), block_hashes=block_hashes
    )
    result = corpus.collect_and_check_passthrough(scored_docs)
    assert len(result) == len(rows)
    for row in result:
        assert row["matches"] == brute_force(row["text"], items)
        assert row["contaminated"] == bool(row["matches"]) == (row["containment"] > 0)
    assert sum(0 < row["containment"] < 1 for row in result) > 20


def test_containment_threshold_is_inclusive(spark):
    item = [f"w{n}" for n in range(14)]
    docs = documents(
        spark, [(n_words, " ".join(item[:n_words])) for n_words in (11, 12)]
    )
    scored_docs = find_benchmark_items(docs, benchmark(spark, [(None, " ".join(item))]))
    assert dict(scored_docs.select("doc_id", "containment").collect()) == {
        11: 0.0,
        12: 0.8,
    }


def test_empty_tables(spark):
    rows = [(0, "one two three four five")]
    assert (
        find_benchmark_items(documents(spark, []), benchmark(spark, rows)).collect()
        == []
    )
    assert (
        not find_benchmark_items(documents(spark, rows), benchmark(spark, []))
        .head()
        .contaminated
    )
