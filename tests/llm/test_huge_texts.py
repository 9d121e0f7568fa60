"""Check correctness on megabyte-scale synthetic texts that stress regexes and line processing."""

import pyarrow as pa
import pytest

from adtally.llm.decontamination import find_benchmark_items
from adtally.llm.identifiers import find_identifiers
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.packing import pack_documents
from adtally.llm.simhash import fingerprints
from tests.llm.corpus import documents, make_df

LINES = 100_000
TEXTS = [
    "\n".join(f"liné {number}" for number in range(LINES)),
    "samé\n" * LINES,
    " " * 1_200_000,
    "7" * 300_000,
]


@pytest.fixture
def docs(spark):
    return documents(spark, enumerate(TEXTS))


def test_line_dedup(docs):
    counts = (
        remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed").collect()
    )
    assert sorted(counts) == [
        (0, LINES, 0),
        (1, LINES, LINES - 1),
        (2, 0, 0),
        (3, 1, 0),
    ]


def test_fingerprints(spark, docs):
    all_docs = docs.union(documents(spark, [(9, "samé samé samé")]))
    hashes = dict(fingerprints(all_docs).select("key.doc_id", "bits").collect())
    assert hashes[1] == hashes[9] and hashes[2] == 0 and len(set(hashes.values())) == 4


def test_decontamination(spark, docs):
    items = make_df(spark, [(5, TEXTS[0][-110:])], item_id=pa.int64(), text=pa.string())
    contaminated_docs = find_benchmark_items(docs, items).filter("contaminated")
    assert contaminated_docs.select("doc_id", "containment").collect() == [(0, 1.0)]


def test_identifiers():
    spans = find_identifiers(pa.array([f"{text} x a@example.org" for text in TEXTS]))
    starts = [len(text) + 3 for text in TEXTS]
    assert spans == {
        row: [("email", start, start + 13)] for row, start in enumerate(starts)
    }


def test_packing(docs, tokenizer):
    token_counts = dict(
        pack_documents(docs, tokenizer).groupBy("doc_id").sum("n_tokens").collect()
    )
    assert token_counts == dict(enumerate(tokenizer.count(pa.array(TEXTS))))
