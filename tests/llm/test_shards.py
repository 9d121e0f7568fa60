import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import addresses
from adtally.llm.feistel import permute
from adtally.llm.shards import read_layout, read_sequences, write_training_shards
from adtally.session import overridden
from tests.llm import corpus
from tests.llm.corpus import documents, prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "a",
    "é",
    "'s",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoding, texts):
    expected = [
        [*encoding.encode_ordinary(text), tokenizer.end_of_text] for text in texts
    ]
    chunk = pa.array(["not part of the chunk", *texts])[1:]
    tokens, counts = tokenizer.encode(chunk)
    assert tokens.tolist() == sum(expected, [])
    assert (
        counts.tolist() == tokenizer.count(chunk).tolist() == list(map(len, expected))
    )


def test_encoding_matches_reference_for_all_whitespace(tokenizer, encoding):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u200b",
        "\ufeff",
    ]
    templates = (
        "a b{0}c d",
        "a b{0}{0}c d",
        "a b{0} c",
        "a {0}b c",
        "a b\n{0}c d",
        "a b\n c{0}",
    )
    texts = [template.format(char) for char in whitespace for template in templates]
    texts += ["it 's 字字 a 😀 <|endoftext|> x'll 12.\nNext é", " " + "long" * 5_000]
    expected = [
        [*encoding.encode_ordinary(text), tokenizer.end_of_text] for text in texts
    ]
    assert tokenizer.encode(pa.array(texts))[0].tolist() == sum(expected, [])


def test_long_whitespace_run_round_trips(tokenizer, encoding):
    text = "a" + " \n" * 600_000 + "b"
    tokens, _ = tokenizer.encode(pa.array([text]))
    assert encoding.decode(tokens[:-1].tolist()) == text


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 4_097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, key=-7)) == list(range(size))


def test_permutation_is_shuffled_and_key_dependent():
    indices = np.arange(10_000)
    permutations = [indices, *(permute(indices, len(indices), key) for key in (0, 1))]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05
    assert permute(indices[-1:], 2**50, 0)[0] < 2**50


def test_shards_decode_to_original_corpus(
    spark, tokenizer, encoding, tmp_path, no_broadcasts
):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, rng.randrange(80))) for n in range(100)
    ] + corpus.edge_case_rows(200)
    docs = corpus.with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows)))
    )
    output_dir = tmp_path / "shards"
    rerun_dir = tmp_path / "again"
    index = sorted(
        write_training_shards(
            docs, str(output_dir), tokenizer, 128, 100, key=5
        ).collect()
    )

    sequences = list(read_sequences(str(output_dir)))
    assert [row.slot for row in index] == list(range(len(sequences)))
    in_corpus_order = sorted(index, key=lambda row: row.sequence_id)
    slots = permute(np.arange(len(index)), len(index), key=5)
    assert [row.slot for row in in_corpus_order] == slots.tolist()
    tokens = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in in_corpus_order]
    )
    *encoded_docs, remainder = np.split(
        tokens, np.flatnonzero(tokens == tokenizer.end_of_text) + 1
    )
    texts = [text or "" for _, text in sorted(set(rows), key=corpus.by_id)]
    assert [
        encoding.decode(doc[:-1].tolist()) for doc in encoded_docs
    ] == texts and len(remainder) == 0

    shard_bytes = [file.read_bytes() for file in sorted(output_dir.glob("shard-*.bin"))]
    assert {len(content) for content in shard_bytes[:-1]} == {100 * 128 * 2}
    for row in index:
        assert zlib.crc32(shard_bytes[row.shard][row.byte_offset :][:256]) == row.crc32
    for slot in (99, 100, 257, len(index), len(index) + 500):
        resumed = read_sequences(str(output_dir), slot)
        assert list(map(bytes, resumed)) == list(map(bytes, sequences[slot:]))

    write_training_shards(
        docs.repartition(5), str(rerun_dir), tokenizer, 128, 100, key=5
    )
    assert [
        file.read_bytes() for file in sorted(rerun_dir.glob("shard-*.bin"))
    ] == shard_bytes
    with pytest.raises(FileExistsError):
        write_training_shards(docs, str(output_dir), tokenizer)


def test_parquet_source_is_sharded_without_materializing(
    spark, tokenizer, encoding, tmp_path, monkeypatch
):
    rng = random.Random(1)
    rows = [(n, prose(rng, rng.randrange(40))) for n in rng.sample(range(150), 150)]
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "shards")
    source_dir.mkdir()
    # The last file contains only duplicates of one row, so most of its blocks get no start offset.
    for file_index, file_rows in enumerate([rows[:100], rows[100:], [max(rows)] * 100]):
        table = pa.table(list(zip(*file_rows)), names=["doc_id", "text"])
        for conflicting_column in ("_metadata", "block", "row"):
            table = table.append_column(conflicting_column, table["text"])
        pq.write_table(table, source_dir / f"{file_index}.parquet", row_group_size=20)
    monkeypatch.setattr(addresses, "BLOCK_ROWS", 32)
    monkeypatch.setattr(
        addresses, "materialize", lambda *_: pytest.fail("the texts were copied")
    )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 5_000}):
        docs = spark.read.parquet(
            str(source_dir), str(source_dir / "1.parquet")
        ).filter("doc_id >= 10")
        index = write_training_shards(docs, output_dir, tokenizer, 64, 50).orderBy(
            "sequence_id"
        )

    sequences = list(read_sequences(output_dir))
    tokens = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in index.collect()]
    )
    doc_spans = spark.read.parquet(f"{output_dir}/documents").orderBy("start").collect()
    actual = [
        (span.doc_id, encoding.decode(tokens[span.start :][: span.n_tokens - 1]))
        for span in doc_spans
    ]
    assert actual == sorted(rows)[10:]
    assert sum(span.n_tokens for span in doc_spans) == len(tokens)


def test_non_parquet_rows_get_unique_addresses(spark, tmp_path):
    (tmp_path / "docs.json").write_text('{"doc_id": 1, "text": "Bake."}\n' * 3)
    rows = addresses.addressed(spark.read.json(str(tmp_path / "docs.json"))).collect()
    assert len({(row.block, row.row) for row in rows}) == 3


def test_empty_input(spark, tokenizer, tmp_path):
    output_dir = str(tmp_path / "shards")
    assert (
        write_training_shards(documents(spark, []), output_dir, tokenizer).collect()
        == []
    )
    assert (
        read_layout(output_dir).n_shards == 0 and list(read_sequences(output_dir)) == []
    )
