"""End-to-end tests for the queries and the corpus pipeline on Parquet datasets."""

import random
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adtally.llm import queries
from adtally.llm.__main__ import main
from adtally.llm.tables import load_table
from adtally.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import junk, prose
from tests.results import assert_same_rows

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": LONG, "text": TEXT},
}


def write_dataset(data_dir, texts=(), **tables):
    tables["documents"] = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts
    ]
    for name, column_types in SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "url_verdicts", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_reference_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_personal_data_report(spark, tmp_path):
    # The email address, IP address and phone number are synthetic.
    texts = [(0, "é 192.0.2.1@example.org, +1 555 010 0199"), (1, None)]
    spans = "email:2:23,ip:2:11,phone:25:40"
    assert sorted(
        queries.personal_data_report(spark, write_dataset(tmp_path, texts)).collect()
    ) == [
        (0, 1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: "\n".join(prose(rng, 40) for _ in range(4)) for n in range(60)}
    texts |= {n: junk(rng, 100) for n in range(60, 100)}
    benchmark_text = prose(rng, 25)
    long_line = prose(rng, 3_000)
    unique_line = prose(rng, 40)
    texts |= {100: texts[0], 101: f"{unique_line}\n{texts[1]}", 102: long_line}
    texts |= {
        103: f"{long_line} Bababa.",
        104: f"{prose(rng, 200)} {benchmark_text}",
        105: None,
        106: "",
    }
    labels = [(n, int(n < 60), None) for n in range(10, 90)]
    data_dir = write_dataset(
        tmp_path, texts.items(), labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs = corpus.with_conflicting_columns(load_table(spark, data_dir, "documents"))
    remaining_ids = set(texts)
    removed_by_stage = [{*range(60, 100), 105, 106}, {100}, {103}, {104}, set()]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_by_stage, strict=True
    ):
        if name == "packing":
            assert docs.columns == list(SCHEMAS["documents"])
            assert docs.filter("doc_id = 101").head() == (
                101,
                unique_line,
                None,
                None,
                len(unique_line),
            )
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir), name),
            remaining_ids - removed_ids,
        )
        assert {row.doc_id for row in docs.collect()} == remaining_ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = corpus.edge_case_rows(0)
    data_dir = write_dataset(
        tmp_path, rows, labels=[(None, None, None)], benchmark=[(None, None)]
    )
    docs = corpus.with_conflicting_columns(load_table(spark, data_dir, "documents"))
    expected = Counter(rows)
    if name == "simhash_near_dedup":
        expected = Counter(set(rows) - set(rows[1:3]))
    assert (
        Counter(row[:2] for row in stage(spark, docs, data_dir).collect()) == expected
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_dataset(tmp_path, [(0, "a b c"), (1, "A B C")])
    output_dir = str(tmp_path / "classes")
    main(["simhash_classes", "--data", data_dir, "--output", output_dir])
    assert [row.component_id for row in spark.read.parquet(output_dir).collect()] == [
        0,
        0,
    ]
