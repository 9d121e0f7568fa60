"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pé", "ra", "si", "to", "vü", "wa", "ze")
WORDS = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
# Column names that collide with the operators' temporary columns or need quoting.
CONFLICTING_COLUMNS = (
    "key Fields firsts lines places kept found words edit repeated entries listed best start a.b"
).split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words)).capitalize() + "."


def junk(rng: random.Random, words: int) -> str:
    template = rng.choice(["{} |", "{}###", "{0} {0} {0} {0}"])
    return " ".join(template.format(word) for word in rng.choices(WORDS, k=words))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to three partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return null, empty, blank, very long and unspaced texts, a duplicate row and a null id."""
    rng = random.Random(first_id)
    texts = [None, "", " \n\t\n ", prose(rng, 30_000), "x" * 100_000, "\U0001f600 İß"]
    duplicate_row = (first_id + len(texts), prose(rng, 12))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, prose(rng, 12)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that the conflicting columns passed through unchanged."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == {name: 1} for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by id, nulls first."""
    return row[0] is not None, row[0]
