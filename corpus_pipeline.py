"""Turn raw documents into training batches: quality-filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. All but the last return only the columns of the
``documents`` table. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import find_benchmark_items
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.packing import pack_documents
from adtally.llm.quality import fit_quality_model, grade_documents
from adtally.llm.simhash import drop_near_duplicates
from adtally.llm.tables import READABLE, load_ratings, load_table
from adtally.llm.tokenizer import Tokenizer
from adtally.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts using a classifier fit on the labels in ``sf_dir``.

    If the labels have no low-quality examples, all documents are kept.
    """
    model = fit_quality_model(docs, load_ratings(spark, sf_dir))
    return grade_documents(docs, model, READABLE).filter("keep").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` and drop documents that lose every line.

    Texts with no lines removed, including null and empty ones, pass through unchanged.
    """
    deduplicated = remove_repeated_lines(docs.select(COLUMNS))
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_lines")
        .withColumn("n_chars", F.expr("IF(n_removed = 0, n_chars, length(text))"))
        .select(COLUMNS)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    scored_docs = find_benchmark_items(
        docs.select(COLUMNS), load_table(spark, sf_dir, "benchmark")
    )
    return scored_docs.filter("NOT contaminated").select(COLUMNS)


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a batch. A null or empty text counts as one token."""
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("quality_classifier", keep_readable),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_class),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in scratch space."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
