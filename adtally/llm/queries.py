"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import find_benchmark_items
from adtally.llm.identifiers import DETECTORS
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.packing import pack_documents
from adtally.llm.quality import fit_quality_model, grade_documents
from adtally.llm.sanitisation import sanitise
from adtally.llm.shards import write_training_shards
from adtally.llm.simhash import find_near_duplicate_clusters
from adtally.llm.tables import READABLE, load_ratings, load_table
from adtally.llm.tokenizer import Tokenizer
from adtally.llm.top_k import exact_top_k, quantise
from adtally.llm.url_filter import ALLOW, BLOCK, classify_urls
from adtally.sources.scratch import scratch_path

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def get_reference_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query, for queries expressible in SQL."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages of three or more lines removed."""
    deduped_df = remove_repeated_lines(load_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    docs_df, benchmark_df = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination_df = find_benchmark_items(
        docs_df.select("doc_id", "text"), benchmark_df
    )
    return contamination_df.select("doc_id", "contaminated", "containment", "matches")


def _format_spans(spans: Column) -> Column:
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what sanitisation masks in each document, without exposing the masked values.

    Includes a count per identifier kind. ``spans`` lists ``kind:start:end`` for identifiers and
    sensitive terms, and ``base_sha256`` is the digest of that list for the identifiers only.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        F.sha2(_format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be readable prose."""
    docs_df = load_table(spark, data_dir, "documents")
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, load_ratings(spark, data_dir)), READABLE
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "keep")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and the banned host words."""
    rules_df = spark.createDataFrame(
        list(URL_RULES), "host STRING, path STRING, verdict STRING"
    )
    classified_df = classify_urls(load_table(spark, data_dir, "pages"), rules_df)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "banned_word"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster at Hamming distance 3."""
    return find_near_duplicate_clusters(load_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to scratch space as shuffled token shards, and return their index."""
    docs_df = load_table(spark, data_dir, "documents")
    return write_training_shards(docs_df, scratch_path(spark, "shards"), Tokenizer())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    vectors_df = quantise(load_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20)


def length_bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training batch assignment for each document chunk."""
    return pack_documents(load_table(spark, data_dir, "documents"), Tokenizer())
