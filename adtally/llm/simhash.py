"""Cluster near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.documents import join_on_doc_key, doc_key, unique_column_name
from adtally.llm.pigeonring import find_near_duplicate_edges
from adtally.operators.components import find_connected_components
from adtally.operators.skew import lookup
from adtally.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the 64-bit SimHash (``bits``) and row count (``copies``) for each document ``key``.

    A bit is set if it is set in over half of the word shingles' XXH64 hashes. Only ASCII letters are
    lowercased. A text shorter than a shingle counts as one shingle; one without words hashes to 0.
    """
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    shingle_args = ", ".join(
        f"get(words, place + {offset})" for offset in range(shingle_words)
    )
    # Each sum packs two bit counters, one in each 32-bit half of a long.
    packed_sums = [
        F.expr(f"sum((hash >>> {bit}) & {1 << 32 | 1}L) AS v{bit}") for bit in range(32)
    ]
    bit_counts = [f"v{bit} % {1 << 32}" for bit in range(32)]
    bit_counts += [f"v{bit} DIV {1 << 32}" for bit in range(32)]
    majority_bits = [
        f"shiftleft(bigint({count} > n / 2), {bit})"
        for bit, count in enumerate(bit_counts)
    ]
    return (
        docs.select(
            doc_key(), F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("words")
        )
        .withColumn("last", F.greatest(F.size("words") - shingle_words, F.lit(0)))
        .selectExpr("key", "words", "explode(sequence(0, last)) AS place")
        .withColumn(
            "hash",
            F.expr(f"IF(size(words) = 0, 0, xxhash64(concat_ws(' ', {shingle_args})))"),
        )
        .groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(place = 0) AS copies"),
            *packed_sums,
        )
        .selectExpr("key", "copies", f"array({', '.join(majority_bits)}) AS majorities")
        .selectExpr(
            "key",
            "copies",
            "aggregate(majorities, 0L, (bits, bit) -> bits | bit) AS bits",
        )
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``fingerprints`` with their cluster's ``first`` key, ``component_id`` and ``size``."""
    simhashes = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct_hashes = materialize(
        simhashes.select("bits").distinct(), "distinct-fingerprints"
    )
    roots = find_connected_components(
        find_near_duplicate_edges(distinct_hashes, max_distance)
    ).toDF("bits", "root")
    with_roots = lookup(simhashes, roots, ["bits"]).withColumn(
        "root", F.coalesce("root", "bits")
    )
    clusters = with_roots.groupBy("root").agg(
        F.min("key").alias("first"),
        F.min("key.doc_id").alias("component_id"),
        F.sum("copies").alias("size"),
    )
    return lookup(with_roots, clusters.filter("size > 1"), ["root"]).selectExpr(
        "key",
        "bits",
        "copies",
        "nvl(first, key) AS first",
        "nvl(component_id, key.doc_id) AS component_id",
        "nvl(size, 1) AS size",
    )


def find_near_duplicate_clusters(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component is identified by its smallest ``doc_id``. Fingerprints are deduplicated for the search.

    Null texts and texts without words have fingerprint zero and are linked as usual. Duplicate rows
    yield one row, but all count towards the size. A component id is null only if all its ids are.
    """
    return _cluster_fingerprints(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``find_near_duplicate_clusters``.

    Retained rows are unchanged. Null ids sort first, and exact duplicates are reduced to one row.
    """
    clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    first_has_duplicates = F.expr("key = first AND copies > 1")
    flags = clusters.filter(F.expr("key != first") | first_has_duplicates).selectExpr(
        "key", "key = first"
    )
    flag_col = unique_column_name(docs, "repeated")
    flagged = join_on_doc_key(docs, flags, flag_col)
    deduplicated = flagged.filter(F.isnull(flag_col))
    if not clusters.filter(first_has_duplicates).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(F.col(flag_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(flag_col)
