"""Corpus-wide passage deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.documents import (
    join_on_doc_key,
    doc_key,
    unique_column_name,
    expand_struct,
)


def _non_blank_indices(lines: Column) -> Column:
    """Return the zero-based indices of the non-blank lines."""
    indices = F.transform(lines, lambda line, index: F.when(line.rlike(r"\S"), index))
    return F.array_compact(indices)


def _window_numbers(line_count: Column, window_lines: int) -> Column:
    window_indices = F.sequence(F.lit(0), line_count - window_lines)
    return F.when(line_count >= window_lines, window_indices).otherwise(F.array())


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so the optimizer can't inline it into a downstream lambda."""
    return F.explode(F.array(expr))


def _deduplicate_windows(docs_df: DataFrame, window_lines: int) -> DataFrame:
    """Return, per document, the indices of the windows that are first occurrences.

    Partial aggregation reduces a window shared by millions of documents to one row per task, and
    only its first occurrence is joined back. Window content is therefore never a join key.
    """
    non_blank_lines = F.filter(_split_lines(), lambda line: line.rlike(r"\S"))
    trimmed_lines = F.transform(
        non_blank_lines, lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    window_index = F.explode(_window_numbers(F.size("lines"), window_lines)).alias(
        "number"
    )
    content = F.slice("lines", F.col("number") + 1, window_lines)
    return (
        docs_df.select(doc_key(), trimmed_lines.alias("lines"))
        .select("key", "lines", window_index)
        # Use two hashes (128 bits), because 64 bits would collide at 10^11 windows.
        .groupBy(F.xxhash64(F.lit(1), content), F.xxhash64(F.lit(2), content))
        .agg(F.min(F.struct("key", "number")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.number"))
    )


def _drop_duplicate_lines(
    lines: Column, line_indices: Column, first_windows: Column, window_lines: int
) -> Column:
    window_indices = _window_numbers(F.size(line_indices), window_lines)
    duplicate_windows = F.array_except(
        window_indices, F.coalesce(first_windows, F.array())
    )
    drop_indices = F.flatten(
        F.transform(
            duplicate_windows, lambda n: F.slice(line_indices, n + 1, window_lines)
        )
    )
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.transform(keep_indices, lambda index: F.get(lines, index))


def remove_repeated_lines(docs_df: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``n_lines`` and ``n_removed``.

    A window is ``window_lines`` consecutive lines. The first occurrence of each window is kept,
    ordered by ``doc_id`` and then position, and every line in a later occurrence is removed. This
    includes duplicates within one document. Blank lines are skipped and never removed, and leading
    and trailing whitespace is ignored. ``n_lines`` counts non-blank lines before deduplication.

    All rows are returned. Null texts and texts shorter than one window are unchanged. Null ids
    sort first. Duplicate rows count as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    temp_cols = [
        unique_column_name(docs_df, name)
        for name in ("firsts", "lines", "places", "kept")
    ]
    first_windows, lines, line_indices, deduped_lines = map(F.col, temp_cols)
    deduped_df = (
        join_on_doc_key(
            docs_df, _deduplicate_windows(docs_df, window_lines), temp_cols[0]
        )
        .withColumn(temp_cols[1], _evaluate_once(_split_lines()))
        .withColumn(temp_cols[2], _evaluate_once(_non_blank_indices(lines)))
        .withColumn(
            temp_cols[3],
            _evaluate_once(
                _drop_duplicate_lines(lines, line_indices, first_windows, window_lines)
            ),
        )
    )
    result = F.struct(
        F.when(F.isnotnull("text"), F.array_join(deduped_lines, "\n")).alias("text"),
        F.size(line_indices).alias("n_lines"),
        (F.size(lines) - F.size(deduped_lines)).alias("n_removed"),
    )
    return expand_struct(deduped_df, result).drop(*temp_cols)
