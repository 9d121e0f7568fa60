"""Redact identifiers and the terms from which they could be inferred.

Based on Sánchez and Batet, "C-sanitized" (2016). Each distinct identifier is a protected entity c
with information content IC(c) = -log p(c). A term t reveals PMI(c; t) = log p(c | t) / p(c) of that
information. PMI / IC is the term's *disclosure* risk: 1 if it only occurs with the entity, 0 if the
two are independent. All probabilities are relative document frequencies in the corpus.
"""

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.documents import (
    join_on_doc_key,
    doc_key,
    unique_column_name,
    expand_struct,
)
from adtally.llm.identifiers import Span, normalise_identifier, find_identifiers
from adtally.llm.tasks import map_texts, text_or_empty
from adtally.operators.skew import lookup
from adtally.sources.scratch import materialize, materialize_with_size_check

TERM = r"[\p{L}\p{M}\p{N}]+"
# Generalisation levels: a term is truncated to this many characters and suffixed with "*".
STEM_LENGTHS = (5, 3)
GENERALISED, REMOVED = "generalised", "removed"

_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_STRING_LIST_TYPE = pa.list_(pa.string())


def _find_words_outside_spans(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Return the start and end offsets of words that do not overlap any span."""
    in_span = np.zeros(len(text), bool)
    for span in spans:
        in_span[span.start : span.end] = True
    prefix_sums = [0, *np.cumsum(in_span).tolist()]
    word_spans = (match.span() for match in regex.finditer(TERM, text))
    return [
        (start, end)
        for start, end in word_spans
        if prefix_sums[start] == prefix_sums[end]
    ]


def _extract_entities(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``text_hash``, distinct ``entities`` and words for rows with an identifier.

    ``enclosed`` holds the words that occur only inside identifiers, and ``free`` holds the rest.
    """

    def extract_chunk(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row, spans in find_identifiers(texts).items():
            text = texts[row].as_py()
            entities = {normalise_identifier(text, span) for span in spans}
            free_words = {
                text[start:end] for start, end in _find_words_outside_spans(text, spans)
            }
            results[row] = sorted(entities), sorted(
                set(regex.findall(TERM, text)) - free_words
            )
        return pa.array(
            results,
            pa.struct({"entities": _STRING_LIST_TYPE, "enclosed": _STRING_LIST_TYPE}),
        )

    extracted = map_texts(
        extract_chunk, "entities ARRAY<STRING>, enclosed ARRAY<STRING>"
    )
    free_words = F.array_except(_extract_distinct_words(), "found.enclosed")
    return (
        docs.select("doc_id", "text", extracted.alias("found"))
        .filter("found IS NOT NULL")
        .select(
            doc_key(),
            F.xxhash64("text").alias("text_hash"),
            "found.*",
            free_words.alias("free"),
        )
    )


def _extract_distinct_words() -> Column:
    return F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), 0))


def _stem(term: Column, length: int) -> Column:
    return F.concat(F.left(term, F.lit(length)), F.lit("*"))


def _with_stems(words: Column) -> Column:
    """Return the distinct lowercased ``words`` together with their stems."""
    forms = F.transform(
        F.transform(words, lambda word: F.lower(word)),
        lambda term: F.array(term, *(_stem(term, length) for length in STEM_LENGTHS)),
    )
    return F.array_distinct(F.flatten(forms))


def _count_document_frequencies(docs: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the document frequency of each of ``forms``. The result may include other forms."""
    target_forms, is_small = materialize_with_size_check(forms, "forms")
    if target_forms.isEmpty():
        return target_forms.withColumn("form_docs", F.lit(0))
    occurrences = docs.select(
        F.explode(_with_stems(_extract_distinct_words())).alias("form")
    )
    if is_small:
        occurrences = occurrences.join(F.broadcast(target_forms), "form", "left_semi")
    return occurrences.groupBy("form").agg(F.count("*").alias("form_docs"))


def _explode_forms(doc_entities: DataFrame) -> DataFrame:
    """Explode into ``key`` and ``form`` rows. ``is_free`` flags forms found outside identifiers."""

    def tag_forms(forms: Column, is_free: bool) -> Column:
        flag = F.lit(is_free).alias("is_free")
        return F.transform(forms, lambda form: F.struct(form.alias("form"), flag))

    free = F.col("free")
    enclosed = F.array_except(_with_stems(F.col("enclosed")), free)
    return doc_entities.withColumn("free", _with_stems(free)).select(
        "key", F.inline(F.concat(tag_forms(free, True), tag_forms(enclosed, False)))
    )


def _disclosure_risk(cooccurrences: Column, n_docs: int) -> Column:
    information = F.log(n_docs / F.col("entity_docs"))
    return F.try_divide(
        information + F.log(cooccurrences / F.col("form_docs")), information
    )


def revealing_terms(
    docs: DataFrame, max_disclosure: float = 0.95, min_texts: int = 2
) -> DataFrame:
    """Return each ``term`` whose ``disclosure`` of any entity exceeds ``max_disclosure``.

    A term co-occurs with an entity if both appear anywhere in the same document. It must co-occur,
    outside any identifier, in at least ``min_texts`` distinct texts. Otherwise, every word unique
    to a single text and its exact duplicates would appear to disclose the entity.
    ``stem_length`` is the length of the longest stem that is safe for all entities, or 0 if none is.
    """
    n_docs = docs.count()
    doc_entities = materialize(_extract_entities(docs), "identified")
    mentions = (
        doc_entities.select("key", "text_hash", F.explode("entities").alias("entity"))
        .groupBy("key", "text_hash", "entity")
        .agg(F.count("*").alias("copies"))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_docs"),
            F.expr("count(DISTINCT text_hash) AS seen"),
        )
        .filter((F.col("seen") >= min_texts) & (F.col("entity_docs") < n_docs))
        .drop("seen")
    )
    mentions = materialize(lookup(mentions, entities, ["entity"], "inner"), "mentions")
    max_entity_counts = materialize(
        mentions.groupBy("key").agg(F.max("entity_docs").alias("entity_docs")),
        "commonest-entities",
    )
    forms = _explode_forms(
        lookup(doc_entities, max_entity_counts.select("key"), ["key"], "inner")
    )
    form_counts = _count_document_frequencies(docs, forms.select("form").distinct())

    # A pair's co-occurrence count is at most its smaller document frequency. The resulting upper
    # bound on disclosure is non-decreasing in entity frequency, so a form that cannot reveal a
    # document's most frequent entity cannot reveal any, and is pruned before generating pairs.
    may_reveal = (
        _disclosure_risk(F.least("entity_docs", "form_docs"), n_docs) > max_disclosure
    )
    with_counts = lookup(
        lookup(forms, form_counts, ["form"], "inner"),
        max_entity_counts,
        ["key"],
        "inner",
    )
    candidates = with_counts.filter(may_reveal).drop("entity_docs").distinct()
    distinct_text_count = F.expr("count(DISTINCT IF(is_free, text_hash, NULL)) AS seen")
    unsafe_forms = materialize(
        candidates.join(mentions, "key")
        .filter(may_reveal)
        .groupBy("entity", "entity_docs", "form", "form_docs")
        .agg(F.sum("copies").alias("together"), distinct_text_count)
        .filter(F.col("seen") >= min_texts)
        .groupBy("form")
        .agg(F.max(_disclosure_risk(F.col("together"), n_docs)).alias("disclosure"))
        .filter(F.col("disclosure") > max_disclosure),
        "unsafe-forms",
    )
    stems = (
        unsafe_forms.filter(~F.col("form").endswith("*"))
        .withColumnRenamed("form", "term")
        .withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .withColumn("form", _stem(F.col("term"), F.col("length")))
    )
    safe_length = "IF(stem_disclosure IS NULL AND length < length(term), length, 0)"
    return (
        lookup(stems, unsafe_forms.toDF("form", "stem_disclosure"), ["form"])
        .groupBy("term", "disclosure")
        .agg(F.expr(f"max({safe_length}) AS stem_length"))
    )


def _redact_text(
    text: str, spans: list[Span], stem_lengths: dict[str, int]
) -> tuple[str, list[Span]]:
    edits = [(span, f"[{span.kind.upper()}]") for span in spans]
    for start, end in _find_words_outside_spans(text, spans) if stem_lengths else ():
        if length := stem_lengths.get(text[start:end]):
            edits.append(
                (Span(GENERALISED, start, end), f"{text[start : start + length]}*")
            )
        elif length == 0:
            edits.append((Span(REMOVED, start, end), "[REMOVED]"))
    edits.sort(key=lambda edit: edit[0].start)
    parts, cursor = [], 0
    for span, replacement in edits:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:], [span for span, _ in edits]


def _redact_batch(texts: pa.Array, words: pa.Array) -> pa.Array:
    """Return the redacted text and spans for each row, or null if the text is unchanged."""
    identifiers = find_identifiers(texts)
    rows_with_terms = np.flatnonzero(
        words.is_valid().to_numpy(zero_copy_only=False)
    ).tolist()
    redacted = [None] * len(texts)
    for row in {*identifiers, *rows_with_terms}:
        stem_lengths = {
            entry["word"]: entry["stem_length"] for entry in words[row].as_py() or ()
        }
        redacted[row] = _redact_text(
            texts[row].as_py(), identifiers.get(row, []), stem_lengths
        )
    return pa.array(
        redacted, pa.struct({"text": pa.string(), "spans": _SPAN_LIST_TYPE})
    )


def sanitise(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Redact ``text`` and add ``spans``: each edit's ``kind`` and original ``start`` and ``end``.

    Identifiers are replaced with tags such as ``[EMAIL]``; if two overlap, the first tag covers both.
    Each of ``terms`` (by default the ``revealing_terms`` of ``docs``) is truncated to its safe
    stem or removed wherever it occurs, including in documents without an identifier.

    All rows are returned. Null and empty texts are unchanged and have no spans. Duplicate rows
    get the same result, and a null id is treated like any other id.
    """
    terms = materialize(
        revealing_terms(docs) if terms is None else terms, "revealing-terms"
    )
    words_col = unique_column_name(docs, "words")
    edit_col = unique_column_name(docs, "edit")
    if terms.isEmpty():
        docs_with_terms = docs.withColumn(words_col, F.lit(None).cast("ARRAY<INT>"))
    else:
        doc_words = docs.select(doc_key(), "text").select(
            "key", F.explode(_extract_distinct_words()).alias("word")
        )
        matches = lookup(
            doc_words.withColumn("term", F.lower("word")), terms, ["term"], "inner"
        )
        matches_by_doc = matches.groupBy("key").agg(
            F.collect_set(F.struct("word", "stem_length"))
        )
        docs_with_terms = join_on_doc_key(docs, matches_by_doc, words_col)
    spans_type = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    redact_udf = F.arrow_udf(
        _redact_batch, f"text STRING, spans {spans_type}"
    ).asNondeterministic()
    result = F.struct(
        F.coalesce(F.col(edit_col)["text"], "text").alias("text"),
        F.coalesce(F.col(edit_col)["spans"], F.array()).alias("spans"),
    )
    redacted = docs_with_terms.withColumn(
        edit_col, redact_udf(text_or_empty(), words_col)
    )
    return expand_struct(redacted, result).drop(words_col, edit_col)
