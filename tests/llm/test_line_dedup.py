import random
from collections import Counter

import pytest

from adtally.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    by_id,
    collect_and_check_passthrough,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicate_indices = set()
        for start in range(len(nonblank_indices) - width + 1):
            window = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + width]
            )
            if window in seen:
                duplicate_indices.update(nonblank_indices[start : start + width])
            seen.add(window)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results[doc_id] = (
            doc_id,
            text and deduplicated,
            len(nonblank_indices),
            len(duplicate_indices),
        )
    return Counter(results[doc_id] for doc_id, _ in rows)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = ["a b c d", "x a b c d y", "a b z c d", "p q r p q r", "b c d"]
    docs = documents(spark, enumerate(text.replace(" ", "\n") for text in texts))
    actual = [
        row.text.replace("\n", " ")
        for row in sorted(remove_repeated_lines(docs).collect())
    ]
    assert actual == ["a b c d", "x y", "a b z c d", "p q r", ""]


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference(spark, no_broadcasts, width):
    rng = random.Random(width)
    lines = ["menu", "menu", " menu\r", "home", "über", "", "  ", "a", "b", "ab"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(150)]
    rows += [
        *edge_case_rows(200),
        (300, "\n".join(str(n % 9_000) for n in range(20_000))),
    ]
    docs = with_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    result = collect_and_check_passthrough(remove_repeated_lines(docs, width))
    actual = Counter(
        (r["doc_id"], r["text"], r["n_lines"], r["n_removed"]) for r in result
    )
    assert actual == brute_force(rows, width)


def test_downstream_filter_does_not_recompute_split(spark):
    def count_split_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("split(")

    result = remove_repeated_lines(
        spark.range(2).selectExpr("id doc_id", "string(id) text")
    )
    assert (
        count_split_calls(result.filter("n_removed < n_lines"))
        == count_split_calls(result)
        == 1
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
