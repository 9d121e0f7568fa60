"""Tests for PII redaction. All names, addresses, card numbers and phone numbers are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.identifiers import DETECTORS, find_identifiers
from adtally.llm.sanitisation import revealing_terms, sanitise
from tests.llm import corpus
from tests.llm.corpus import documents, prose

FRAGMENTS = [
    "a",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "1",
    "25",
    "300",
    "a@b.c",
    "1.2.3.4",
    "4111 1111 ",
]


def find_identifier_kinds(text):
    return [span.kind for span in find_identifiers(pa.array([text])).get(0, [])]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "é", "\U0001f600"]), max_size=25).map("".join)
)
def test_identifiers_match_regex_reference(text):
    expected = [
        (kind, *match.span())
        for kind, detector in DETECTORS.items()
        for match in re.finditer(detector.pattern, text)
        if detector.is_valid(match[0])
    ]
    assert find_identifiers(pa.array([text])).get(0, []) == sorted(
        expected, key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("a@b.c_d@e.f", ["email", "email"]),
        ("10.0.0.255, 10.0.0.256, 999.1.2.3.4, 0010.0.0.1", ["ip", "ip"]),
        ("4111-1111-1111-1111, 4111-1111-1111-1112, 4111 1111 1111 1111 7", ["card"]),
        ("+1 (555) 010-0199, +12 345", ["phone"]),
        ("+378282246310005", ["phone", "card"]),
    ],
)
def test_matches_are_validated_and_not_retried(text, kinds):
    assert find_identifier_kinds(text) == kinds


def test_scans_long_character_runs_in_linear_time():
    assert find_identifier_kinds(
        "a" * 300_000 + " a@b.c, " + "7" * 300_000 + ", 1.2.3.4"
    ) == ["email", "ip"]


def make_disclosure_corpus():
    """Build rows where two names co-occur with one email address.

    Only one of the names shares a stem with other words. Five distinct documents also share a
    passage containing an IP address, and its words appear in no other document.
    """
    rng = random.Random(0)
    rows = [(n, f"{prose(rng, 20)} write to the halvers") for n in range(100)]
    rows += [
        (
            100 + n,
            f"{prose(rng, 5)} write to Halvesson Quixby qx@example.org {prose(rng, 5)}",
        )
        for n in range(12)
    ]
    rows += [(120, "Ask QUIXBY and Halvesson.")]
    rows += [(130 + n, f"{n}. {'so ' * 10}copied Jorvik 192.0.2.7") for n in range(5)]
    return rows


def test_flags_only_terms_that_disclose_an_entity(spark):
    terms = revealing_terms(documents(spark, make_disclosure_corpus())).collect()
    # log((12 / 13) / (12 / 118)) / log(118 / 12)
    high_disclosure = pytest.approx(0.96498, abs=1e-5)
    full_disclosure = pytest.approx(1)
    assert sorted((row.term, row.stem_length, row.disclosure) for row in terms) == [
        ("copied", 0, full_disclosure),
        ("halvesson", 5, high_disclosure),
        ("jorvik", 0, full_disclosure),
        ("quixby", 0, high_disclosure),
        ("so", 0, full_disclosure),
    ]


def test_redacts_pii_and_preserves_clean_documents(spark, no_broadcasts):
    rows = [
        *make_disclosure_corpus(),
        *corpus.edge_case_rows(200),
        (300, "\U0001f600 +378282246310005!"),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    result = corpus.collect_and_check_passthrough(sanitise(docs))
    assert len(result) == len(rows)
    by_id = {row["doc_id"]: row for row in result}
    assert by_id[120]["text"] == "Ask [REMOVED] and Halve*."
    assert "write to Halve* [REMOVED] [EMAIL] " in by_id[100]["text"]
    assert by_id[130]["text"] == f"0. {'[REMOVED] ' * 12}[IP]"
    assert by_id[300]["text"] == "\U0001f600 [PHONE]!"
    spans = [tuple(span.values()) for span in by_id[300]["spans"] + by_id[120]["spans"]]
    assert spans == [
        ("phone", 2, 18),
        ("card", 3, 18),
        ("removed", 4, 10),
        ("generalised", 15, 24),
    ]
    for doc_id, text in rows[:100] + corpus.edge_case_rows(200):
        assert (by_id[doc_id]["text"], by_id[doc_id]["spans"]) == (text, [])


def with_background_texts(texts):
    """Return (doc_id, text) rows for the texts plus 100 background documents of common words."""
    return list(enumerate([*texts, *(f"{n} and so on" for n in range(100))]))


def collect_disclosures(spark, rows):
    return dict(
        revealing_terms(documents(spark, rows)).select("term", "disclosure").collect()
    )


def test_redacts_name_far_from_identifier(spark):
    filler = "and so on " * 200
    rows = with_background_texts(
        f"Quixby\n{filler}{n} qx@example.org" for n in range(3)
    )
    texts = dict(sanitise(documents(spark, rows)).select("doc_id", "text").collect())
    assert texts == dict(
        with_background_texts(f"[REMOVED]\n{filler}{n} [EMAIL]" for n in range(3))
    )


def test_term_entity_cooccurrence_never_lowers_disclosure(spark):
    adjacent_texts = [f"{n} Quixby quixby@example.org" for n in range(3)]
    distant_text = f"Quixby {'and so on ' * 4}quixby@example.org"
    embedded_text = "so quixby@example.org"
    rows = with_background_texts([*adjacent_texts, distant_text, embedded_text])
    assert collect_disclosures(spark, [*rows, rows[0]]) == {"quixby": pytest.approx(1)}


def test_scores_terms_against_each_entity_in_document(spark):
    filler = "and so on " * 10
    texts = [f"Quixby Halvesson {filler}{n} qx@example.org" for n in range(12)]
    texts[:2] = [f"Jorvik {text} 192.0.2.7" for text in texts[:2]]
    rows = with_background_texts([*texts, "Quixby Halvesson", "Halvesson"])
    actual = collect_disclosures(
        spark, [(doc_id, f"{text} all@example.org") for doc_id, text in rows]
    )
    # log(114 / 13) / log(114 / 12); with 14 documents, Halvesson is just under the threshold.
    assert actual == pytest.approx({"quixby": 0.96445, "jorvik": 1}, abs=1e-5)


def test_shared_passage_counts_in_each_distinct_document(spark):
    passage = f"{'and so on ' * 4}Jorvik 192.0.2.7"
    rows = with_background_texts(
        f"{prose(random.Random(n), 10)} {passage}" for n in range(2)
    )
    assert collect_disclosures(spark, rows) == {"jorvik": pytest.approx(1)}


def test_exact_duplicates_do_not_establish_disclosure(spark):
    duplicate_text = f"Jorvik 192.0.2.7 {'and so on ' * 8}Jorvik 192.0.2.7"
    assert (
        collect_disclosures(
            spark, with_background_texts([*[duplicate_text] * 30, "so 192.0.2.7"])
        )
        == {}
    )


def test_entity_in_every_document_has_no_revealing_terms(spark):
    docs = documents(spark, [(0, "mail me a@b.c"), (1, "mail you a@b.c")])
    assert sorted(row.text for row in sanitise(docs).collect()) == [
        "mail me [EMAIL]",
        "mail you [EMAIL]",
    ]


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []
