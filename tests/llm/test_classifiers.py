"""Quality and toxicity classifier tests. The toxic terms "grok..." and "snarf" are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.linear import SparseRows, sigmoid
from adtally.llm.quality import (
    fit_cumulative_link,
    fit_quality_model,
    grade_documents,
    style_features,
)
from adtally.llm.toxicity import (
    fit_chain_links,
    fit_toxicity_chain,
    score_toxicity,
    word_features,
)
from adtally.llm.training import SampleLimits, collect_labelled_sample
from tests.llm import corpus
from tests.llm.corpus import documents, make_df, junk, prose

LONG = pa.int64()


def test_cumulative_link_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 2))
    weights = [1.5, -1.0]
    thresholds = [-2.0, 0.0, 0.5]
    tail_probs = sigmoid((values @ weights)[:, None] - thresholds)
    grades = (rng.random((len(values), 1)) < tail_probs).sum(axis=1)
    offsets = np.arange(0, values.size + 1, 2)
    columns = np.tile([0, 1], len(values))
    model = fit_cumulative_link(
        SparseRows(offsets, columns, values.ravel()), grades, penalty=0.1
    )
    assert model.weights == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_quality_model_predicts_held_out_grades(spark):
    rng = random.Random(0)
    generators = [junk, lambda *args: f"{junk(rng, 6)} {prose(*args)}", prose]
    rows = [
        (n, generators[n % 3](rng, 60)) for n in range(600)
    ] + corpus.edge_case_rows(1_000)
    ratings = [(n, 1 + 2 * (n % 3)) for n in range(450)]
    ratings += [(0, 1), (450, None), (None, 5), (1_000, 5)]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    model = fit_quality_model(docs, make_df(spark, ratings, doc_id=LONG, grade=LONG))
    result = corpus.collect_and_check_passthrough(
        grade_documents(docs, model, min_grade=3)
    )

    assert len(result) == len(rows) and model.grades.tolist() == [1, 3, 5]
    by_id = {row["doc_id"]: row for row in result}
    errors = [by_id[n]["expected_grade"] - (1 + 2 * (n % 3)) for n in range(450, 600)]
    assert np.mean(np.abs(errors)) < 0.5
    assert all(by_id[n]["keep"] == (n % 3 > 0) for n in range(450, 600))
    assert [by_id[n]["expected_grade"] for n in range(1_000, 1_003)] == [1, 1, 1]
    assert [by_id[n]["keep"] for n in range(1_000, 1_004)] == [
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "rated, wanted", [([], (None, None, True)), ([(0, 1)], (1.0, 0.0, False))]
)
def test_grading_with_too_few_ratings(spark, rated, wanted):
    docs = documents(spark, [(0, "some text")])
    model = fit_quality_model(docs, make_df(spark, rated, doc_id=LONG, grade=LONG))
    assert grade_documents(docs, model, min_grade=2).head()[2:] == wanted
    assert grade_documents(documents(spark, []), model, min_grade=2).collect() == []


def test_sample_is_bounded_deduplicated_and_partition_independent(spark):
    docs = documents(spark, [(n, f"text {n % 400:05d}") for n in range(1_200)])
    labels = docs.selectExpr("doc_id", "double(doc_id) AS label")

    def sample_labels(df, limits):
        return collect_labelled_sample(df, labels, style_features, limits)[1][
            :, 0
        ].tolist()

    sample = sample_labels(docs, SampleLimits(rows=50, text_bytes=10_000))
    assert len(set(sample)) == 50 and max(sample) < 400
    assert (
        sample_labels(docs.repartition(5), SampleLimits(rows=50, text_bytes=205))
        == sample[:20]
    )


def make_toxic_rows(count):
    """Yield labelled texts. A text containing "snarf" is a threat only if it is also toxic."""
    rng = random.Random(1)
    for doc_id in range(count):
        toxic = rng.random() < 0.3
        has_threat_term = rng.random() < 0.4
        suffix = (
            toxic * f" Grok{rng.choice(corpus.WORDS)}!" + has_threat_term * " snarf"
        )
        yield doc_id, prose(rng, rng.choice([10, 200])) + suffix, int(toxic), int(
            toxic and has_threat_term
        )


def test_toxicity_chain_predicts_held_out_categories(spark):
    rows = list(make_toxic_rows(800))
    labels = [
        (n, toxic, threat if n % 5 else None) for n, _, toxic, threat in rows[:600]
    ]
    texts = [row[:2] for row in rows] + corpus.edge_case_rows(1_000)
    texts.append((2_000, prose(random.Random(2), 30_000) + " groklike"))
    docs = corpus.with_conflicting_columns(documents(spark, texts))
    labels_df = make_df(
        spark, [*labels, (None, 1, 1)], doc_id=LONG, toxic=LONG, threat=LONG
    )
    chain = fit_toxicity_chain(docs, labels_df, ["toxic", "threat"])
    result = corpus.collect_and_check_passthrough(score_toxicity(docs, chain))

    assert len(result) == len(texts)
    by_id = {row["doc_id"]: row for row in result}
    for doc_id, _, toxic, threat in rows[600:]:
        assert [round(by_id[doc_id][name]) for name in ("p_toxic", "p_threat")] == [
            toxic,
            threat,
        ]
    assert by_id[2_000]["flagged"]
    assert not any(
        by_id[doc_id]["flagged"] for doc_id, _ in corpus.edge_case_rows(1_000)
    )
    p_toxic_weight = chain.links["threat"].weights[-2]
    assert p_toxic_weight > 1


def test_out_of_fold_probability_has_no_label_leakage():
    rows = list(make_toxic_rows(200))
    features = word_features(pa.array([row[1] for row in rows]))
    targets = np.array([row[2:] for row in rows], float)
    flipped = targets.copy()
    flipped[0, 0] = 1 - flipped[0, 0]
    before, after = (
        fit_chain_links(features, y, folds=4, penalty=0.1)[1]
        for y in (targets, flipped)
    )
    assert before[0, 0] == after[0, 0] and before[1, 0] != after[1, 0]


def test_toxicity_chain_without_labels_flags_nothing(spark):
    empty_df = documents(spark, [])
    chain = fit_toxicity_chain(
        empty_df, make_df(spark, [], doc_id=LONG, a=LONG, b=LONG), ["a", "b"]
    )
    assert score_toxicity(documents(spark, [(0, "text")]), chain).head()[2:] == (
        0.0,
        0.0,
        False,
    )
    assert score_toxicity(empty_df, chain).collect() == []
