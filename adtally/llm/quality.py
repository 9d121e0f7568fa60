"""Document quality scoring by ordinal regression on ratings.

Uses the cumulative-link model of McCullagh (1980): one weight vector over hashed text features
gives a score s, and ordered thresholds turn it into P(grade >= g) = sigmoid(s - threshold of g).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import mix64
from adtally.llm.documents import expand_struct
from adtally.llm.linear import SparseRows, feature_columns, minimise, sigmoid
from adtally.llm.tasks import map_texts, share
from adtally.llm.training import SampleLimits, collect_labelled_sample
from adtally.llm.words import hash_strings, split_tokens

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=10_000, text_bytes=16 << 20)


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's shape: its case, character class and any trailing symbol."""
    last_chars = pc.utf8_slice_codeunits(tokens, -1).dictionary_encode()
    symbols = pc.if_else(
        pc.utf8_is_alnum(last_chars.dictionary), "", last_chars.dictionary
    )
    shapes = hash_strings(symbols)[last_chars.indices.to_numpy()]
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = shapes << np.uint64(1) | predicate(tokens).to_numpy(
            zero_copy_only=False
        )
    return shapes


def style_features(texts: pa.Array) -> SparseRows:
    """Return square-root frequencies of tokens, shapes, shape bigrams and consecutive repeats."""
    tokens = split_tokens(texts)
    shapes = _hash_token_shapes(tokens.vocabulary)
    bigram_starts = np.flatnonzero(tokens.row[1:] == tokens.row[:-1])
    first = tokens.entry[bigram_starts]
    second = tokens.entry[bigram_starts + 1]
    repeat_rows = tokens.row[bigram_starts[first == second]]
    counts = SparseRows.counting(
        [
            (
                tokens.row,
                feature_columns(hash_strings(tokens.vocabulary), 0)[tokens.entry],
            ),
            (tokens.row, feature_columns(shapes, 1)[tokens.entry]),
            (
                tokens.row[bigram_starts],
                feature_columns(mix64(shapes)[first] ^ shapes[second], 2),
            ),
            (repeat_rows, feature_columns(np.zeros_like(repeat_rows), 3)),
        ],
        len(texts),
    )
    lengths = np.repeat(
        np.bincount(tokens.row, minlength=len(texts)), np.diff(counts.offsets)
    )
    return replace(counts, values=np.sqrt(counts.values / lengths).astype(np.float32))


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted ``weights`` for feature ``columns``, and ``thresholds`` between ascending ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= g) for each row and grade, with a trailing column of zeros."""
        scores = features.project(self.columns).times(self.weights)
        scores[np.diff(features.offsets) == 0] = -np.inf
        tail_probs = sigmoid(scores[:, None] - self.thresholds)
        return np.column_stack(
            (np.ones(len(scores)), tail_probs, np.zeros(len(scores)))
        )


def _to_ordered_thresholds(params: np.ndarray) -> np.ndarray:
    """Convert a first threshold followed by log gaps into strictly increasing thresholds."""
    return np.cumsum(np.concatenate((params[:1], np.exp(params[1:]))))


def fit_cumulative_link(
    features: SparseRows, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximise the log-likelihood with L2 regularisation of ``penalty / 2 * ||weights||^2``."""
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))
    columns = np.flatnonzero(np.bincount(features.columns) > 1)
    features, num_features = features.project(columns), len(columns)

    def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        threshold_params = params[num_features:]
        bounds = np.concatenate(
            ([-np.inf], _to_ordered_thresholds(threshold_params), [np.inf])
        )
        scores = features.times(weights)
        gaps = np.diff(bounds)[labels]
        logit_below = bounds[labels] - scores
        logit_above = scores - bounds[labels + 1]
        # This factorisation avoids catastrophic cancellation:
        # P(grade) = sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-gap)).
        gap_factor = -np.expm1(-gaps)
        nll = np.sum(
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        )
        gap_term = np.exp(-gaps) / gap_factor
        grad_lower = sigmoid(logit_below) + gap_term
        grad_upper = -sigmoid(logit_above) - gap_term
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            ([1], np.exp(threshold_params[1:]))
        )
        grad_weights = penalty * weights - features.transposed_times(
            grad_lower + grad_upper, num_features
        )
        return nll + penalty / 2 * weights @ weights, np.concatenate(
            (grad_weights, grad_threshold_params)
        )

    solution = minimise(loss_fn, np.zeros(num_features + len(grades) - 1))
    return OrdinalModel(
        grades,
        _to_ordered_thresholds(solution[num_features:]),
        columns,
        solution[:num_features],
    )


def fit_quality_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    penalty: float = 0.3,
) -> OrdinalModel:
    """Fit an ordinal model on rated documents sampled with ``collect_labelled_sample``.

    ``ratings_df`` has a ``doc_id`` and a low-cardinality ``grade``. The model has at most one
    weight per hashed feature, regardless of corpus size.
    """
    grades_df = ratings_df.select("doc_id", F.col("grade").cast("double"))
    features, targets = collect_labelled_sample(
        docs_df, grades_df, style_features, limits
    )
    return fit_cumulative_link(features, targets[:, 0], penalty)


def grade_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``keep``.

    All rows are returned, each scored independently on its full text. ``min_probability`` is an
    inclusive threshold. Null texts and texts without tokens get the lowest grade. A model trained
    on a single grade always predicts it, and one trained on no ratings returns null scores and
    sets ``keep`` to true.
    """
    shared_model = share(docs_df.sparkSession, model)

    def grade_batch(texts: pa.Array) -> pa.Array:
        grades = shared_model.value.grades
        if len(grades):
            tail_probs = shared_model.value.tails(style_features(texts))
            expected_grade = pa.array(-np.diff(tail_probs) @ grades)
            min_grade_prob = pa.array(tail_probs[:, np.searchsorted(grades, min_grade)])
        else:
            expected_grade = min_grade_prob = pa.nulls(len(texts), pa.float64())
        keep = pc.greater_equal(min_grade_prob, min_probability).fill_null(True)
        names = ["expected_grade", "tail_probability", "keep"]
        return pa.StructArray.from_arrays([expected_grade, min_grade_prob, keep], names)

    schema = "expected_grade DOUBLE, tail_probability DOUBLE, keep BOOLEAN"
    return expand_struct(docs_df, map_texts(grade_batch, schema))
