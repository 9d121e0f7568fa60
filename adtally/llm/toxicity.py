"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each classifier takes the text features and the probabilities predicted by the preceding
classifiers. It is trained on out-of-fold probabilities, because in-sample predictions would leak
labels and make it rely too heavily on its predecessors when scoring unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.documents import expand_struct
from adtally.llm.linear import SparseRows, feature_columns, minimise, sigmoid
from adtally.llm.tasks import map_texts, share
from adtally.llm.training import SampleLimits, collect_labelled_sample
from adtally.llm.words import hash_strings, split_words

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=20_000, text_bytes=32 << 20)
# Stem by prefix, since inflected forms of an abusive word start with the same letters.
STEM_LENGTH = 4
# G-test critical value for p = 1e-5: about one feature in 100,000 exceeds it by chance.
MIN_G_STATISTIC = 19.5


def word_features(texts: pa.Array) -> SparseRows:
    """Return binary word and stem features, not length-normalised since one insult is enough."""
    words = split_words(texts)
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, STEM_LENGTH
    ).dictionary_encode()
    word_columns = feature_columns(hash_strings(words.vocabulary), 0)
    stem_columns = feature_columns(hash_strings(stems.dictionary), 1)[
        stems.indices.to_numpy()
    ]
    pairs = [
        (words.row, columns[words.entry]) for columns in (word_columns, stem_columns)
    ]
    counts = SparseRows.counting(pairs, len(texts))
    return replace(counts, values=np.ones_like(counts.values))


def _select_features(features: SparseRows, is_positive: np.ndarray) -> np.ndarray:
    """Select the features that are significantly more common in positive rows, using a G-test.

    Without selection, noisy weights would accumulate over a long text's thousands of rare words.
    """
    columns, pos_freq = np.unique(
        features.take(is_positive).columns, return_counts=True
    )
    doc_freq = np.bincount(features.project(columns).columns, minlength=len(columns))
    n_rows = len(is_positive)
    n_pos = is_positive.sum()

    def log_likelihood(successes, trials):
        counts = (successes, trials - successes)
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
            for count in counts
        )

    split_ll = log_likelihood(pos_freq, doc_freq) + log_likelihood(
        n_pos - pos_freq, n_rows - doc_freq
    )
    g_statistic = 2 * (split_ll - log_likelihood(n_pos, n_rows))
    return columns[
        (g_statistic >= MIN_G_STATISTIC) & (pos_freq * n_rows > doc_freq * n_pos)
    ]


@dataclass(frozen=True)
class Link:
    """A logistic regression with ``weights`` for feature ``columns``, previous links and a bias."""

    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        prev_probs: np.ndarray,
        is_positive: np.ndarray,
        penalty: float,
    ) -> "Link":
        if is_positive.all() or not is_positive.any():
            bias = np.inf if is_positive.any() else -np.inf
            return cls(np.zeros(0, int), np.append(np.zeros(prev_probs.shape[1]), bias))
        columns = _select_features(features, is_positive)
        sparse = features.project(columns)
        n_cols = len(columns)
        dense = np.column_stack((prev_probs, np.ones(len(prev_probs))))

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = sparse.times(weights[:n_cols]) + dense @ weights[n_cols:]
            errors = sigmoid(logits) - is_positive
            penalised = np.append(weights[:-1], 0)
            log_loss = np.sum(np.logaddexp(0, logits) - is_positive * logits)
            gradient = np.concatenate(
                (sparse.transposed_times(errors, n_cols), errors @ dense)
            )
            return (
                log_loss + penalty / 2 * penalised @ penalised,
                gradient + penalty * penalised,
            )

        return cls(columns, minimise(loss, np.zeros(n_cols + dense.shape[1])))

    def predict(self, features: SparseRows, prev_probs: np.ndarray) -> np.ndarray:
        n_cols = len(self.columns)
        text_logits = features.project(self.columns).times(self.weights[:n_cols])
        return sigmoid(
            text_logits + prev_probs @ self.weights[n_cols:-1] + self.weights[-1]
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A chain with one binary classifier per category, in prediction order."""

    links: dict[str, Link]

    def predict(self, features: SparseRows) -> np.ndarray:
        probabilities = np.zeros((len(features.offsets) - 1, len(self.links)))
        for i, link in enumerate(self.links.values()):
            probabilities[:, i] = link.predict(features, probabilities[:, :i])
        return probabilities


def fit_chain_links(
    features: SparseRows, targets: np.ndarray, folds: int, penalty: float
) -> tuple[list[Link], np.ndarray]:
    """Return a fitted link per target column and out-of-fold probabilities for all but the last."""
    fold_ids = np.arange(len(targets)) % folds
    oof_probs = np.zeros((len(targets), targets.shape[1] - 1))
    links = []
    for i, target in enumerate(targets.T):
        prev_probs, is_labelled = oof_probs[:, :i], ~np.isnan(target)
        fold_masks = (
            [fold_ids == fold for fold in range(folds)]
            if i < oof_probs.shape[1]
            else []
        )
        *fold_links, final_link = (
            Link.fit(
                features.take(train_mask),
                prev_probs[train_mask],
                target[train_mask] > 0,
                penalty,
            )
            for train_mask in [
                *(is_labelled & ~held_out for held_out in fold_masks),
                is_labelled,
            ]
        )
        for link, held_out in zip(fold_links, fold_masks):
            oof_probs[held_out, i] = link.predict(
                features.take(held_out), prev_probs[held_out]
            )
        links.append(final_link)
    return links, oof_probs


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    folds: int = 4,
    penalty: float = 0.1,
) -> ClassifierChain:
    """Fit a classifier chain on a sample drawn by ``collect_labelled_sample``.

    ``labels`` has a ``doc_id`` and a 0/1 column per category. A null label excludes the row from
    that category only. A category with no positive examples always gets probability 0, and one with
    no negative examples always gets 1.
    """
    if not categories or folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    numeric_labels = labels.select(
        "doc_id", *(F.col(name).cast("double") for name in categories)
    )
    features, targets = collect_labelled_sample(
        docs, numeric_labels, word_features, limits
    )
    links, _ = fit_chain_links(features, targets, folds, penalty)
    return ClassifierChain(dict(zip(categories, links)))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` for each category, and set ``flagged`` if any reaches ``threshold``.

    No rows are dropped, and each is scored independently on its full text. A null or empty text
    gets the same score as a text with none of the selected features.
    """
    broadcast_chain = share(docs.sparkSession, chain)
    prob_cols = [f"p_{category}" for category in chain.links]

    def score_batch(texts: pa.Array) -> pa.Array:
        probabilities = broadcast_chain.value.predict(word_features(texts))
        columns = [*probabilities.T, probabilities.max(axis=1) >= threshold]
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), [*prob_cols, "flagged"]
        )

    schema = "".join(f"`{name}` DOUBLE, " for name in prob_cols) + "flagged BOOLEAN"
    return expand_struct(docs, map_texts(score_batch, schema))
