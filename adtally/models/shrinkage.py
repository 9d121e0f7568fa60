"""Empirical Bayes shrinkage: stabilise the CTR of low-volume ads with a beta prior fitted to all ads."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.inputs import load_events
from adtally.operators.audience import count_audiences
from adtally.sources.scratch import materialize

# Bounds for both parameters of the beta prior.
PRIOR_MIN, PRIOR_MAX = 0.01, 10_000.0

_STRENGTH_GRID_SIZE = 30
_GOLDEN_SECTION_STEPS = 40


def _argmax(objective: Callable[[float], float], low: float, high: float) -> float:
    """Find the argmax of a unimodal function using golden-section search on a log scale."""
    ratio = (math.sqrt(5) - 1) / 2
    best = low * (high / low) ** ratio
    best_value = objective(best)
    near_bound, far_bound = high, low
    for _ in range(_GOLDEN_SECTION_STEPS):
        candidate = near_bound * (far_bound / near_bound) ** ratio
        if (value := objective(candidate)) > best_value:
            near_bound = best
            far_bound = far_bound
            best = candidate
            best_value = value
        else:
            near_bound, far_bound = candidate, near_bound
    return best


def _log_likelihood(audiences: DataFrame) -> Callable[[float, float], float]:
    """Return the beta-binomial log-likelihood of all ads as a function of the prior's parameters.

    Three histograms are sufficient statistics: the number of ads by clicker count, by non-clicking
    viewer count and by viewer count. At most sqrt(2N) distinct counts can sum to N, so the
    histograms stay small regardless of the number of ads.
    """
    histograms = (
        audiences.selectExpr("posexplode(array(clickers, viewers - clickers, viewers))")
        .groupBy("pos", "col")
        .count()
        .toArrow()
    )
    hist_ids, user_counts, ad_counts = (
        column.to_numpy() for column in histograms.columns
    )
    weights = np.where(hist_ids == 2, -ad_counts, ad_counts)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def evaluate(a: float, b: float) -> float:
        prior = np.array([a, b, a + b])
        return math.fsum(
            weights
            * (log_gamma(user_counts + prior[hist_ids]) - log_gamma(prior)[hist_ids])
        )

    return evaluate


def fit_prior(audiences: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-ad ``viewers`` and ``clickers`` counts by maximum likelihood."""
    log_likelihood = _log_likelihood(audiences)

    # For a fixed strength a + b, the likelihood is unimodal in the odds a / b.
    def fit_at_strength(strength: float) -> tuple[float, float]:
        def to_params(odds: float) -> tuple[float, float]:
            return strength * odds / (1 + odds), strength / (1 + odds)

        min_param = max(PRIOR_MIN, strength - PRIOR_MAX)
        max_odds = (strength - min_param) / min_param
        return to_params(
            _argmax(
                lambda odds: log_likelihood(*to_params(odds)), 1 / max_odds, max_odds
            )
        )

    def profile_log_likelihood(strength: float) -> float:
        return log_likelihood(*fit_at_strength(strength))

    # The profile likelihood may be multimodal, so bracket the maximum with a grid search first.
    grid = np.geomspace(2 * PRIOR_MIN, 2 * PRIOR_MAX, _STRENGTH_GRID_SIZE)
    peak = int(np.argmax([profile_log_likelihood(strength) for strength in grid]))
    strength = _argmax(
        profile_log_likelihood,
        grid[max(peak - 1, 0)],
        grid[min(peak + 1, len(grid) - 1)],
    )
    a, b = np.clip(fit_at_strength(strength), PRIOR_MIN, PRIOR_MAX)
    return float(a), float(b)


def shrink_rates(events: DataFrame) -> DataFrame:
    """Shrink each ad's ratio of clickers to viewers toward the prior fitted to all ads."""
    audiences = materialize(count_audiences(events), "audiences")
    a, b = fit_prior(audiences)
    return audiences.withColumns({"prior_a": F.lit(a), "prior_b": F.lit(b)}).selectExpr(
        "*", "(clickers + prior_a) / (viewers + prior_a + prior_b) AS shrunk_ctr"
    )


def shrunk_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical Bayes CTR estimate for every ad in the history."""
    return shrink_rates(load_events(spark, data_dir))
