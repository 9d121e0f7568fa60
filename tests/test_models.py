"""Tests that compare fitted models with reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from adtally.models.appeal import audience_adjusted_ctr
from adtally.models.change_points import ctr_change_points
from adtally.models.robots import suspicious_user_scores
from adtally.models.shrinkage import fit_prior, shrunk_ctr
from tests import traffic
from tests.results import assert_same_rows, collect_sorted_rows, select
from tests.traffic import SECOND, START


def beta_binomial_log_likelihood(audiences, a, b):
    def log_beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return sum(log_beta(k + a, n - k + b) - log_beta(a, b) for n, k in audiences)


def assert_maximum_likelihood(audiences, a, b):
    assert 0.01 <= min(a, b) and max(a, b) <= 10_000
    global_grid = np.geomspace(0.01, 10_000, 30)
    local_scales = np.geomspace(0.9, 1.1, 7)
    candidates = [(x, y) for x in global_grid for y in global_grid]
    candidates += [
        np.clip((a * x, b * y), 0.01, 10_000)
        for x in local_scales
        for y in local_scales
    ]
    best_log_likelihood = max(
        beta_binomial_log_likelihood(audiences, *prior) for prior in candidates
    )
    assert beta_binomial_log_likelihood(audiences, a, b) >= best_log_likelihood - 1e-4


def test_shrunk_ctr_matches_posterior_mean(spark, sample_dir):
    counts_sql = "SELECT ad_id, count(*), count(*) FILTER (clicks > 0) FROM viewer_counts GROUP BY 1"
    audiences = select(sample_dir, counts_sql)
    result_df = shrunk_ctr(spark, sample_dir)
    a, b = result_df.select("prior_a", "prior_b").first()
    assert_maximum_likelihood([row[1:] for row in audiences], a, b)
    assert_same_rows(
        result_df, [(ad, n, k, a, b, (k + a) / (n + a + b)) for ad, n, k in audiences]
    )


@pytest.mark.parametrize(
    "audiences",
    [
        [],
        [(1, 0)],
        [(50, 0), (70, 0)],
        [(50, 50), (1, 1)],
        [(40, 0), (40, 40), (30, 0)],
        [(1_000_000, 200_000)] * 5,
        [(2, 0), (2, 2)] * 10 + [(5_000, 2_500)] * 4,
    ],
)
def test_fit_prior_finds_maximum_likelihood_in_edge_cases(spark, audiences):
    prior = fit_prior(
        spark.createDataFrame(audiences, "viewers BIGINT, clickers BIGINT")
    )
    assert_maximum_likelihood(audiences, *prior)


def test_audience_adjusted_ctr_matches_reference(spark, awkward_dir, tiny_pieces):
    counts_by_ad = defaultdict(list)
    counts_by_user = defaultdict(list)
    for user, ad, impressions, clicks in select(awkward_dir, "FROM viewer_counts"):
        counts_by_ad[ad].append((user, impressions, clicks))
        counts_by_user[user].append((ad, impressions, clicks))

    def fit_factor(counts, fixed_factors, prior):
        expected_clicks = sum(
            impressions * fixed_factors[key] for key, impressions, _ in counts
        )
        return (prior + sum(clicks for *_, clicks in counts)) / (
            prior + expected_clicks
        )

    propensities = dict.fromkeys(counts_by_user, 1)
    raw_ctr = {
        ad: fit_factor(counts, propensities, 0) for ad, counts in counts_by_ad.items()
    }
    for _ in range(10):
        adjusted_ctr = {
            ad: fit_factor(counts, propensities, 0)
            for ad, counts in counts_by_ad.items()
        }
        propensities = {
            user: fit_factor(counts, adjusted_ctr, 1)
            for user, counts in counts_by_user.items()
        }
    result_df = audience_adjusted_ctr(spark, awkward_dir).drop("impressions", "clicks")
    assert_same_rows(
        result_df, [(ad, raw_ctr[ad], adjusted_ctr[ad]) for ad in sorted(counts_by_ad)]
    )


def brute_force_segments(rows):
    """Run binary segmentation on ``(minute, impressions, matches)`` rows, trying every split."""

    def sum_counts(segment):
        return sum(row[1] for row in segment), sum(row[2] for row in segment)

    def log_likelihood(segment):
        return sum(
            n * math.log(n / sum(sum_counts(segment))) for n in sum_counts(segment) if n
        )

    splits = range(1, len(rows))
    gains = {
        i: log_likelihood(rows[:i]) + log_likelihood(rows[i:]) - log_likelihood(rows)
        for i in splits
    }
    best_gain = max(gains.values(), default=0)
    if best_gain <= 6:
        return [(rows[0][0], rows[-1][0], *sum_counts(rows))]
    best_split = min(i for i in splits if gains[i] >= best_gain - 1e-6)
    return brute_force_segments(rows[:best_split]) + brute_force_segments(
        rows[best_split:]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_change_points_match_brute_force_segmentation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts_by_ad = defaultdict(list)
    counts_sql = """
        SELECT ad_id, date_trunc('minute', ts), count(*) FILTER (NOT clicked),
               count(*) FILTER (clicked)
        FROM stored_signals GROUP BY 1, 2
    """
    for ad, *minute_counts in select(data_dir, counts_sql):
        counts_by_ad[ad].append(minute_counts)
    expected = [
        (
            ad,
            first_minute,
            last_minute,
            impressions,
            matches,
            matches / impressions if impressions else None,
        )
        for ad, rows in counts_by_ad.items()
        for first_minute, last_minute, impressions, matches in brute_force_segments(
            rows
        )
    ]
    assert len(expected) > len(counts_by_ad)
    assert_same_rows(ctr_change_points(spark, data_dir), expected)


def test_synthetic_bots_get_highest_scores(spark, tmp_path):
    rng, events = random.Random(4), []

    def simulate_user(user, num_events, sample_gap, click_prob):
        ts = START
        for _ in range(num_events):
            ts += int(sample_gap() * SECOND)
            events.append(
                (user, "A", "click" if rng.random() < click_prob else "impression", ts)
            )

    def sample_human_gap():
        return rng.lognormvariate(4.5, 2)

    for i in range(300):
        simulate_user(
            f"person {i}", int(rng.lognormvariate(2, 1)) + 1, sample_human_gap, 0.17
        )
    simulate_user("metronome", 120, lambda: 30, 0.17)
    simulate_user("clicker", 120, sample_human_gap, 0.9)
    simulate_user("sprinter", 120, lambda: rng.choice([0.2, 0.5, 5_000]), 0.17)
    data_dir = traffic.write_tables(tmp_path, ad_events=traffic.history(events))

    scores_df = suspicious_user_scores(spark, data_dir)
    assert scores_df.filter("score >= 0 AND NOT isnan(score)").count() == 303
    assert collect_sorted_rows(
        scores_df.filter("suspicious").select("user_id", "reason")
    ) == [
        ("clicker", "clicking"),
        ("metronome", "regularity"),
        ("sprinter", "haste"),
    ]
