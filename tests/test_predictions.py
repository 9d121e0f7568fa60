"""Tests that models beat their baselines on held-out data and do not leak future data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.models.clicks import predict_clicks
from adtally.models.forecast import forecast_last_day
from adtally.models.recommendations import (
    LINK_DAMPING,
    rank_candidates,
    recommend_for_last_day,
)
from adtally.sources.tables import AD_EVENTS
from adtally.sources.topics import load_records
from adtally.streaming.prediction import online_click_prediction, run_click_scoring
from adtally.streaming.replay import Replay
from tests.results import assert_same_rows, collect_sorted_rows, select
from tests.traffic import DAY, HOUR, MINUTE, START

CUTOFF_SQL = "(SELECT date_trunc('day', max(arrived_at)) FROM history)"


def log_loss(predictions):
    losses = [
        -math.log(probability if clicked else 1 - probability)
        for clicked, probability in predictions
    ]
    return sum(losses) / len(losses)


@pytest.fixture
def two_days(spark, awkward_dir):
    return AD_EVENTS.load(spark, awkward_dir).filter(
        F.col("arrived_at") < timestamp_literal(START + 2 * DAY)
    )


def test_click_prediction_beats_base_rate(spark, large_dir, tmp_path):
    backtest = predict_clicks(AD_EVENTS.load(spark, large_dir), str(tmp_path))
    predictions = collect_sorted_rows(backtest.predictions)
    metrics = backtest.evaluation.first()
    labels_sql = (
        f"SELECT seq, ad_id, clicked FROM impression_outcomes WHERE ts >= {CUTOFF_SQL}"
    )
    assert [row[:3] for row in predictions] == select(large_dir, labels_sql)

    base_rate_sql = (
        f"SELECT avg(clicked::INT) FROM impression_outcomes WHERE ts < {CUTOFF_SQL}"
    )
    [(base_rate,)] = select(large_dir, base_rate_sql)
    assert metrics.model == pytest.approx(log_loss(row[2:] for row in predictions))
    assert metrics.baseline == pytest.approx(
        log_loss((row[2], base_rate) for row in predictions)
    )
    assert metrics.model < 0.97 * metrics.baseline


def test_click_prediction_ignores_simultaneous_and_future_events(two_days, tmp_path):
    cutoff = timestamp_literal(START + DAY + HOUR + MINUTE)
    downsampled = two_days.filter((F.col("ts") < cutoff) | (F.col("seq") % 2 == 0))
    seqs_at_cutoff = downsampled.filter(F.col("ts") == cutoff).select("seq").distinct()
    probabilities = [
        dict(
            collect_sorted_rows(
                predictions.join(seqs_at_cutoff, "seq").select("seq", "probability")
            )
        )
        for predictions, _ in (
            predict_clicks(two_days, str(tmp_path / "whole")),
            predict_clicks(downsampled, str(tmp_path / "thinned")),
        )
    ]
    assert probabilities[0] and probabilities[0] == pytest.approx(probabilities[1])


def test_forecast_beats_base_rate(spark, large_dir, tmp_path):
    backtest = forecast_last_day(AD_EVENTS.load(spark, large_dir), str(tmp_path))
    forecasts = collect_sorted_rows(backtest.predictions)
    metrics = backtest.evaluation.first()
    actuals_sql = f"""
        SELECT ad_id, date_trunc('hour', ts), count(*) FILTER (NOT is_click) AS shown,
               count(*) FILTER (is_click)
        FROM countable_rows WHERE date_trunc('day', ts) = {CUTOFF_SQL} GROUP BY 1, 2 HAVING shown > 0
    """
    assert [row[:4] for row in forecasts] == select(large_dir, actuals_sql)

    ctr_expr = "countif(is_click) / countif(NOT is_click)"
    [(base_rate,)] = select(
        large_dir, f"SELECT {ctr_expr} FROM countable_rows WHERE ts < {CUTOFF_SQL}"
    )
    assert metrics.model == pytest.approx(
        sum(n * (f - k / n) ** 2 for *_, n, k, f in forecasts)
    )
    assert metrics.baseline == pytest.approx(
        sum(n * (base_rate - k / n) ** 2 for *_, n, k, _ in forecasts)
    )
    assert metrics.model < 0.97 * metrics.baseline


def test_forecast_ignores_clicks_on_forecast_day(two_days, tmp_path):
    masked_events = two_days.filter(
        (F.col("ts") < timestamp_literal(START + DAY)) | (F.col("kind") != "click")
    )
    full_forecast, _ = forecast_last_day(two_days, str(tmp_path / "whole"))
    masked_forecast, _ = forecast_last_day(masked_events, str(tmp_path / "blind"))
    assert_same_rows(full_forecast.drop("clicks"), masked_forecast.drop("clicks"))
    assert (
        full_forecast.filter("forecast_ctr BETWEEN 0 AND 100").count()
        == full_forecast.count()
        > 0
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_recommendations(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    train_ads = defaultdict(set)
    holdout_ads = defaultdict(set)
    recommended = defaultdict(list)
    clicks_sql = (
        f"SELECT user_id, ad_id, ts < {CUTOFF_SQL} FROM distinct_events WHERE is_click"
    )
    for user, ad, is_train in select(data_dir, clicks_sql):
        (train_ads if is_train else holdout_ads)[user].add(ad)
    users_per_ad = Counter(ad for user_ads in train_ads.values() for ad in user_ads)
    popular_ads = sorted(users_per_ad, key=lambda ad: (-users_per_ad[ad], ad))

    backtest = recommend_for_last_day(AD_EVENTS.load(spark, data_dir), str(tmp_path))
    for user, rank, ad in collect_sorted_rows(backtest.predictions):
        recommended[user].append(ad)
        assert rank == len(recommended[user]) and user in train_ads
    hits = baseline_hits = 0
    for user, user_ads in train_ads.items():
        candidates = [ad for ad in popular_ads if ad not in user_ads]
        assert (
            len(set(recommended[user]) & set(candidates))
            == len(recommended[user])
            == len(candidates[:5])
        )
        hits += not holdout_ads[user].isdisjoint(recommended[user])
        baseline_hits += not holdout_ads[user].isdisjoint(candidates[:5])
    assert tuple(backtest.evaluation.first()) == ("hits", hits, baseline_hits)
    if folder == "large_dir":
        assert hits > baseline_hits


def test_blockwise_recommendations_match_full_cooccurrence_matrix(spark):
    click_matrix = np.random.default_rng(0).random((150, 40)) < 0.3
    cooccurrence = click_matrix.T.astype(int) @ click_matrix * (1 - np.eye(40))
    scores = click_matrix @ (
        cooccurrence / (cooccurrence.sum(axis=1, keepdims=True) + LINK_DAMPING)
    )
    scores[click_matrix] = -1
    clicks = spark.createDataFrame(
        np.argwhere(click_matrix).astype(str).tolist(), ["user_id", "ad_id"]
    )
    recommendations = (
        rank_candidates(clicks, cells=600).filter("NOT is_baseline").collect()
    )
    assert len(recommendations) == 150 * 5
    for user, rank, ad, _ in recommendations:
        assert scores[int(user), int(ad)] == pytest.approx(
            np.sort(scores[int(user)])[-rank]
        )


def test_online_scores_beat_hindsight_base_rate(spark, large_dir):
    predictions = collect_sorted_rows(online_click_prediction(spark, large_dir))
    labels_sql = """
        SELECT i.seq, i.ad_id, count(c.seq) > 0
        FROM topic_events i LEFT JOIN topic_events c
          ON c.is_click AND c.user_id = i.user_id AND c.ad_id = i.ad_id
         AND c.ts BETWEEN i.ts AND i.ts + INTERVAL 60 SECOND
        WHERE NOT i.is_click GROUP BY 1, 2
    """
    assert [row[:3] for row in predictions] == select(large_dir, labels_sql)
    base_rate = sum(row[2] for row in predictions) / len(predictions)
    assert log_loss(row[2:] for row in predictions) < 0.99 * log_loss(
        (row[2], base_rate) for row in predictions
    )


def test_online_scores_ignore_simultaneous_and_future_events(
    spark, awkward_dir, tmp_path
):
    records = load_records(spark, awkward_dir)
    cutoff = timestamp_literal(START + MINUTE)
    ts = F.col("ts")
    truncated = records.filter(
        (ts < cutoff) | ((ts == cutoff) & (F.col("topic") == "impressions"))
    )

    def compute_scores(df, name):
        replay = Replay.of_topics(spark).publish(df, batches=1, end=True)
        predictions = run_click_scoring(
            replay.stream(), str(tmp_path / name), replay.run, lateness=0
        )
        return set(collect_sorted_rows(predictions.select("seq", "probability")))

    assert (
        set() < compute_scores(truncated, "cut off") < compute_scores(records, "whole")
    )
