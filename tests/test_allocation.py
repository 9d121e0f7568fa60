"""Test traffic allocation against Monte Carlo simulation and reference SQL counts."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.models.allocation import compute_win_probabilities, plan_traffic
from adtally.sources.tables import AD_CATALOG, AD_EVENTS
from tests.results import collect_sorted_rows, select
from tests.traffic import DAY, START

AUDIENCES_SQL = """
    SELECT plan_date, ad_id, campaign_id, count(*), count(*) FILTER (clicked)
    FROM (
        SELECT plan_date, ad_id, user_id, bool_or(is_click) AS clicked
        FROM (SELECT DISTINCT arrived_at::DATE AS plan_date FROM distinct_events)
        JOIN distinct_events ON arrived_at::DATE <= plan_date
        GROUP BY ALL HAVING bool_or(NOT is_click)
    ) JOIN ad_catalog USING (ad_id)
    WHERE campaign_id IS NOT NULL GROUP BY ALL
"""


def simulate_win_probabilities(a, b):
    draws = np.random.default_rng(0).beta(a, b, size=(200_000, len(a)))
    return np.bincount(draws.argmax(axis=1), minlength=len(a)) / len(draws)


@pytest.mark.parametrize(
    "a, b",
    [
        ([1], [5]),
        ([1, 2, 30, 2], [5, 4, 100, 4]),
        ([2e9, 2e9 + 5e4, 1], [8e9, 8e9, 5]),
        ([1, 1, 2], [1e9, 3e9, 5e9]),
        ([1e6, 2e6], [4, 5]),
        (range(1, 41), range(100, 260, 4)),
    ],
)
def test_win_probabilities_match_simulation(a, b):
    probabilities = compute_win_probabilities(np.array(a), np.array(b))
    assert probabilities == pytest.approx(simulate_win_probabilities(a, b), abs=0.005)
    assert probabilities.sum() == pytest.approx(1, abs=1e-9)


def test_writes_one_plan_per_day_and_preserves_it_on_rerun(
    spark, awkward_dir, tmp_path
):
    history = AD_EVENTS.load(spark, awkward_dir)
    catalog = AD_CATALOG.load(spark, awkward_dir)
    plan_traffic(
        history.filter(F.col("arrived_at") < timestamp_literal(START + DAY)),
        catalog,
        str(tmp_path),
    )
    plans = collect_sorted_rows(plan_traffic(history, catalog, str(tmp_path)))
    assert [plan[:5] for plan in plans] == select(awkward_dir, AUDIENCES_SQL)

    campaigns = defaultdict(list)
    for plan_date, _, campaign_id, viewers, clickers, share in plans:
        campaigns[plan_date, campaign_id].append(
            (1 + clickers, 4 + viewers - clickers, share)
        )
    for a, b, shares in (zip(*ads) for ads in campaigns.values()):
        assert shares == pytest.approx(simulate_win_probabilities(a, b), abs=0.01)
    assert (
        collect_sorted_rows(
            plan_traffic(history.filter("kind != 'click'"), catalog, str(tmp_path))
        )
        == plans
    )
