"""Empty-input tests for queries that derive sizes or fit models from their input."""

import pytest

from adtally.catalog import all_queries
from adtally.plans.tuning import USER_TIMEOUTS, user_expiry_tradeoff
from tests import traffic
from tests.results import collect_sorted_rows


@pytest.mark.parametrize(
    "name",
    [
        "windowed_ctr_resume",
        "smoothed_ctr_bloom_job",
        "windowed_ctr_backfill",
        "merge_known_users",
        "delay_corrected_ctr",
        "click_prediction",
        "ctr_forecast",
        "ad_recommendations",
        "suspicious_user_scores",
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert (
        collect_sorted_rows(all_queries()[name](spark, traffic.write_tables(tmp_path)))
        == []
    )


def test_user_expiry_tradeoff_reports_every_timeout_for_empty_input(spark, tmp_path):
    result_df = user_expiry_tradeoff(spark, traffic.write_tables(tmp_path))
    assert collect_sorted_rows(result_df) == [
        (timeout, 0, 0, 0, None) for timeout in USER_TIMEOUTS
    ]
