"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from adtally.inputs import load_countable_rows
from adtally.operators.windows import windowed_ctr
from adtally.plans.attribution import click_attribution
from adtally.plans.smoothing import running_smoothed_ctr
from adtally.plans.trends import ctr_time_rollup, trailing_ctr_at_impression

ORDERED_QUERIES = [running_smoothed_ctr, click_attribution, trailing_ctr_at_impression]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan):
    """Return the plan's operator names, from the scans up to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_rollup_prunes_columns_and_pushes_down_filters(spark, awkward_dir, plan_of):
    plan = plan_of(ctr_time_rollup(spark, awkward_dir))
    assert "ReadSchema: struct<ad_id:string,kind:string,ts:timestamp>" in plan
    assert re.search(
        r"PushedFilters: .*In\(kind, \[click,impression\]\).*IsNotNull\(ts\)", plan
    )


def test_events_are_aggregated_before_window_expansion(spark, awkward_dir, plan_of):
    operators = get_operator_names(
        plan_of(windowed_ctr(load_countable_rows(spark, awkward_dir)))
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Expand")
    )


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_deduplication_and_ordering_share_one_shuffle(
    spark, awkward_dir, plan_of, query
):
    assert get_operator_names(plan_of(query(spark, awkward_dir))).count("Exchange") == 1


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_hot_key_splitting_avoids_single_partition_and_python_udfs(
    spark, awkward_dir, tiny_pieces, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert "_piece" in plan
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python|Pandas", plan)
