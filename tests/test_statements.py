"""Tests that every query with a reference SQL statement returns the same result as that statement."""

from importlib.resources import files

import pytest

from adtally.catalog import all_queries
from tests.results import assert_same_rows, expected_result

QUERIES = all_queries()
STATEMENTS = {
    path.stem: f"{path.parent.name}/{path.stem}"
    for package in ("maintenance", "plans", "streaming")
    for path in sorted(files("adtally").glob(f"{package}/*.sql"))
}
MAIN_JOBS = [
    "windowed_ctr_job",
    "smoothed_ctr_job",
    "windowed_ctr_backfill",
    "smoothed_ctr_backfill",
]


def check(spark, data_dir, name):
    expected = expected_result(data_dir, STATEMENTS[name])
    result = QUERIES[name](spark, data_dir)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, tiny_pieces, name
):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    check(spark, sample_dir, name)
