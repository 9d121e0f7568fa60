import pytest

from adtally.operators.skew import lookup
from adtally.sources.scratch import materialize_with_size_check, scratch_path
from adtally.sources.tables import AD_CATALOG, SchemaMismatch
from adtally.sources.versioned import VersionedTable
from tests.results import collect_sorted_rows


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    path = str(tmp_path / "catalog")
    spark.range(1).selectExpr("id AS ad_id").write.parquet(path)
    with pytest.raises(
        SchemaMismatch, match="ad_id is bigint, not string; campaign_id is missing"
    ):
        AD_CATALOG.check(spark, path)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir) and path != scratch_path(spark, "test")


def test_only_small_tables_are_broadcastable(spark):
    materialized, is_small = materialize_with_size_check(spark.range(2), "test")
    assert is_small and collect_sorted_rows(materialized) == [(0,), (1,)]
    assert materialize_with_size_check(spark.range(2).filter("false"), "test")[1]
    for wide_expr in ("repeat('x', 1000000)", "array(repeat('x', 1000000))"):
        assert not materialize_with_size_check(
            spark.range(40).selectExpr(f"{wide_expr} AS x"), "test"
        )[1]


def test_large_lookup_table_is_computed_once(spark, no_broadcasts):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    lookup_table = spark.range(1000).mapInArrow(count_rows, "id BIGINT")
    assert lookup(spark.range(500, 2000), lookup_table, ["id"], "inner").count() == 500
    assert rows_computed.value == 1000


def test_version_writes_are_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    assert table.read_all().isEmpty() and table.read_latest().isEmpty()
    table.write(2, spark.range(1))
    table.write(10, spark.range(1, 2))
    assert collect_sorted_rows(table.write(10, spark.range(50))) == [(1,)]
    assert collect_sorted_rows(table.read_all()) == [(0,), (1,)]
    assert collect_sorted_rows(table.read_latest()) == [(1,)]
    assert collect_sorted_rows(table.read_latest(before=10)) == [(0,)]


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    table.write(0, spark.range(5))
    (tmp_path / "v=0" / "_SUCCESS").unlink()
    assert table.read_all().isEmpty()
    assert collect_sorted_rows(table.write(0, spark.range(1))) == [(0,)]


def test_only_versions_from_current_run_are_pruned(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id BIGINT").write_next(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", keep=2)
    for _ in range(4):
        table.write_next(spark.range(1))
    assert table.versions() == [0, 3, 4]
