"""Helpers to collect and compare Spark and DuckDB results, with timestamps as microseconds."""

import math
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.sql import load_statement
from tests.traffic import SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by the non-float columns (or all columns if all are float)."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    table = table.sort_by(
        [(name, "ascending") for name in non_float_columns or table.column_names]
    )
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected_result(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return _run_duckdb(data_dir, load_statement(statement_name))


def select(data_dir: str, sql: str) -> list[tuple]:
    """Query the tables and the shared cleaned inputs in DuckDB and return sorted rows."""
    return collect_sorted_rows(
        _run_duckdb(data_dir, files("adtally").joinpath("inputs.sql").read_text() + sql)
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-300)
    return a == b


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the results are equal as multisets.

    If ``expected`` is a list, it must already be in ``collect_sorted_rows`` order.
    """
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        expected if isinstance(expected, list) else collect_sorted_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def read_report_lines(report_dir: Path) -> list[str]:
    """Return the sorted lines of all text part files under ``report_dir``."""
    part_files = report_dir.rglob("part-*.txt")
    return sorted(
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    )
