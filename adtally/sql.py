"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each ``.sql`` file is stored next to its query's code and is written for clarity, not for scale.
Tests validate the Spark jobs against them. All share the cleaning steps in ``inputs.sql``.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a query such as ``plans/ctr_anomalies`` and prepend the shared input cleaning steps."""
    package = files("adtally")
    inputs_sql = package.joinpath("inputs.sql").read_text(encoding="utf-8")
    query_sql = package.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return f"{inputs_sql}SELECT * FROM (\n{query_sql})"
