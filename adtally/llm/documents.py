"""Document join keys, and helpers that add results to documents while preserving other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.sources.scratch import broadcast_if_small


def doc_key() -> Column:
    """Return a ``key`` that identifies and orders documents, even with duplicate or null ids.

    Keys sort by ``doc_id``, nulls first. Rows with the same id and text count as one document.
    """
    return F.struct("doc_id", F.hash("text").alias("digest")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_doc_key(
    docs_df: DataFrame, values_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``output_col`` from ``values_df``, which has one (``doc_key``, value) row per key."""
    key_col = unique_column_name(docs_df, "key")
    lookup_df = broadcast_if_small(values_df.toDF(key_col, output_col), output_col)
    return (
        docs_df.withColumn(key_col, doc_key())
        .join(lookup_df, key_col, "left")
        .drop(key_col)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of that name."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
