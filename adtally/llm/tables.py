"""Load corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Document quality grades, from worst to best.
JUNK, READABLE, CLEAN = range(3)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``labels`` as one ``grade``: junk, readable but toxic, or clean. Null quality gives null."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") > 0) & (F.col("toxic") > 0), READABLE)
        .when(F.col("quality") > 0, CLEAN)
    )
    return load_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
