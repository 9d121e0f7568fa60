"""The input tables and their declared schemas. Nothing is read with an inferred schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.sources.files import Storage, escape_glob

MAX_BATCH_BYTES = 256 << 20
# Approximate size of one topic record in a Parquet file.
STORED_RECORD_BYTES = 27


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from the stored data or has a different type."""


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored as a single file or a directory of files."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self,
        spark: SparkSession,
        path: str,
        max_files: int | None = None,
        max_bytes: int | None = MAX_BATCH_BYTES,
    ) -> DataFrame:
        """Stream files as they arrive at ``path``, oldest first.

        Each micro-batch is limited to ``max_files`` if set, otherwise to whole files totaling up
        to ``max_bytes``. Any remaining backlog is deferred to later batches.
        """
        reader = spark.readStream.schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        elif max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        if Storage(spark, path).is_file(path):
            # The streaming file source accepts directories and globs, but not a single file path.
            parent_dir, separator, filename = escape_glob(path).rpartition("/")
            path = f"{parent_dir}{separator}{{{filename}}}"
        return reader.parquet(path)

    def check(self, spark: SparkSession, path: str) -> None:
        """Raise ``SchemaMismatch`` if a declared column is missing or has a different type.

        A plain read would silently fill a missing column with nulls.
        """
        actual_types = {
            field.name: field.dataType for field in spark.read.parquet(path).schema
        }
        mismatches = []
        for field in StructType.fromDDL(self.schema):
            if field.name not in actual_types:
                mismatches.append(f"{field.name} is missing")
            elif actual_types[field.name] != field.dataType:
                actual = actual_types[field.name].simpleString()
                expected = field.dataType.simpleString()
                mismatches.append(f"{field.name} is {actual}, not {expected}")
        if mismatches:
            raise SchemaMismatch(
                f"{path} doesn't fit {self.name}: {'; '.join(mismatches)}"
            )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``df``."""
    table_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return table_df.select(*map(quoted, df.columns))


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the table at ``path``, creating an empty directory if it doesn't exist."""
    Storage(spark, path).make_folder(path)
    return spark.read.schema(schema).parquet(path)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return it. Fails if ``path`` exists."""
    df.write.parquet(path)
    return read_with_schema_of(df, path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return it."""
    df.write.mode("overwrite").parquet(path)
    return read_with_schema_of(df, path)


def replace_partitions(df: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite only the ``column`` partitions present in ``df`` and return the full table."""
    Storage(df.sparkSession, path).make_folder(path)
    writer = df.write.partitionBy(column).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)
    return read_with_schema_of(df, path)


_LOG_SCHEMA = "seq BIGINT, ts TIMESTAMP, payload BINARY"

IMPRESSION_LOG = Table("impression_log", _LOG_SCHEMA)
CLICK_LOG = Table("click_log", _LOG_SCHEMA)
WIRE_RECORDS = Table("wire_records", f"{_LOG_SCHEMA}, topic STRING")
AD_EVENTS = Table(
    "ad_events",
    "seq BIGINT, user_id STRING, ad_id STRING, kind STRING, ts TIMESTAMP, arrived_at TIMESTAMP",
)
AD_SIGNALS = Table(
    "ad_signals", "seq BIGINT, ad_id STRING, clicked BOOLEAN, ts TIMESTAMP"
)
KNOWN_USERS = Table("known_users", "user_id STRING, last_seen TIMESTAMP")
SAVED_AVERAGES = Table(
    "saved_averages",
    "ad_id STRING, click_ma DOUBLE, impression_ma DOUBLE, saved_at TIMESTAMP",
)
AD_CATALOG = Table("ad_catalog", "ad_id STRING, campaign_id BIGINT")
