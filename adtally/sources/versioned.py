"""Versioned Parquet tables with idempotent writes."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.sources.files import Storage

_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_METADATA_FILE = "_note.json"


class VersionedTable:
    """A table with one directory per version, where a version is a micro-batch ID or load number.

    Versions are written in ascending order. A version becomes visible once Spark commits its
    directory, and is never rewritten. Use ``read_all`` if versions are incremental, and
    ``read_latest`` if each is a full snapshot. For snapshots, ``keep`` bounds the disk usage of a
    long run: only the last ``keep`` of the versions written by this instance are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        keep: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self._storage = Storage(spark, path)
        self._partition_by = partition_by
        self._keep = keep
        # Versions written by this instance that it has not yet deleted.
        self.written: list[int] = []

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return [version for version in self._listed() if self.has(version)]

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, limited to those below ``before`` if given."""
        # Streaming jobs ask for the previous batch, so check it first to avoid a directory listing.
        if before is not None and self.has(before - 1):
            return before - 1
        candidates = (
            v for v in reversed(self._listed()) if before is None or v < before
        )
        return next(filter(self.has, candidates), None)

    def has(self, version: int) -> bool:
        return self._storage.exists(f"{self.folder(version)}/_SUCCESS")

    def folder(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``version`` unless already committed, and return that version's rows."""
        if not self.has(version):
            writer = df.select(*self.columns).write.option(
                _MARK_SUCCESS_SETTING, "true"
            )
            writer.mode("overwrite").partitionBy(*self._partition_by).parquet(
                self.folder(version)
            )
            self.written.append(version)
            if self._keep is not None:
                self.release(keeping=self.written[-self._keep :])
        return self.read([version])

    def write_next(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version."""
        latest = self.latest()
        return self.write(0 if latest is None else latest + 1, df)

    def upsert(
        self, version: int, updates: DataFrame, key: str, newest_by: str
    ) -> DataFrame:
        """Upsert into the prior snapshot, keeping the latest row per ``key`` by ``newest_by``."""
        candidates = self.read_latest(before=version).unionByName(
            updates.select(*self.columns)
        )
        latest_row = F.max_by(F.struct(*self.columns), newest_by).alias("row")
        return self.write(
            version, candidates.groupBy(key).agg(latest_row).select("row.*")
        )

    def release(self, keeping: Collection[int]) -> None:
        """Delete the versions written by this instance, except those in ``keeping``."""
        for version in set(self.written) - set(keeping):
            self._storage.remove(self.folder(version))
            self.written.remove(version)

    def write_note(self, version: int, metadata: dict) -> None:
        """Write a small JSON metadata file for a committed version."""
        self._storage.write_text(
            f"{self.folder(version)}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def latest_note(self, before: int) -> dict | None:
        """Return the metadata of the latest version below ``before``, if such a version exists."""
        version = self.latest(before)
        if version is None:
            return None
        return json.loads(
            self._storage.read_text(f"{self.folder(version)}/{_METADATA_FILE}")
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions. With none, return a DataFrame the optimizer knows is empty."""
        if not versions:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._fields
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, versions)).select(*self.columns)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all committed versions, limited to those below ``before`` if given.

        Only the highest version can be uncommitted, so the rest are discovered by Spark's
        distributed file listing without individual checks.
        """
        latest = self.latest(before)
        if latest is None:
            return self.read([])
        all_versions = self.spark.read.schema(f"{self.schema}, v BIGINT").parquet(
            self.path
        )
        return all_versions.filter(F.col("v") <= latest).select(*self.columns)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, limited to those below ``before`` if given."""
        latest = self.latest(before)
        return self.read([] if latest is None else [latest])

    def _listed(self) -> list[int]:
        return sorted(
            int(path.rpartition("=")[2])
            for path in self._storage.find(self.path, "v=*")
        )
