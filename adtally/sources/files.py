"""File listings and marker files on any Spark-accessible storage, via Hadoop's FileSystem API."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    @property
    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """List the paths under ``directory`` that match a glob pattern."""
        statuses = (
            self._files.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return [status.getPath().toString() for status in statuses]

    def last_change_millis(self, path: str) -> int:
        """Return the modification time of a file or a directory's newest entry (0 if none)."""
        statuses = self._files.listStatus(self._path(path))
        return max((status.getModificationTime() for status in statuses), default=0)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._path(path)).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._path(path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str, modified_millis: int) -> None:
        """Move a file and set its modification time. Object stores use the move time instead."""
        destination = self._path(target)
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")
        self._files.setTimes(destination, modified_millis, -1)

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on directories the caller wrote in this run."""
        self._files.delete(self._path(directory), True)
