"""Shared storage access from Python, on both the driver and the executors."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and a path within it."""
    uri = (
        folder.replace("s3a://", "s3://", 1)
        if ":" in folder
        else os.path.abspath(folder)
    )
    return FileSystem.from_uri(uri)


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and rename it to ``name`` on success.

    Task retries are idempotent because they write the same bytes.
    """
    fs, root = resolve_filesystem(folder)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, f"{root}/{name}")
