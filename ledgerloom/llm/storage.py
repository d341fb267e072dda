"""Executor-side file I/O for binary formats that Spark cannot read or write natively."""

import io
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from ledgerloom.sources.files import Location

_BUFFER_BYTES = 2**20
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, output_dir: str) -> Location:
    """Create a job's output directory. Fail if it already exists, to avoid mixing or overwriting outputs."""
    location = Location(spark, output_dir)
    if location.exists():
        raise FileExistsError(f"{location} exists already")
    location.create_folder()
    return location


def open_for_reading(uri: str) -> io.BufferedReader:
    """Open a buffered, seekable reader for a fully qualified URI or local path."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes partial output."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = uri.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(rest, safe='/:@')}"
    )
