"""File I/O from within Spark tasks, for formats Spark cannot write. Requires storage shared by all executors."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from reviewlake.sources.files import StoragePath

_BUFFER_BYTES = 1024 * 1024


def resolve_empty_output_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder. Raise if it is not empty, to avoid overwriting data."""
    location = StoragePath(spark, folder)
    if location.count():
        raise FileExistsError(f"{folder} is not empty")
    return location.uri


def open_file(uri: str) -> BinaryIO:
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and move it to ``uri`` on success. A task retry overwrites it with the same bytes."""
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop URI to an Arrow filesystem and path.

    Hadoop does not percent-encode URIs, and uses the ``s3a`` scheme where Arrow expects ``s3``.
    """
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
