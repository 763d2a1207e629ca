"""List, read and write files on shared storage directly from executor tasks. URIs must be fully qualified."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from eodlake.errors import LakeError
from eodlake.sources import files

_BUFFER_BYTES = 1 << 20


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``. Hadoop URIs are unescaped and use ``s3a`` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def require_empty_folder(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of ``directory``, raising ``LakeError`` if it exists and is not empty."""
    if files.list_child_names(spark, directory):
        raise LakeError(f"{directory} is not empty")
    return files.qualified(spark, directory)


def list_visible_children(fs: FileSystem, directory: str) -> list[FileInfo]:
    """List direct children, excluding the hidden names that Spark skips. A missing directory gives an empty list."""
    children = fs.get_file_info(FileSelector(directory, allow_not_found=True))
    return [child for child in children if not child.base_name.startswith((".", "_"))]


def file_exists(uri: Column | str) -> Column:
    """Check whether a file currently exists at ``uri``, which must be encoded like ``_metadata.file_path``."""

    @arrow_udf("boolean")
    def exists(uris: pa.Array) -> pa.Array:
        locations = (
            resolve_filesystem(unquote(encoded_uri)) for encoded_uri in uris.to_pylist()
        )
        return pa.array(
            [fs.get_file_info(path).type == FileType.File for fs, path in locations],
            pa.bool_(),
        )

    return exists.asNondeterministic()(uri)


@contextmanager
def whole_file(
    fs: FileSystem, path: str, buffer_bytes: int | None = _BUFFER_BYTES
) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(directory)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=buffer_bytes
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(fs: FileSystem, path: str) -> BinaryIO:
    """Open ``path`` for reading as a buffered, seekable stream."""
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)
