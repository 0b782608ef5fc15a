"""Binary file I/O performed directly by tasks, on storage shared by all executors.

Any PyArrow file system is supported: a mounted one, HDFS or an object store. Each task attempt
writes to a unique name and reports it in its output, so files from failed attempts are never read.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from labqc.sources.storage import Storage


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, defaulting to the session's file system."""
    return Storage(spark).qualified(path)


def unique_attempt_name(stem: str) -> str:
    """Return a name that is unique across attempts of the same task."""
    return f"{stem}-{uuid.uuid4().hex}"


def create(uri: str) -> pa.NativeFile:
    """Open an output stream to a new file, with no compression regardless of its extension."""
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def write(uri: str, content: bytes) -> None:
    """Write ``content`` to a new file."""
    with create(uri) as file:
        file.write(content)


def stream(uri: str) -> pa.NativeFile:
    """Open an input stream, decompressing it if the file extension indicates compression."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_stream(path)


def read_buffer(uri: str) -> pa.Buffer:
    """Read a file into a buffer: memory-mapped on a mounted file system, otherwise downloaded."""
    filesystem, path = _locate(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_buffer()


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named 1-D arrays to a new Arrow IPC file."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    with create(uri) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return zero-copy views of the arrays in a file written by ``write_arrays``."""
    batch = pa.ipc.open_file(read_buffer(uri)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop does not percent-encode the paths it prints, so a local one must not be parsed as a URI.
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
