"""Direct file I/O from Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from stallbook.folders import Folder
from stallbook.runtime import WorkingFolder


def resolve_task_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return the full URI of ``path`` as resolved by Spark, or of a new working folder if no path is given."""
    return (Folder(spark, path) if path else WorkingFolder(spark)).uri()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks can't publish partial output."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write named arrays as a single row of an Arrow file and return the row's size in bytes."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, array.size], array.reshape(-1))
        for name, array in arrays.items()
    }
    batch = pa.record_batch(
        columns,
        metadata={name: json.dumps(array.shape) for name, array in arrays.items()},
    )
    with new_file(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write(batch)
    return batch.nbytes


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load read-only arrays saved by ``write_arrays``. On a mounted file system they are memory-mapped, not copied."""
    with open_file(uri) as stream:
        reader = pa.ipc.open_file(stream)
        batch = reader.get_batch(0)
        shapes = reader.schema.metadata
    return {
        name: batch[name].values.to_numpy().reshape(json.loads(shapes[name.encode()]))
        for name in batch.schema.names
    }
