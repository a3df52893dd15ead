"""Binary file I/O on shared storage for Spark tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from salestrata.sources.paths import SharedPath


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create a folder for task output and return its URI. The folder must be new or empty."""
    folder = SharedPath(spark, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    folder.make_folder()
    return folder.uri()


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary path, so a task can safely fail or run twice."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@cache
def make_mappable(spark: SparkSession, folder: str) -> None:
    """Prepare a fully written folder for `memory_map`. Remote folders are copied to executors."""
    if urlparse(folder).scheme != "file":
        spark.sparkContext.addFile(folder, recursive=True)


def memory_map(folder: str, filename: str) -> pa.Buffer:
    """Memory-map a file, so it is paged in on demand and shared by all workers on a machine."""
    parsed_uri = urlparse(folder)
    path = unquote(parsed_uri.path)
    if parsed_uri.scheme != "file":
        path = SparkFiles.get(PurePosixPath(path).name)
    with pa.memory_map(f"{path}/{filename}") as mapped_file:
        return mapped_file.read_buffer()
