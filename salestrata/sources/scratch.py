"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salestrata.sources.compression import choose_parquet_codec
from salestrata.sources.paths import SharedPath, TemporaryFolder

_step_folder: ContextVar[SharedPath | None] = ContextVar("step_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below the folder named in `spark.checkpoint.dir`.

    It is gone when the enclosing `scratch_scope` ends, or else when Spark exits.
    """
    return f"{_current_folder(spark)}/{prefix}-{uuid4().hex}"


def session_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that outlives any `scratch_scope` and is deleted when Spark exits."""
    return f"{_run_folder(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, to avoid recomputing it on reuse.

    Storing it as Parquet enables column pruning on later reads and gives Spark accurate size
    statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path, compression=choose_parquet_codec(df))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's scratch data on exit. The block must write its output to tables."""
    folder = TemporaryFolder(_current_folder(spark), "step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def _current_folder(spark: SparkSession) -> SharedPath:
    return _step_folder.get() or _run_folder(spark, _get_checkpoint_dir(spark))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salestrata-"))
    return sc.getCheckpointDir()


@cache
def _run_folder(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    return TemporaryFolder(SharedPath(spark, shared_folder), "salestrata")
