"""Running numpy code in Spark tasks, and storing what the steps of a job hand to each other."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache, wraps
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

import salestrata
from salestrata.llm.support.arrays import run_offsets
from salestrata.llm.support.texts import CHUNK_BYTES, Texts, chunk_bounds
from salestrata.operators.skew import get_broadcast_threshold
from salestrata.session import session_settings
from salestrata.sources.paths import SharedPath
from salestrata.sources.scratch import session_scratch_path, scratch_path, scratch_scope

Batches = Iterator[pa.RecordBatch]

STEP_SETTINGS = {
    # Once a step's rows are on shared storage its shuffle files are spare. Left alone, they would
    # fill the executors' disks until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch is held several times over, in the worker and outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Spark sizes a stored table by its compressed files. Its usual 10 MB hold a million narrow rows,
# which take over 100 MB once they are hashed for a broadcast, and one step may join several.
MAX_BROADCAST_BYTES = 256 << 10


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that the operators read, so that no other can clash with theirs."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name like this one that none of the columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def total_text_bytes(docs: DataFrame) -> int:
    """The size of all texts together."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_shard_count(spark: SparkSession, size: float, per_shard: int) -> int:
    """Enough shards to keep each below `per_shard`, and to keep all cores busy."""
    return max(math.ceil(size / per_shard), spark.sparkContext.defaultParallelism, 2)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema
) -> DataFrame:
    """`mapInArrow` for a function of this package."""
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def group_sorted_batches(batches: Batches, key: str) -> Batches:
    """From batches sorted by an integer column, one batch per value of it."""

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch[start:end]

    for _, group in groupby(pieces(), itemgetter(0)):
        yield pa.concat_batches([piece for _, piece in group])


def compute_text_metrics(
    docs: DataFrame,
    measure: Callable[[Texts], Mapping[str, np.ndarray]],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A struct column with the `fields` that `measure` finds for each row's `text`."""
    _ship_package(docs.sparkSession)

    def measured(column: pa.Array) -> pa.Array:
        bounds = chunk_bounds(column, chunk_bytes)
        parts = [
            pa.record_batch(measure(Texts.of(column[start:end])))
            for start, end in bounds
        ]
        return pa.concat_batches(parts).to_struct_array()

    # The mark keeps the optimizer from copying the call into every filter that uses a field.
    return arrow_udf(measured, fields).asNondeterministic()(col("text").cast("string"))


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows to the shared scratch folder, where they survive lost executors."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, "rows")
    with session_settings(spark, STEP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run(rows: DataFrame) -> None:
    """Compute rows for the sake of the files that their tasks write."""
    with scratch_scope(rows.sparkSession):
        store(rows)


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame store its result and discard its intermediate tables.

    Those tables grow with the corpus, so the job's joins shuffle any that is stored in more than
    `MAX_BROADCAST_BYTES`, or more than the session's broadcast threshold if that is lower.
    """

    @wraps(job)
    def stored(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, job.__name__.strip("_"))
        limit = min(get_broadcast_threshold(spark), MAX_BROADCAST_BYTES)
        bounded = {"spark.sql.autoBroadcastJoinThreshold": str(limit)}
        with scratch_scope(spark), session_settings(spark, bounded):
            return store(job(rows, *args, **options), path)

    return stored


@cache
def _ship_package(spark: SparkSession) -> None:
    """Send the library to the executors, so that it need not be installed on them."""
    package = Path(salestrata.__file__).parent
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    path = f"{session_scratch_path(spark, package.name)}.zip"
    SharedPath(spark, path).create_bytes(content.getvalue())
    spark.sparkContext.addPyFile(path)
