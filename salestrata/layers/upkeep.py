"""Table maintenance: small-file compaction and row clustering, without changing any data."""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract

from salestrata.functions.curves import z_value
from salestrata.operators import layout
from salestrata.operators.joins import join_null_safe
from salestrata.operators.skew import estimated_bytes
from salestrata.sources.tables import CommitMarkers, PartitionValue, Table

CLUSTER_COLUMNS = ("customer_id", "product_id")
TARGET_FILE_BYTES = 128 * 1024 * 1024
_MIN_FILE_BYTES = 4 * 1024 * 1024
# Rows take several times their on-disk size while a task fetches and sorts them.
_STORED_BYTES_PER_TASK = 32 * 1024 * 1024
# Compact a partition once it exceeds twice its expected file count by more than this margin.
_SPARE_FILES = 16


def clustered(
    rows: DataFrame,
    partition_by: str | None,
    like: DataFrame,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Cluster new rows as compaction would, to avoid rewriting them later.

    Data size and id distribution are taken from the stored rows in `like`, using the planner's
    size estimate. Each task sorts a bounded amount of data and writes its own files, so output
    files may be smaller than the target size.
    """
    num_files = _target_file_count(
        estimated_bytes(like), _new_file_bytes(TARGET_FILE_BYTES)
    )
    if num_files > 1:
        num_files = max(
            num_files,
            min(rows.sparkSession.sparkContext.defaultParallelism, _SPARE_FILES),
        )
    return layout.cluster(rows, CLUSTER_COLUMNS, num_files, partition_by, like, totals)


def compact(
    table: Table,
    files: int | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    cluster_by: tuple[str, str] = CLUSTER_COLUMNS,
) -> Table:
    """Compact and cluster an unpartitioned table into at most `files` files.

    If `files` is omitted, the file count is derived from the target size, and a table that is
    unchanged since its last compaction is skipped. Smaller tables still get up to one file per
    core, to allow parallel writes and file skipping on read.
    """
    if files is None:
        if all(write.clustered for write in table.writes):
            return table
        stored_bytes = table.files().agg(F.sum("length")).first()[0] or 0
        num_cores = table.spark.sparkContext.defaultParallelism
        min_files = min(num_cores, _target_file_count(stored_bytes, _MIN_FILE_BYTES))
        files = max(min_files, _target_file_count(stored_bytes, target_file_bytes))
    return table.rewrite(
        layout.cluster(table.read(), cluster_by, files), clustered=True
    )


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return each partition's `files`, `bytes` and `new_files` since its last compaction."""
    return (
        table.files()
        .groupBy(table.partition_by)
        .agg(
            count("*").cast("int").alias("files"),
            F.sum("length").alias("bytes"),
            count_if(~col("clustered")).cast("int").alias("new_files"),
        )
    )


def compact_partitions(
    table: Table,
    min_new_files: int = 1,
    target_file_bytes: int = TARGET_FILE_BYTES,
    cluster_by: tuple[str, str] = CLUSTER_COLUMNS,
    *,
    also: Collection[PartitionValue] = (),
    transform: Callable[[DataFrame], DataFrame] | None = None,
    marks: CommitMarkers | None = None,
) -> Table:
    """Compact and cluster partitions with at least `min_new_files` added since last compaction.

    Partitions with too many small clustered files are compacted as well. Other partitions are left
    untouched, so a second call is a no-op. To avoid a second rewrite, callers can list partitions
    they need to rewrite anyway in `also`, and pass a `transform` to apply to all rewritten rows.
    """
    is_compacted = len(table.writes) < _SPARE_FILES and all(
        write.clustered for write in table.writes
    )
    if is_compacted and min_new_files > 0 and not also:
        return table
    target_file_counts = {
        row[table.partition_by]: _target_file_count(row.bytes, target_file_bytes)
        for row in _with_compaction_flag(
            table, min_new_files, target_file_bytes
        ).collect()
        if row.compacted or row[table.partition_by] in also
    }
    if not target_file_counts:
        return table
    df = table.read_partitions(target_file_counts)
    if transform is not None:
        df = transform(df)
    clustered_df = layout.cluster_within_partitions(
        df, cluster_by, table.partition_by, target_file_counts
    )
    return table.rewrite(
        clustered_df, partitions=target_file_counts, marks=marks, clustered=True
    )


def compact_and_report(
    table: Table, min_new_files: int = 1, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Run `compact_partitions`; return each partition's compaction flag and before/after stats."""

    def suffixed_names(suffix: str) -> dict[str, str]:
        return {"files": f"files_{suffix}", "bytes": f"bytes_{suffix}"}

    before_df = _with_compaction_flag(
        table, min_new_files, target_file_bytes
    ).withColumnsRenamed(suffixed_names("before"))
    compact_partitions(table, min_new_files, target_file_bytes)
    after_df = (
        get_partition_file_stats(table)
        .withColumnsRenamed(suffixed_names("after"))
        .drop("new_files")
    )
    return join_null_safe(before_df, after_df, table.partition_by)


def with_z_values(rows: DataFrame) -> DataFrame:
    """Add exact customer and product rank buckets, and their Z-order value, to stored rows."""
    bucket_columns = {"customer_id": "customer_bucket", "product_id": "product_bucket"}
    z_value_col = z_value(col("customer_bucket"), col("product_bucket"))
    return layout.with_rank_buckets(rows, bucket_columns).withColumn(
        "z_value", z_value_col
    )


def with_file_numbers(table: Table) -> DataFrame:
    """Read a table produced by a single write, adding each row's part-file number as `file_no`."""
    file_number = regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("int")
    return table.read().withColumn("file_no", file_number)


def _with_compaction_flag(
    table: Table, min_new_files: int, target_file_bytes: int
) -> DataFrame:
    """Return `get_partition_file_stats` with a `compacted` flag for the partitions to compact."""
    expected_files = col("bytes") / _new_file_bytes(target_file_bytes)
    has_too_many_files = col("files") > 2 * expected_files + _SPARE_FILES
    needs_compaction = (col("new_files") >= min_new_files) | has_too_many_files
    return get_partition_file_stats(table).withColumn("compacted", needs_compaction)


def _new_file_bytes(target_file_bytes: int) -> int:
    return min(target_file_bytes, _STORED_BYTES_PER_TASK)


def _target_file_count(stored_bytes: int, target_file_bytes: int) -> int:
    return max(1, math.ceil(stored_bytes / target_file_bytes))
