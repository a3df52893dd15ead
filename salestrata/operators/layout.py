"""Cluster rows into files to enable data skipping on either of two columns.

Both columns are first mapped to equal-frequency buckets, which evens out skewed and sparse IDs.
Rows are then sorted along a Hilbert curve over the two buckets. Grid resolution increases with the
file count, and a cell that spans several files is split by ID.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from salestrata.functions.curves import BUCKETS, HILBERT_GRIDS, hilbert_value
from salestrata.functions.search import collect_sorted_values, isin_null_safe
from salestrata.operators.ordering import running_sum, scan_in_order, total
from salestrata.operators.skew import materialize_if_large, spread_over_cores

_CELLS_PER_FILE = 16


def with_rank_buckets(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Add `output_cols[column]` as floor(256 * r / n), where r of the n rows have a smaller value.

    The input columns must have the same type, and nulls sort first. Only the 255 bucket boundaries
    are collected, which avoids joining rows on potentially skewed values.
    """
    columns = list(output_cols)
    counts_df = materialize_if_large(
        df.select(posexplode(array(*columns)).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .count()
    )
    count = col("count")
    running_count = col("reached")
    total_count = col("size")
    ranked_df = scan_in_order(
        counts_df,
        ["column_no"],
        ["value"],
        reached=running_sum(count),
        size=total(count),
    )

    def bucket_for_rank(rank: Column) -> Column:
        return least(
            call_function("div", rank * BUCKETS, total_count), lit(BUCKETS - 1)
        )

    def sort_key(value: Column, above: bool) -> Column:
        return struct(value.alias("value"), lit(above).alias("above"))

    num_boundaries = (
        bucket_for_rank(running_count) - bucket_for_rank(running_count - count)
    ).cast("int")
    boundary = explode(array_repeat(sort_key(col("value"), above=True), num_boundaries))
    boundaries_df = ranked_df.select("column_no", boundary.alias("step")).agg(
        *[
            collect_list(when(col("column_no") == index, col("step"))).alias(name)
            for index, name in enumerate(columns)
        ]
    )
    for column, boundaries in zip(
        columns, collect_sorted_values(boundaries_df), strict=True
    ):
        df = boundaries.with_count_up_to(
            df, sort_key(col(column), above=False), output_cols[column]
        )
    return df


def cluster(
    df: DataFrame,
    columns: tuple[str, str],
    files: int,
    partition_by: str | None = None,
    like: DataFrame | None = None,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Split rows into at most `files` equal ranges, sorted by partition and then Hilbert index.

    Computing the buckets scans both columns. If `df` is expensive to compute, pass materialized
    data with a similar distribution as `like`. With `aggregations`, rows sharing a partition and
    both column values are co-located and aggregated into one row without an extra shuffle.
    """
    indexed_df = _with_curve_position(df, columns, files, df if like is None else like)
    sort_cols = [*filter(None, [partition_by]), "_position", *columns]
    if partition_by and files == 1:
        clustered_df = spread_over_cores(indexed_df, partition_by)
    elif aggregations:
        clustered_df = indexed_df.repartitionByRange(files, *sort_cols)
    else:
        clustered_df = indexed_df.repartitionByRange(
            files, *sort_cols, _tie_breaker(df)
        )
    if aggregations:
        clustered_df = clustered_df.groupBy(*sort_cols).agg(*aggregations)
    return clustered_df.sortWithinPartitions(*sort_cols).select(df.columns)


def cluster_within_partitions(
    df: DataFrame,
    columns: tuple[str, str],
    partition_by: str,
    files: Mapping[object, int],
) -> DataFrame:
    """Cluster materialized rows to write about `files[value]` files per partition.

    A partition with a target of one file gets exactly one. Larger partitions are split along the
    Hilbert curve, with one write task per target file.
    """
    indexed_df = _with_curve_position(df, columns, max(files.values()), df)
    sort_cols = [partition_by, "_position", *columns]
    large_partitions = {value: count for value, count in files.items() if count > 1}
    is_large = isin_null_safe(col(partition_by), large_partitions)
    clustered_df = spread_over_cores(indexed_df.filter(~is_large), partition_by)
    if large_partitions:
        large_df = indexed_df.filter(is_large).repartitionByRange(
            sum(large_partitions.values()), *sort_cols, _tie_breaker(df)
        )
        clustered_df = clustered_df.union(large_df)
    return clustered_df.sortWithinPartitions(*sort_cols).select(df.columns)


def bucket_count_for_files(files: int) -> int:
    """Return the side length of the coarsest grid that gives every file several cells."""
    eligible_sizes = (
        size for size in HILBERT_GRIDS if size**2 >= _CELLS_PER_FILE * files
    )
    return next(eligible_sizes, HILBERT_GRIDS[-1])


def _with_curve_position(
    df: DataFrame, columns: tuple[str, str], files: int, like: DataFrame
) -> DataFrame:
    """Add each row's Hilbert index as `_position`."""
    num_buckets = bucket_count_for_files(files)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = like.approxQuantile(list(columns), probabilities, 1 / num_buckets)
    bucketed_df, coordinates = df, []
    for name, column_quantiles in zip(columns, quantiles, strict=True):
        # A skewed ID produces duplicate quantiles, and an all-null column produces none.
        boundaries = sorted(set(column_quantiles)) or [0.0]
        splits = [-math.inf, *boundaries, math.inf]
        bucket_col = f"_{name}_bucket"
        bucketed_df = Bucketizer(
            splits=splits, inputCol=name, outputCol=bucket_col
        ).transform(bucketed_df)
        coordinates.append(
            (zeroifnull(bucket_col) * num_buckets / (len(boundaries) + 1)).cast("int")
        )
    return bucketed_df.withColumns(
        dict(zip(("_first", "_second"), coordinates))
    ).select(
        *df.columns,
        hilbert_value(col("_first"), col("_second"), num_buckets).alias("_position"),
    )


def _tie_breaker(df: DataFrame) -> Column:
    """Hash each row to break ties on both IDs. Left as an expression to avoid shuffling it."""
    return xxhash64(*df.columns)
