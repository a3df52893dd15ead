"""Top-k selection, deduplication, duplicate numbering and sampling by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    row_number,
    sequence,
)

from salestrata.functions.identity import stable_fraction
from salestrata.operators.skew import get_rows_per_slice, spread_over_cores


def top_k_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows per key, ranked from 1 in `rank_column`. Null is a distinct key.

    Spark applies a rank limit of up to 1,000 both before and after the shuffle. A key's task
    therefore receives at most `k` rows per input partition, however skewed the key is.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, rank).filter(col(rank_column) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with the same pre-shuffle limit as `top_k_per_key`."""
    return top_k_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def number_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each key's duplicates from 1 in `copy_no`. Rows that share a key must be identical.

    Duplicates are counted and then regenerated with `explode` to avoid sorting them in one task.
    Very large groups are regenerated in slices distributed across the cluster.
    """
    rows_per_slice = get_rows_per_slice(rows.sparkSession)
    non_key_aggs = [
        first(name).alias(name) for name in rows.columns if name not in keys
    ]
    groups = rows.groupBy(*keys).agg(count("*").alias("_copies"), *non_key_aggs)
    copy_count = col("_copies")
    first_copy_no = col("_first")

    small_groups = groups.filter(copy_count <= rows_per_slice).withColumn(
        "_first", lit(1)
    )
    sliced_groups = (
        groups.filter(copy_count > rows_per_slice)
        .withColumn(
            "_first", explode(sequence(lit(1), copy_count, lit(rows_per_slice)))
        )
        .transform(spread_over_cores, *keys, "_first")
    )
    copy_numbers = sequence(
        first_copy_no, least(first_copy_no + (rows_per_slice - 1), copy_count)
    )
    return small_groups.unionByName(sliced_groups).select(
        *rows.columns, explode(copy_numbers).alias("copy_no")
    )


def deterministic_sample(
    rows: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample keys with probability `fraction`; the same seed always selects the same keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    return rows.filter(stable_fraction(*keys, seed=seed) < fraction)
