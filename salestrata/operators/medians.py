"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from salestrata.operators.ordering import running_sum, scan_in_order, total
from salestrata.operators.skew import materialize_if_large


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count `occurrences` of each non-null value per key. Counts are additive across batches."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, value_col).agg(count("*").alias("occurrences"))


def lower_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's `median`: the ceil(n/2)-th smallest of n values, without interpolation.

    `counts_df` holds the `value_counts` of one or more batches. Spark's exact percentile keeps a
    whole group in memory; this uses a running sum of the counts, sliced for very large groups.
    """
    counts_df = materialize_if_large(counts_df)
    occurrences = col("occurrences")
    ranked_df = scan_in_order(
        counts_df,
        keys,
        [value_col],
        reached=running_sum(occurrences),
        size=total(occurrences),
    )
    doubled_rank = col("reached") * 2
    total_count = col("size")
    median_df = ranked_df.filter(
        (doubled_rank >= total_count) & (doubled_rank - occurrences * 2 < total_count)
    )
    # Keys are already unique. Grouping proves this to the optimizer so it can drop unused joins.
    return median_df.groupBy(*keys).agg(F.min(value_col).alias("median"))
