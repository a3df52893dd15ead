"""Size estimation and skew detection for deciding when to split rows across tasks."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, desc, least, lit, struct

from salestrata.sources.scratch import materialize

ROWS_PER_SLICE_SETTING = "spark.salestrata.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000

# Caps the number of skewed keys and slice boundaries, which bounds the broadcasts built from them.
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 20

_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Join|Window) ", re.MULTILINE
)


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per key that one task should process."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows stay within `spark.sql.autoBroadcastJoinThreshold`, going by file sizes.

    This runs no job. Spark gives filters and groupings no credit for dropping rows, so a derived
    result may turn out to be small only once it is materialized. It does not see `explode` add
    rows either, so materialize exploded rows before asking.
    """
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's storage size in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize_if_derived(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse if its query plan has an aggregate, join or window."""
    query_plan = rows._jdf.queryExecution().optimizedPlan().treeString()
    return materialize(rows) if _EXPENSIVE_OPERATOR_PATTERN.search(query_plan) else rows


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame to get its actual size, unless already broadcastable."""
    return rows if is_broadcastable(rows) else materialize_if_derived(rows)


def spread_over_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition to one partition per core, for data that is compute-intensive for its size."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def key_struct(keys: Sequence[str]) -> Column:
    """Wrap the key columns in a non-null struct for null-safe comparison."""
    return struct(*keys) if keys else struct(lit(0).alias("everything"))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `_key` with too many rows for one task and the number of `_slices` it needs.

    Counts are estimated from a sample because they only affect partitioning. At most `MAX_SLICES`
    keys are returned; any key beyond that limit has less than `1 / MAX_SLICES` of the rows.
    """
    rows_per_slice = get_rows_per_slice(rows.sparkSession)
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    num_slices = ceil(col("count") / (fraction * rows_per_slice))
    return materialize(
        rows.select(key_struct(keys).alias("_key"))
        .sample(fraction, seed=0)
        .groupBy("_key")
        .count()
        .filter(num_slices > 1)
        .orderBy(desc("count"))
        .limit(MAX_SLICES)
        .select("_key", least(num_slices, lit(MAX_SLICES)).alias("_slices"))
    )
