"""Prepare deterministic training data for Spark ML."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from salestrata.operators.skew import DEFAULT_ROWS_PER_SLICE
from salestrata.sources.scratch import materialize

# The low-order bits of floating-point sums depend on task completion order. Model parameters
# are rounded to this many decimals to keep results reproducible.
MODEL_PARAM_DECIMALS = 6


def build_weighted_examples(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the distinct examples, with their frequency as `weight`, and the number of them.

    Partitioning and sort order depend only on the values, so seeded algorithms give the same
    result regardless of how the input was partitioned.
    """
    examples_df = materialize(df.groupBy(*columns).agg(count("*").alias("weight")))
    num_examples = examples_df.count()
    num_partitions = max(1, math.ceil(num_examples / DEFAULT_ROWS_PER_SLICE))
    return (
        examples_df.repartition(num_partitions, *columns).sortWithinPartitions(
            *columns
        ),
        num_examples,
    )
