"""Lightweight profiling of large tables using counts and fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from salestrata.functions.search import isin_null_safe
from salestrata.operators.joins import union_by_name

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, max string length and estimated cardinality in one pass."""

    def profile_column(name: str, dtype: str) -> Column:
        value = col(name)
        length = F.length(value) if dtype == "string" else lit(None).cast("int")
        # Hash first so the sketch accepts any type and counts empty strings instead of skipping them.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            F.max(length).alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    profiles = array(*[profile_column(name, dtype) for name, dtype in df.dtypes])
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def profile_catalog_tables(
    spark: SparkSession, table_names: Sequence[str]
) -> DataFrame:
    """Return the data type, row count and null count of each column in the given catalog tables."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.sql("SELECT * FROM IDENTIFIER(:table)", args={"table": table_name})
        profiles = [
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(dtype).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("null_count"),
            )
            for name, dtype in df.dtypes
        ]
        return df.agg(array(*profiles).alias("columns")).select(inline("columns"))

    return union_by_name(map(profile_table, table_names))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's values, including null, that occur in at least `min_share` of the rows.

    The columns must have the same type. A frequent-items sketch selects at most 2 / `min_share`
    candidates per column, and a second pass counts them exactly. The long tail is collapsed into a
    single group, so its individual values are never shuffled.
    """
    candidates = df.stat.freqItems(list(columns), min_share / 2).first()

    def build_group_key(name: str, candidate_values: list) -> Column:
        is_candidate = isin_null_safe(col(name), candidate_values)
        return struct(
            lit(name).alias("column_name"),
            is_candidate.alias("is_candidate"),
            when(is_candidate, col(name)).alias("key_value"),
        )

    total_rows = F.sum("row_estimate").over(Window.partitionBy("column_name"))
    return (
        df.select(inline(array(*map(build_group_key, columns, candidates))))
        .groupBy("column_name", "is_candidate", "key_value")
        .agg(count("*").alias("row_estimate"))
        .withColumn("share", col("row_estimate") / total_rows)
        .filter(col("is_candidate") & (col("share") >= min_share))
        .select("column_name", "key_value", "row_estimate")
    )
