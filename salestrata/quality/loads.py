"""Data quality checks for raw loads."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    to_date,
    when,
)

from salestrata.functions.money import finite, sale_value
from salestrata.functions.times import parse_time, pattern_number
from salestrata.layers.silver import has_valid_quantity
from salestrata.operators.joins import lookup
from salestrata.schemas import DELIVERY_SCHEMA


def detect_timestamp_formats(bronze_df: DataFrame) -> DataFrame:
    """Return each row's raw timestamp string, matching source format and parsed timestamp."""
    raw_text = col("raw_text")
    parsed_ts = col("txn_timestamp")
    return (
        bronze_df.withColumnRenamed("txn_timestamp", "raw_text")
        .withColumn("txn_timestamp", parse_time(raw_text))
        .select(
            "transaction_id",
            "ingestion_timestamp",
            raw_text,
            when(parsed_ts.isNotNull(), pattern_number(raw_text)).alias("pattern_no"),
            parsed_ts,
        )
    )


def count_defects_per_load(bronze_df: DataFrame) -> DataFrame:
    """Count each load's defects, exact duplicates and IDs already seen in an earlier load."""
    load_key = "ingestion_timestamp"
    defects_df = bronze_df.groupBy(load_key).agg(*_defect_counts())
    ids_by_load_df = bronze_df.select("transaction_id", load_key).distinct()
    id_counts_df = ids_by_load_df.groupBy(load_key).agg(count("*").alias("ids"))
    first_loads_df = ids_by_load_df.groupBy("transaction_id").agg(
        F.min(load_key).alias(load_key)
    )
    new_id_counts_df = first_loads_df.groupBy(load_key).agg(count("*").alias("new_ids"))
    return (
        defects_df.join(id_counts_df, load_key)
        .join(new_id_counts_df, load_key, "left")
        .select(
            *defects_df.columns,
            (col("row_count") - col("ids")).alias("extra_copies"),
            (col("ids") - coalesce("new_ids", lit(0))).alias("resent_ids"),
        )
    )


def check_delivery_quality(
    delivery_df: DataFrame, bronze_df: DataFrame, factor: float = 2
) -> DataFrame:
    """Mark each defect check as `passed` if its rate is at most `factor` times the historical rate."""

    def count_by_check(df: DataFrame, prefix: str, dedup_keys: list[str]) -> DataFrame:
        duplicate_count = (count("*") - count_distinct(*dedup_keys)).alias(
            "extra_copies"
        )
        totals_df = df.agg(*_defect_counts(), duplicate_count).withColumnRenamed(
            "row_count", f"{prefix}_rows"
        )
        return totals_df.unpivot(
            f"{prefix}_rows", None, "check_name", f"{prefix}_count"
        )

    def multiply_as_decimal(count_col: str, total_col: str) -> Column:
        return col(count_col).cast("decimal(15,0)") * col(total_col).cast(
            "decimal(15,0)"
        )

    delivery_counts_df = count_by_check(delivery_df, "delivery", ["transaction_id"])
    history_counts_df = count_by_check(
        bronze_df, "history", ["transaction_id", "ingestion_timestamp"]
    )
    threshold = multiply_as_decimal("history_count", "delivery_rows") * lit(
        Decimal(str(factor))
    )
    return delivery_counts_df.join(history_counts_df, "check_name").select(
        "check_name",
        "delivery_count",
        "delivery_rows",
        "history_count",
        "history_rows",
        (multiply_as_decimal("delivery_count", "history_rows") <= threshold).alias(
            "passed"
        ),
    )


def find_duplicate_transactions(bronze_df: DataFrame) -> DataFrame:
    """Return each duplicated transaction ID and the columns that differ between its rows."""
    value_cols = [name for name in DELIVERY_SCHEMA if name != "transaction_id"]
    counts_df = bronze_df.groupBy("transaction_id").agg(count("*").alias("row_count"))
    duplicates_df = lookup(
        bronze_df, counts_df.filter(col("row_count") > 1), ["transaction_id"], "inner"
    )

    def name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    # Rows sharing an ID within a load are identical, so no load is double-counted across variants.
    load_ts = col("ingestion_timestamp")
    variants_df = duplicates_df.groupBy("transaction_id", "row_count", *value_cols).agg(
        count_distinct(load_ts).alias("loads"),
        F.min(load_ts).alias("first"),
        F.max(load_ts).alias("last"),
    )
    return variants_df.groupBy("transaction_id", "row_count").agg(
        F.sum("loads").alias("load_count"),
        F.min("first").alias("first_load"),
        F.max("last").alias("last_load"),
        count("*").alias("variant_count"),
        concat_ws(",", *map(name_if_differing, value_cols)).alias("differing_columns"),
    )


def arrival_lag_distribution(silver_df: DataFrame) -> DataFrame:
    """Count transactions by ingestion lag in days, with the cumulative share at each lag."""
    lag_days = datediff(to_date("ingestion_timestamp"), to_date("txn_timestamp"))
    lags_df = (
        silver_df.filter(col("txn_timestamp").isNotNull())
        .groupBy(lag_days.alias("lag_days"))
        .agg(count("*").alias("transactions"), F.sum(sale_value()).alias("revenue"))
    )
    # Only one row per `lag_days` remains, so the date range bounds this unpartitioned window.
    lag_window = Window.orderBy("lag_days")
    full_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("transactions").over(lag_window) / F.sum("transactions").over(
        full_window
    )
    return lags_df.withColumn("cumulative_share", share)


def _defect_counts() -> list[Column]:
    conditions = {
        "bad_times": parse_time(col("txn_timestamp")).isNull(),
        "bad_quantities": ~has_valid_quantity(),
        "missing_prices": finite(col("price")).isNull(),
        "null_customers": col("customer_id").isNull(),
        "null_products": col("product_id").isNull(),
    }
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return [count("*").alias("row_count"), *counts]
