"""Audits of the data that cleaning rejects, imputes and restates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    to_date,
    when,
)

from salestrata.functions.money import finite, sale_value
from salestrata.functions.times import parse_time
from salestrata.layers import silver
from salestrata.operators.joins import lookup, union_by_name
from salestrata.operators.picking import number_duplicates
from salestrata.operators.skew import materialize_if_large

QUARANTINE_TABLE = "silver_quarantine"


def find_rejected_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the raw bronze rows excluded from silver, each with its rejection `reason`."""
    reason = when(col("quantity").isNull(), "null_quantity").otherwise(
        "non_positive_quantity"
    )
    invalid_df = bronze_df.filter(~silver.has_valid_quantity()).withColumn(
        "reason", reason
    )

    valid_df = bronze_df.filter(silver.has_valid_quantity())
    duplicate_ids_df = (
        valid_df.groupBy("transaction_id")
        .agg(
            count("*").alias("sendings"),
            F.min("ingestion_timestamp").alias("first_load"),
        )
        .filter(col("sendings") > 1)
        .drop("sendings")
    )
    candidates_df = lookup(valid_df, duplicate_ids_df, ["transaction_id"], "inner")
    is_first = (col("ingestion_timestamp") == col("first_load")) & (col("copy_no") == 1)
    numbered_df = number_duplicates(
        candidates_df, ["transaction_id", "ingestion_timestamp"]
    )
    duplicates_df = numbered_df.filter(~is_first).select(
        *bronze_df.columns, lit("duplicate").alias("reason")
    )
    return invalid_df.union(duplicates_df)


def audit_imputed_prices(bronze_df: DataFrame) -> DataFrame:
    """Report median-imputed and total revenue for each product with missing prices."""
    cleaned_df = silver.clean(
        bronze_df.withColumn("was_missing", finite(col("price")).isNull())
    )
    was_missing = col("was_missing")
    return (
        cleaned_df.groupBy("product_id")
        .agg(
            count("*").alias("transactions"),
            count_if(was_missing).alias("missing_prices"),
            F.max(when(was_missing, col("price"))).alias("fill_price"),
            F.sum(when(was_missing, sale_value())).alias("filled_revenue"),
            F.sum(sale_value()).alias("total_revenue"),
        )
        .filter(col("missing_prices") > 0)
    )


def find_restatements(
    existing_df: DataFrame, delivery_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return the fact rows a full refresh would add or restate, given existing and new bronze rows.

    A delivery never replaces an existing transaction, so transactions are deduplicated once and
    valued at both the old and new median prices. One aggregation then yields both fact versions.
    """
    old_counts_df = materialize_if_large(silver.count_prices(existing_df))
    old_medians_df = silver.compute_median_prices(old_counts_df).withColumnRenamed(
        "median", "old_median"
    )
    new_medians_df = silver.compute_median_prices(
        old_counts_df.union(silver.count_prices(delivery_df))
    )
    with_medians_df = silver.with_median(
        silver.filter_valid_rows(silver.union_with_new_batch(existing_df, delivery_df)),
        new_medians_df.join(old_medians_df, "product_id", "left"),
        where=col("price").isNull(),
    )
    quantity = col("quantity")
    old_quantity = when(~col("is_new"), quantity)
    comparison_df = (
        silver.deduplicate_transactions(with_medians_df, silver.NEW_BATCH_LAST)
        .groupBy(
            to_date("txn_timestamp").alias("sales_date"), "customer_id", "product_id"
        )
        .agg(
            when(every("is_new"), "added").otherwise("restated").alias("change_kind"),
            F.sum(old_quantity).alias("old_quantity"),
            F.sum(quantity).alias("new_quantity"),
            F.sum(old_quantity * coalesce("price", "old_median")).alias("old_revenue"),
            F.sum(quantity * coalesce("price", "median")).alias("new_revenue"),
        )
    )
    old_revenue = col("old_revenue")
    new_revenue = col("new_revenue")
    return comparison_df.filter(
        ~col("old_quantity").eqNullSafe(col("new_quantity"))
        | (old_revenue.isNull() != new_revenue.isNull())
        | (
            (old_revenue != new_revenue)
            & (F.abs(old_revenue - new_revenue) > tolerance)
        )
    )


def reconcile_layers(
    bronze_df: DataFrame, silver_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Reconcile row counts and totals across the bronze, silver and fact tables by date.

    Each layer's metrics and the duplicate count are computed independently, so missing rows show up
    as a discrepancy. The metrics are unioned and summed to avoid joining on a nullable date.
    """
    sales_date = to_date("txn_timestamp").alias("sales_date")
    is_valid = silver.has_valid_quantity()
    parsed_df = bronze_df.withColumn("txn_timestamp", parse_time(col("txn_timestamp")))
    metric_dfs = [
        parsed_df.groupBy(sales_date).agg(
            count("*").alias("bronze_rows"),
            count_if(~is_valid).alias("invalid_rows"),
            count_if(is_valid).alias("duplicate_rows"),
        ),
        silver.clean_without_imputation(bronze_df)
        .groupBy(sales_date)
        .agg((-count("*")).alias("duplicate_rows")),
        silver_df.groupBy(sales_date).agg(
            count("*").alias("silver_rows"),
            F.sum("quantity").alias("silver_quantity"),
            F.sum(sale_value()).alias("silver_revenue"),
        ),
        fact_df.groupBy("sales_date").agg(
            count("*").alias("fact_rows"),
            F.sum("total_quantity").alias("fact_quantity"),
            F.sum("total_revenue").alias("fact_revenue"),
        ),
    ]
    combined_df = union_by_name(metric_dfs)
    return combined_df.groupBy("sales_date").agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in combined_df.columns[1:]]
    )
