"""Sales reports by customer.

Rows are pre-aggregated by customer and day, or month, before any window function runs. This limits
skew: even a customer with a third of all sales contributes at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    months_between,
    to_date,
    trunc,
    try_divide,
    unix_date,
)

from salestrata.functions.money import exact_price
from salestrata.operators.joins import all_not_null
from salestrata.operators.ordering import row_number, running_sum, scan_in_order, total
from salestrata.sources.scratch import materialize


def filter_attributed_sales(sales_df: DataFrame) -> DataFrame:
    """Return the sales with a non-null date and customer ID."""
    return sales_df.filter(all_not_null(["sales_date", "customer_id"]))


def rolling_revenue(sales_df: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling revenue and days since the previous purchase per customer and sales date."""
    daily_df = (
        filter_attributed_sales(sales_df)
        .groupBy("customer_id", "sales_date")
        .agg(coalesce(F.sum("total_revenue"), lit(0.0)).alias("revenue"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("sales_date"))
    rolling_window = customer_window.rangeBetween(1 - days, Window.currentRow)
    return daily_df.select(
        "*",
        F.sum("revenue").over(rolling_window).alias(f"revenue_{days}d"),
        count("*").over(rolling_window).cast("int").alias(f"active_days_{days}d"),
        datediff("sales_date", lag("sales_date").over(customer_window)).alias(
            "days_since_previous"
        ),
    )


def rank_customers_by_revenue(silver_df: DataFrame) -> DataFrame:
    """Rank all customers by exact revenue, with decile, recency and cumulative revenue share."""
    revenue = coalesce(F.sum(col("quantity") * exact_price(col("price"))), lit(0))
    customer_totals_df = materialize(
        filter_attributed_sales(
            silver_df.withColumn("sales_date", to_date("txn_timestamp"))
        )
        .groupBy("customer_id")
        .agg(
            revenue.cast("decimal(38,2)").alias("revenue"),
            count_distinct("sales_date").cast("int").alias("active_days"),
            F.max("sales_date").alias("last_date"),
        )
    )
    latest_date = customer_totals_df.agg(F.max("last_date")).scalar()
    ranked_df = scan_in_order(
        customer_totals_df.withColumn("richest_first", -col("revenue")),
        [],
        ["richest_first", "customer_id"],
        revenue_rank=row_number(),
        revenue_so_far=running_sum(col("revenue")),
        all_customers=total(lit(1)),
        all_revenue=total(col("revenue")),
    )
    share = try_divide(col("revenue_so_far").cast("double"), "all_revenue")
    return ranked_df.select(
        "customer_id",
        "revenue",
        "active_days",
        datediff(latest_date, "last_date").alias("recency_days"),
        "revenue_rank",
        expr("10 * (revenue_rank - 1) div all_customers + 1")
        .cast("int")
        .alias("decile"),
        share.alias("cumulative_share"),
    )


def cohort_retention(sales_df: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    monthly_df = (
        filter_attributed_sales(sales_df)
        .groupBy("customer_id", trunc("sales_date", "month").alias("month"))
        .agg(F.sum("total_revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity_df = monthly_df.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )
