"""Sales reports by product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from salestrata.layers import customers, facts
from salestrata.operators.joins import all_not_null, lookup
from salestrata.operators.picking import top_k_per_key
from salestrata.sources.scratch import materialize

_HALF_A_CENT = 0.005


def month_over_month(sales: DataFrame) -> DataFrame:
    """Compare each product's monthly revenue with the previous month's.

    Covers the product's first sale through the last month in the data, filling gaps with zeros.
    """
    monthly = materialize(
        sales.filter(col("sales_date").isNotNull())
        .groupBy("product_id", trunc("sales_date", "month").alias("sold_in"))
        .agg(*facts.sum_measures())
    )
    last_month = monthly.agg(F.max("sold_in")).scalar()
    product_window = Window.partitionBy("product_id")
    month_before_next_sale = add_months(
        lead("sold_in").over(product_window.orderBy("sold_in")), -1
    )
    months = sequence("sold_in", "quiet_until", expr("interval 1 month"))
    has_sales = col("month_start") == col("sold_in")
    gap_filled = (
        monthly.filter(col("product_id").isNotNull())
        .withColumn("quiet_until", coalesce(month_before_next_sale, last_month))
        .withColumn("month_start", explode(months))
        .select(
            "product_id",
            "month_start",
            *[
                zeroifnull(when(has_sales, col(name))).alias(name)
                for name in facts.MEASURES
            ],
        )
    )
    previous_revenue = lag("total_revenue").over(product_window.orderBy("month_start"))
    ratio = when(
        F.abs(previous_revenue) > _HALF_A_CENT, col("total_revenue") / previous_revenue
    )
    return gap_filled.withColumns(
        {"previous_revenue": previous_revenue, "revenue_ratio": ratio}
    )


def best_sellers(
    sales: DataFrame, customer_versions: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` products by quantity for each quarter and current customer location."""
    quarterly = sales.filter(all_not_null(["sales_date", "product_id"])).select(
        trunc("sales_date", "quarter").alias("quarter_start"),
        "customer_id",
        "product_id",
        *facts.MEASURES,
    )
    group_cols = ["quarter_start", "customer_location"]
    totals = (
        lookup(
            quarterly,
            customers.get_current_locations(customer_versions),
            ["customer_id"],
        )
        .groupBy(*group_cols, "product_id")
        .agg(*facts.sum_measures())
    )
    order_by = [desc("total_quantity"), "product_id"]
    ranked = top_k_per_key(totals, group_cols, order_by, k, "product_rank")
    return ranked.select(*group_cols, "product_rank", "product_id", *facts.MEASURES)
