"""Reporting plans for the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salestrata.plans import common
from salestrata.reports import buyers, dashboards, locations, periods, products
from salestrata.sources.inputs import read_input


def report_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fact table totals for each dashboard filter request."""
    requests_df = read_input(spark, data_dir, "report_filters")
    return dashboards.request_totals(common.fact(spark, data_dir), requests_df)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct customers and products by month, quarter, year and overall."""
    return periods.rollup_by_period(common.sales(spark, data_dir))


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-, quarter- and year-to-date revenue for every calendar day."""
    return periods.revenue_to_date(common.sales(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily sales and customers per weekday, including days without sales."""
    return periods.weekday_profile(common.sales(spark, data_dir))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for every calendar day."""
    return periods.active_customers(common.build_unit_sales(spark, data_dir))


def revenue_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of transaction value for each month."""
    return periods.value_quantiles(common.clean(spark, data_dir))


def product_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales month over month, including months without sales."""
    return products.month_over_month(common.sales(spark, data_dir))


def top_products_by_location(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the `k` best-selling products per quarter and current customer location."""
    return products.best_sellers(
        common.sales(spark, data_dir), common.read_customer_versions(spark, data_dir), k
    )


def customer_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling 30-day revenue and days since the previous purchase."""
    return buyers.rolling_revenue(common.sales(spark, data_dir))


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with recency, frequency and cumulative revenue share."""
    return buyers.rank_customers_by_revenue(common.clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return buyers.cohort_retention(common.sales(spark, data_dir))


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by customer location at the time of sale and by current location."""
    silver_df = common.clean(spark, data_dir)
    versions_df = common.read_customer_versions(spark, data_dir)
    return locations.revenue_by_location(silver_df, versions_df)


def location_headcount_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2023, 7, 1),
    last_month: date = date(2024, 7, 1),
) -> DataFrame:
    """Count the customers in each location at the start of every month."""
    return locations.headcount_by_month(
        common.read_customer_versions(spark, data_dir), first_month, last_month
    )


def location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where customers move from and to, and how long they had stayed."""
    return locations.summarize_relocations(
        common.read_customer_versions(spark, data_dir)
    )
