"""Plans that fit models to the cleaned sales data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salestrata.models import demand, outliers, prices, repeat_purchases, segments
from salestrata.plans import common
from salestrata.sources.inputs import read_input


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that cleaning misses, with the iteration that detected each."""
    return outliers.find_price_outliers(common.build_unimputed_silver(spark, data_dir))


def price_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing prices, and holdout prices for comparison with the median baseline.

    Transaction IDs are random, so those starting with 0 form an unbiased 1/16 holdout set.
    """
    is_holdout = col("transaction_id").startswith("0")
    return prices.predict_prices(
        common.build_unimputed_silver(spark, data_dir), is_holdout
    )


def daily_units_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Forecast four weeks of daily units per location from earlier sales, alongside the actuals."""
    known_locations = read_input(spark, data_dir, "known_locations")
    return demand.forecast_units(
        common.build_unimputed_silver(spark, data_dir), known_locations, cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by purchase recency, frequency and volume."""
    return segments.segment_customers(common.build_unit_sales(spark, data_dir))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 5, 2)
) -> DataFrame:
    """Predict each customer's 60-day repeat purchase probability to identify churn risk."""
    return repeat_purchases.score_customers(
        common.build_unit_sales(spark, data_dir), cutoff
    )
