"""Plans that replay an input table through a streaming job, restarting it between micro-batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from salestrata.layers import customers
from salestrata.plans import common
from salestrata.streaming.customers import CustomerMerge
from salestrata.streaming.landing import BronzeIngest, LateRowRouting
from salestrata.streaming.replay import replay
from salestrata.streaming.sales import FactUpsert, HourlyLocationTotals, SilverCleaning


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Stream the pending delivery into an empty bronze table with exactly-once semantics."""
    job = BronzeIngest(common.create_warehouse(spark))
    return replay(job, common.read_pending_delivery(spark, data_dir), batches)


def stream_silver_clean(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Clean and deduplicate bronze transactions as they arrive."""
    job = SilverCleaning(common.create_warehouse(spark))
    return replay(job, common.read_landed_transactions(spark, data_dir), batches)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, *, batches: int = 3, settle_every: int = 3
) -> DataFrame:
    """Upsert the bronze stream into the daily fact table, with periodic compaction."""
    job = FactUpsert(common.create_warehouse(spark), settle_every)
    return replay(job, common.read_landed_transactions(spark, data_dir), batches)


def stream_hourly_location_totals(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Maintain streaming hourly totals by current customer location."""
    job = HourlyLocationTotals(
        common.create_warehouse(spark), common.read_customer_versions(spark, data_dir)
    )
    return replay(job, common.read_landed_transactions(spark, data_dir), batches)


def stream_late_row_routing(
    spark: SparkSession, data_dir: str, *, batches: int = 3, allowance_days: float = 7
) -> DataFrame:
    """Store on-time and late-arriving bronze rows separately, and return the late rows."""
    job = LateRowRouting(common.create_warehouse(spark), timedelta(days=allowance_days))
    return replay(job, common.read_landed_transactions(spark, data_dir), batches)


def stream_scd2_merge(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Merge customer updates into the SCD2 dimension as each load arrives."""
    warehouse = common.create_warehouse(spark)
    common.write_customer_dimension(warehouse, data_dir)
    merged_df = replay(
        CustomerMerge(warehouse), common.read_customer_updates(spark, data_dir), batches
    )
    return customers.with_valid_to_as_string(merged_df)
