"""Input readers and setup helpers shared by the plans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salestrata.layers import bronze, customers, facts, silver
from salestrata.layers.sales import follow_silver, rebuild_silver
from salestrata.sources.inputs import (
    INPUT_SCHEMAS,
    input_path,
    read_with_schema_check,
    read_input,
)
from salestrata.sources.scratch import scratch_path
from salestrata.sources.tables import Table, Warehouse

# Default ingestion timestamp for the pending delivery.
LOAD_TIME = datetime(2024, 7, 15)
# Database that plans publish to, isolated from production tables.
TRIAL_DATABASE = "salestrata_trial"


def create_warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"), database=database)


def create_warehouse_with_bronze(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> Warehouse:
    """Create a warehouse containing only a bronze table of the landed transactions."""
    warehouse = create_warehouse(spark, database)
    warehouse.table(bronze.TABLE).replace(read_landed_transactions(spark, data_dir))
    return warehouse


def read_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_transactions")


def read_pending_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    name = "incoming_transactions"
    return read_with_schema_check(
        spark, input_path(data_dir, name), INPUT_SCHEMAS[name]
    )


def read_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_versions")


def read_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_updates")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed transactions and return the silver rows."""
    return silver.clean(read_landed_transactions(spark, data_dir))


def build_silver_with_delivery(
    spark: SparkSession, data_dir: str, load_time: datetime
) -> DataFrame:
    """Build the silver rows for a full refresh that includes the pending delivery."""
    new_batch = bronze.with_ingestion_timestamp(
        read_pending_delivery(spark, data_dir), load_time
    )
    return silver.clean_with_new_batch(
        read_landed_transactions(spark, data_dir), new_batch
    )


def build_unimputed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows with missing prices left null, for plans that do not need imputation."""
    return silver.clean_without_imputation(read_landed_transactions(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the silver rows onto the fact table's columns."""
    return facts.to_sale_lines(clean(spark, data_dir))


def build_unit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same rows as `sales` without revenue, skipping price imputation."""
    return facts.to_sale_lines(build_unimputed_silver(spark, data_dir)).drop(
        "total_revenue"
    )


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales fact rows from the landed transactions."""
    return facts.build_daily_sales(clean(spark, data_dir))


def write_silver_table(warehouse: Warehouse, data_dir: str) -> Table:
    return silver.rebuild(
        warehouse.table(silver.TABLE),
        read_landed_transactions(warehouse.spark, data_dir),
    )


def build_sales_tables(warehouse: Warehouse, silver_period: str = "month") -> Warehouse:
    """Build the silver, fact and calendar tables from the warehouse's bronze table."""
    rebuild_silver(warehouse, period=silver_period)
    follow_silver(warehouse)
    return warehouse


def write_customer_dimension(warehouse: Warehouse, data_dir: str) -> Table:
    return customers.store(
        warehouse.table(customers.TABLE),
        read_customer_versions(warehouse.spark, data_dir),
    )
