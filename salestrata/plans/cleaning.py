"""Plans for the silver layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salestrata.layers import bronze, sales, silver
from salestrata.plans import common
from salestrata.quality import loads
from salestrata.sources.csv_export import csv_export_table
from salestrata.sources.scratch import scratch_path


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver: standardize timestamps, validate quantities, impute prices, deduplicate."""
    return common.write_silver_table(common.create_warehouse(spark), data_dir).read()


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Incrementally clean the pending delivery, append its new transactions and return silver."""
    warehouse = common.create_warehouse_with_bronze(spark, data_dir)
    sales.rebuild_silver(warehouse)
    bronze.ingest_batch(
        warehouse.table(bronze.TABLE),
        common.read_pending_delivery(spark, data_dir),
        load_time,
    )
    return sales.append_to_silver(warehouse).read()


def silver_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate silver to a schema with exact monetary amounts and a sales date."""
    table = common.write_silver_table(common.create_warehouse(spark), data_dir)
    return silver.migrate_to_exact_money(table).read()


def silver_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned transactions as CSV files and read them back."""
    export_table = csv_export_table(spark, scratch_path(spark, "export"))
    return export_table.replace(
        silver.format_for_export(common.clean(spark, data_dir))
    ).read()


def standardize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed timestamp string and identify its source format."""
    return loads.detect_timestamp_formats(
        common.read_landed_transactions(spark, data_dir)
    )


def product_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median price in a single pass."""
    return silver.estimate_median_prices(
        common.read_landed_transactions(spark, data_dir)
    )
