"""Plans that build and refresh the fact tables and the date and product dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salestrata.functions.search import isin_null_safe
from salestrata.layers import amendments, bronze, dates, facts, products, sales
from salestrata.plans import common
from salestrata.quality import cleaning


def fact_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of daily sales per customer and product, partitioned by date."""
    table = common.create_warehouse(spark).table(facts.TABLE)
    return facts.rebuild(table, common.clean(spark, data_dir)).read()


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day in the fact table's date range."""
    table = common.create_warehouse(spark).table(dates.TABLE)
    return dates.rebuild(table, common.build_unit_sales(spark, data_dir)).read()


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with each product's sale dates and typical and latest price."""
    table = common.create_warehouse(spark).table(products.TABLE)
    return table.replace(
        products.build_product_dimension(
            common.read_landed_transactions(spark, data_dir)
        )
    ).read()


def fact_sales_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table with foreign keys to each sale's date and customer version."""
    keyed_df = facts.build_keyed_sales(
        common.clean(spark, data_dir), common.read_customer_versions(spark, data_dir)
    )
    return (
        common.create_warehouse(spark).table(facts.KEYED_TABLE).replace(keyed_df).read()
    )


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Refresh only the fact dates affected by the delivery and flag their rows as `refreshed`."""
    warehouse = common.build_sales_tables(
        common.create_warehouse_with_bronze(spark, data_dir)
    )
    bronze.ingest_batch(
        warehouse.table(bronze.TABLE),
        common.read_pending_delivery(spark, data_dir),
        load_time,
    )
    is_refreshed = isin_null_safe(
        col("sales_date"), sales.sync_from_bronze(warehouse).dates
    )
    return warehouse.table(facts.TABLE).read().withColumn("refreshed", is_refreshed)


def sales_corrections_merge(
    spark: SparkSession, data_dir: str, *, silver_period: str = "day"
) -> DataFrame:
    """Merge corrected transactions into silver and return the fact table with `corrected_sales`."""
    bronze_warehouse = common.create_warehouse_with_bronze(spark, data_dir)
    warehouse = common.build_sales_tables(bronze_warehouse, silver_period)
    changes = amendments.apply_corrections(
        warehouse, common.read_pending_delivery(spark, data_dir)
    )
    return amendments.with_corrected_sales(warehouse.table(facts.TABLE).read(), changes)


def faulty_loads_backout(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2023, 12, 4),
    end: datetime = datetime(2023, 12, 11),
) -> DataFrame:
    """Roll back a range of loads from silver and the fact; report removed and kept data by date."""
    warehouse = common.build_sales_tables(
        common.create_warehouse_with_bronze(spark, data_dir)
    )
    return amendments.build_withdrawal_report(
        warehouse, amendments.withdraw_loads(warehouse, start, end)
    )


def fact_restatement_diff(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Return the fact rows that a full refresh with the pending delivery would add or restate."""
    delivery_df = bronze.with_ingestion_timestamp(
        common.read_pending_delivery(spark, data_dir), load_time
    )
    return cleaning.find_restatements(
        common.read_landed_transactions(spark, data_dir), delivery_df
    )
