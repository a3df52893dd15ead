"""Ingestion plans for the bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salestrata.functions.identity import stable_uuid
from salestrata.layers import bronze, sendings
from salestrata.operators.picking import number_duplicates
from salestrata.plans import common
from salestrata.sources.dropped_files import check_csv_headers
from salestrata.sources.inputs import read_input


def bronze_append(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Append the pending delivery exactly as received and return the bronze table."""
    delivery = common.read_pending_delivery(spark, data_dir)
    table = (
        common.create_warehouse(spark)
        .table(bronze.TABLE)
        .replace(common.read_landed_transactions(spark, data_dir))
    )
    return bronze.ingest_batch(table, delivery, load_time).read()


def transactions_upsert(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Upsert the pending delivery and return each transaction's latest record and merge action."""
    table = common.create_warehouse(spark).table(sendings.TABLE)
    sendings.rebuild(table, common.read_landed_transactions(spark, data_dir))
    sendings.upsert(table, common.read_pending_delivery(spark, data_dir), load_time)
    return sendings.with_load_actions(table.read(), load_time)


def bronze_row_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a retry-stable lineage UUID to every landed row, including exact duplicates."""
    keys = ["transaction_id", "ingestion_timestamp"]
    return number_duplicates(
        common.read_landed_transactions(spark, data_dir).select(keys), keys
    ).select(
        *keys,
        col("copy_no").cast("int").alias("copy_no"),
        stable_uuid(*keys, "copy_no").alias("row_uuid"),
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming CSV file's header against the bronze schema before ingestion."""
    return check_csv_headers(read_input(spark, data_dir, "dropped_files"))


def bronze_load_csv(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Ingest incoming CSV files, quarantine invalid records and return each line's status."""
    files = read_input(spark, data_dir, "dropped_files")
    return bronze.land_csv_files(common.create_warehouse(spark), files, load_time)


def bronze_load_json(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Ingest incoming JSON Lines files, quarantine invalid records and return each line's status."""
    files = read_input(spark, data_dir, "dropped_files")
    return bronze.land_json_files(common.create_warehouse(spark), files, load_time)
