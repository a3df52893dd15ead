"""File maintenance plans. Each starts from a table fragmented by uncompacted loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from salestrata.functions.times import time_literal
from salestrata.layers import facts, upkeep
from salestrata.operators.joins import join_null_safe
from salestrata.plans import common
from salestrata.reports import file_skipping
from salestrata.session import session_settings
from salestrata.sources.inputs import read_input
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import Table

# Sales that arrive later than this are backfilled into their date partition as separate files.
_ON_TIME_DAYS = 7
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def fact_sales_optimize(
    spark: SparkSession,
    data_dir: str,
    *,
    target_file_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact and cluster the fact table; report totals and before/after file counts per date."""
    table = _write_backfilled_fact(spark, data_dir)
    report = upkeep.compact_and_report(table, target_file_bytes=target_file_bytes)
    totals = (
        table.read()
        .groupBy("sales_date")
        .agg(count("*").alias("row_count"), *facts.sum_measures())
    )
    return join_null_safe(totals, report, "sales_date").select(
        *totals.columns, "files_before", "files_after"
    )


def compact_due_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    load_time: datetime = common.LOAD_TIME,
    last_compaction: datetime = datetime(2024, 6, 17),
    min_new_files: int = 2,
) -> DataFrame:
    """Compact only the fragmented fact partitions and report the status and action per date.

    Every load since the last compaction, including the pending delivery, adds files to the
    partitions it affects. A partition is compacted once it has at least `min_new_files` new files.
    """
    rows = materialize(
        _fact_with_loads(common.build_silver_with_delivery(spark, data_dir, load_time))
    )
    is_recent = col("load") > time_literal(last_compaction)
    table = common.create_warehouse(spark).table(facts.TABLE)
    upkeep.compact_partitions(facts.store(table, rows.filter(~is_recent).drop("load")))
    with session_settings(spark, _NO_COALESCE_SETTINGS):
        table.append(_repartition_by_arrival(rows.filter(is_recent), col("load")))
    return upkeep.compact_and_report(table, min_new_files)


def file_skipping_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target_file_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> DataFrame:
    """Estimate the fact files and bytes each dashboard query scans before and after compaction."""
    table = _write_backfilled_fact(spark, data_dir)
    stats_before = file_skipping.read_file_stats(table)
    upkeep.compact_partitions(table, target_file_bytes=target_file_bytes)
    layouts = {"before": stats_before, "after": file_skipping.read_file_stats(table)}
    return file_skipping.estimate_scan_costs(
        layouts, read_input(spark, data_dir, "report_filters")
    )


def silver_optimize(
    spark: SparkSession, data_dir: str, *, files: int = 16
) -> DataFrame:
    """Compact silver, cluster it by customer and product, and return its rows with `file_no`."""
    num_partitions = max(2 * files, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with session_settings(
        spark,
        {**_NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        table = common.write_silver_table(common.create_warehouse(spark), data_dir)
    return upkeep.with_file_numbers(upkeep.compact(table, files))


def silver_zorder_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned transaction's Z-order value from its customer and product ranks."""
    ids = common.build_unimputed_silver(spark, data_dir).select(
        "transaction_id", *upkeep.CLUSTER_COLUMNS
    )
    return upkeep.with_z_values(materialize(ids))


def _write_backfilled_fact(spark: SparkSession, data_dir: str) -> Table:
    is_late = datediff("load", "sales_date") > _ON_TIME_DAYS
    rows = _repartition_by_arrival(
        _fact_with_loads(common.clean(spark, data_dir)), is_late
    )
    return (
        common.create_warehouse(spark)
        .table(facts.TABLE)
        .replace(rows, partition_by="sales_date")
    )


def _fact_with_loads(silver_df: DataFrame) -> DataFrame:
    """Build the fact rows, each with its latest ingestion timestamp as `load`."""
    by_grain = facts.to_sale_lines(silver_df, "ingestion_timestamp").groupBy(
        *facts.GRAIN
    )
    return by_grain.agg(
        *facts.sum_measures(), F.max("ingestion_timestamp").alias("load")
    )


def _repartition_by_arrival(rows: DataFrame, arrival_group: Column) -> DataFrame:
    """Rebalance fact rows so that each date's arrival groups are written to separate files."""
    return (
        rows.withColumn("load", arrival_group)
        .hint("rebalance", "sales_date", "load")
        .drop("load")
    )
