"""Nightly jobs that process a batch through all layers."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from salestrata.functions.money import sale_value
from salestrata.layers import (
    bronze,
    customers,
    dates,
    facts,
    sales,
    silver,
    update_feed,
    upkeep,
)
from salestrata.operators.joins import union_by_name
from salestrata.operators.key_filter import split_duplicate_candidates
from salestrata.session import clone_session
from salestrata.sources.scratch import scratch_scope
from salestrata.sources.tables import Warehouse

TABLES = (bronze.TABLE, silver.TABLE, customers.TABLE, facts.TABLE, dates.TABLE)

CUSTOMER_MERGE_STEP = "customer updates merged"
_REBUILD_STEP = "rebuilt"


def run_full_refresh(
    warehouse: Warehouse,
    batch: DataFrame,
    updates: DataFrame,
    load_time: datetime,
    silver_period: str = "month",
) -> None:
    """Ingest a batch, then rebuild silver and the star schema from all of bronze.

    Silver and the fact table are written once, already compacted and clustered. Each step commits
    with its own marker. After a failure, rerun with the same `load_time`: completed steps are
    skipped, so the batch is ingested exactly once. Readers always see a complete snapshot of each
    table.
    """
    rebuild_marker = {_REBUILD_STEP: load_time.isoformat()}
    merge_marker = {CUSTOMER_MERGE_STEP: load_time.isoformat()}
    bronze.ingest_batch(warehouse.table(bronze.TABLE), batch, load_time)
    with _refresh_context(warehouse), ThreadPoolExecutor(max_workers=1) as pool:
        silver_table, dim_customer = warehouse.table(silver.TABLE), warehouse.table(
            customers.TABLE
        )
        if not silver_table.has(rebuild_marker):
            silver_table = sales.rebuild_silver(
                warehouse, load_time, rebuild_marker, silver_period
            )
        # The fact and customer tables depend only on silver; build them concurrently to use idle cores.
        isolated_warehouse = replace(warehouse, spark=clone_session(warehouse.spark))
        fact_and_dates_future = pool.submit(sales.follow_silver, isolated_warehouse)
        if not dim_customer.has(rebuild_marker):
            markers = {
                **rebuild_marker,
                **sales.SilverChange.last_of(silver_table).followed,
            }
            customers.store(
                dim_customer,
                customers.build_initial_versions(silver_table.read(), load_time),
                markers,
            )
        if not dim_customer.has(merge_marker):
            update_feed.merge_as_batch(warehouse, updates, merge_marker)
        fact_and_dates_future.result()


def run_incremental_refresh(
    warehouse: Warehouse,
    batch: DataFrame | None,
    updates: DataFrame,
    load_time: datetime,
) -> None:
    """Ingest the batch, if any, and sync all tables with bronze and the customer updates.

    Also processes rows from file and streaming ingestion, and rewrites only the affected dates.
    Unlike a full refresh, this preserves customer history and previously imputed prices. Safe to
    rerun after a failure.
    """
    if batch is not None:
        bronze.ingest_batch(warehouse.table(bronze.TABLE), batch, load_time)
    with _refresh_context(warehouse):
        change = sales.sync_from_bronze(warehouse)
        if not warehouse.table(customers.TABLE).exists():
            _add_missing_customers(warehouse, change, load_time)
        update_feed.replay(warehouse, updates)
        _add_missing_customers(warehouse, change, load_time)


def compact_tables(warehouse: Warehouse, min_new_files: int = 1) -> None:
    """Compact and cluster the fact and silver tables where needed."""
    for table in map(warehouse.table, (facts.TABLE, silver.TABLE)):
        if table.partition_by:
            upkeep.compact_partitions(table, min_new_files)
        else:
            upkeep.compact(table)


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row counts, distinct key counts and sales totals from each of the five stored tables."""

    def summarize_table(
        name: str,
        key: str,
        quantity: Column | None = None,
        revenue: Column | None = None,
    ) -> DataFrame:
        # Count unique keys map-side so only potential duplicates are shuffled.
        unique_rows, duplicate_candidates = split_duplicate_candidates(
            warehouse.table(name).read(), key
        )
        flagged = unique_rows.withColumn("_has_own_key", col(key).isNotNull()).drop(key)
        totals = union_by_name([duplicate_candidates, flagged]).agg(
            count("*").alias("row_count"),
            (count_distinct(key) + count_if("_has_own_key")).alias("key_count"),
            F.sum(lit(quantity).cast("bigint")).alias("total_quantity"),
            F.sum(lit(revenue).cast("double")).alias("total_revenue"),
        )
        return totals.select(lit(name).alias("table_name"), "*")

    summaries = [
        summarize_table(bronze.TABLE, "transaction_id"),
        summarize_table(silver.TABLE, "transaction_id", col("quantity"), sale_value()),
        summarize_table(customers.TABLE, "customer_id"),
        summarize_table(
            facts.TABLE, "sales_date", col("total_quantity"), col("total_revenue")
        ),
        summarize_table(dates.TABLE, "calendar_date"),
    ]
    return reduce(DataFrame.union, summaries)


@contextmanager
def _refresh_context(warehouse: Warehouse) -> Iterator[None]:
    """Repair a catalog left stale by a failed run; on exit, compact tables and drop scratch data."""
    warehouse.publish()
    with scratch_scope(warehouse.spark):
        yield
        compact_tables(warehouse)


def _add_missing_customers(
    warehouse: Warehouse, change: sales.SilverChange, load_time: datetime
) -> None:
    """Ensure every customer in silver has a current version, scanning only new sales if possible."""
    silver_table = warehouse.table(silver.TABLE)
    dim_customer = warehouse.table(customers.TABLE)
    if not dim_customer.exists():
        versions = customers.build_initial_versions(silver_table.read(), load_time)
        customers.store(dim_customer, versions, change.followed)
    if not dim_customer.has(change.followed):
        new_rows = (
            change.added_rows(silver_table)
            if change.is_next_for(dim_customer)
            else None
        )
        sales_df = silver_table.read() if new_rows is None else new_rows
        inferred = customers.infer_missing_versions(
            sales_df, dim_customer.read(), load_time, backdate=False
        )
        dim_customer.append(inferred, marks=change.followed)
