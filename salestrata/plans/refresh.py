"""Plans that run the nightly pipeline end to end."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salestrata.layers import bronze, nightly
from salestrata.operators.joins import union_by_name
from salestrata.plans import common
from salestrata.quality.profiles import profile_catalog_tables
from salestrata.sources.inputs import read_input
from salestrata.sources.scratch import scratch_path
from salestrata.sources.tables import Warehouse, WriteEvent


class _PlannedStop(Exception):
    """Simulated failure that aborts a refresh attempt to test recovery."""


def bronze_to_gold_run(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Ingest the delivery, rebuild silver and the star schema, compact, and return table totals."""
    warehouse = _create_trial_warehouse(spark, data_dir)
    _run_refresh_attempt(warehouse, data_dir, load_time)
    return nightly.compute_table_totals(warehouse)


def bronze_to_gold_incremental(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Apply the delivery and customer updates to an existing warehouse and return table totals."""
    warehouse = common.build_sales_tables(_create_trial_warehouse(spark, data_dir))
    common.write_customer_dimension(warehouse, data_dir)
    delivery = common.read_pending_delivery(spark, data_dir)
    updates = common.read_customer_updates(spark, data_dir)
    nightly.run_incremental_refresh(warehouse, delivery, updates, load_time)
    return nightly.compute_table_totals(warehouse)


def bronze_to_gold_restart(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Test recovery by failing the nightly job twice and completing it on the third attempt.

    The first failure is injected just after the delivery is committed to bronze. The second is
    injected during the customer merge, after its files are written but before they are committed.
    """
    warehouse = _create_trial_warehouse(spark, data_dir)
    for should_fail in (_after_landing, _during_customer_merge):
        try:
            _run_refresh_attempt(
                _with_injected_failure(warehouse, should_fail), data_dir, load_time
            )
        except _PlannedStop:
            continue
        raise RuntimeError(f"the drill never reached its stop {should_fail.__name__}")
    _run_refresh_attempt(warehouse, data_dir, load_time)
    return nightly.compute_table_totals(warehouse)


def dropped_files_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    files_load_time: datetime = datetime(2024, 7, 16),
) -> DataFrame:
    """Run a full refresh, then load the incoming files incrementally and return table totals."""
    warehouse = _create_trial_warehouse(spark, data_dir)
    _run_refresh_attempt(warehouse, data_dir, common.LOAD_TIME)
    bronze.ingest_files(
        warehouse, read_input(spark, data_dir, "dropped_files"), files_load_time
    )
    updates = common.read_customer_updates(spark, data_dir)
    nightly.run_incremental_refresh(warehouse, None, updates, files_load_time)
    return nightly.compute_table_totals(warehouse)


def warehouse_catalog_publish(
    spark: SparkSession, data_dir: str, *, database: str = common.TRIAL_DATABASE
) -> DataFrame:
    """Run two full refreshes and profile the catalog tables from a new session after each.

    The first run is dated one day before the delivery and has no new transactions or updates.
    """
    warehouse = common.create_warehouse_with_bronze(spark, data_dir, database)
    delivery = common.read_pending_delivery(spark, data_dir)
    updates = common.read_customer_updates(spark, data_dir)
    previous_day = common.LOAD_TIME - timedelta(days=1)
    runs = [
        (delivery.limit(0), updates.limit(0), previous_day),
        (delivery, updates, common.LOAD_TIME),
    ]
    profiles = []
    for run_no, inputs in enumerate(runs, start=1):
        nightly.run_full_refresh(warehouse, *inputs)
        reader_session = spark.newSession()
        path = scratch_path(spark, "profile")
        reader_session.catalog.setCurrentDatabase(database)
        profile_catalog_tables(reader_session, nightly.TABLES).write.parquet(path)
        profiles.append(
            spark.read.parquet(path).select(lit(run_no).alias("run_no"), "*")
        )
    return union_by_name(profiles)


def _create_trial_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return common.create_warehouse_with_bronze(spark, data_dir, common.TRIAL_DATABASE)


def _run_refresh_attempt(
    warehouse: Warehouse, data_dir: str, load_time: datetime
) -> None:
    spark = warehouse.spark
    delivery = common.read_pending_delivery(spark, data_dir)
    updates = common.read_customer_updates(spark, data_dir)
    nightly.run_full_refresh(warehouse, delivery, updates, load_time)


def _after_landing(event: WriteEvent) -> bool:
    return event.table == bronze.TABLE and event.published


def _during_customer_merge(event: WriteEvent) -> bool:
    return nightly.CUSTOMER_MERGE_STEP in event.marks and not event.published


def _with_injected_failure(
    warehouse: Warehouse, should_fail: Callable[[WriteEvent], bool]
) -> Warehouse:
    def inject_failure(event: WriteEvent) -> None:
        if should_fail(event):
            raise _PlannedStop

    return replace(warehouse, on_write=inject_failure)
