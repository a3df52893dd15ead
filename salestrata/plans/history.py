"""Plans for the SCD2 customer dimension. Returned versions have `valid_to` as a string."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salestrata.layers import customer_updates, customers
from salestrata.operators.picking import deterministic_sample
from salestrata.plans import common
from salestrata.sources.tables import Table


def dim_customer_initial_load(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Initialize the dimension with each customer's latest location as the current version."""
    versions = customers.build_initial_versions(
        common.build_unimputed_silver(spark, data_dir), load_time
    )
    return _read_for_display(
        customers.store(common.create_warehouse(spark).table(customers.TABLE), versions)
    )


def scd2_backfill_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the dimension with full SCD2 history derived from past sales."""
    versions = customers.build_history_from_sales(
        common.build_unimputed_silver(spark, data_dir)
    )
    return _read_for_display(
        customers.store(common.create_warehouse(spark).table(customers.TABLE), versions)
    )


def dim_customer_scd2_merge(
    spark: SparkSession, data_dir: str, *, null_safe: bool = False
) -> DataFrame:
    """Merge all pending updates into the dimension as one batch, preserving history."""
    table = common.write_customer_dimension(common.create_warehouse(spark), data_dir)
    return _read_for_display(
        customer_updates.merge_batch(
            table, common.read_customer_updates(spark, data_dir), null_safe
        )
    )


def scd2_replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pending update loads in order and return the dimension."""
    table = common.write_customer_dimension(common.create_warehouse(spark), data_dir)
    return _read_for_display(
        customer_updates.replay_loads(
            table, common.read_customer_updates(spark, data_dir)
        )
    )


def scd2_late_update_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert late-arriving and backdated updates into the dimension at their effective times."""
    table = common.write_customer_dimension(common.create_warehouse(spark), data_dir)
    return _read_for_display(
        customer_updates.repair_history(
            table, common.read_customer_updates(spark, data_dir)
        )
    )


def scd2_history_mend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gaps, overlaps, incorrect flags and redundant versions in the dimension."""
    table = common.write_customer_dimension(common.create_warehouse(spark), data_dir)
    return _read_for_display(table.rewrite(customers.repair_versions(table.read())))


def dim_customer_inferred_members(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Add inferred members for customers with no current version, so that no sale is orphaned."""
    table = common.write_customer_dimension(common.create_warehouse(spark), data_dir)
    sales = common.build_unimputed_silver(spark, data_dir)
    return _read_for_display(
        table.append(customers.infer_missing_versions(sales, table.read(), load_time))
    )


def scd2_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report whether each customer's update would apply and, if not, why."""
    versions = common.read_customer_versions(spark, data_dir)
    updates = common.read_customer_updates(spark, data_dir)
    return customer_updates.classify_updates(versions, updates)


def scd2_staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the changes so that one keyed merge can expire old versions and insert new ones."""
    return customers.with_valid_to_as_string(
        customer_updates.stage_changes(scd2_change_preview(spark, data_dir))
    )


def customer_feed_union(
    spark: SparkSession, data_dir: str, *, load_time: datetime = common.LOAD_TIME
) -> DataFrame:
    """Combine upstream changes and the pending delivery's new customers into one update feed."""
    return customer_updates.with_new_customers(
        common.read_customer_updates(spark, data_dir),
        common.read_pending_delivery(spark, data_dir),
        common.read_customer_versions(spark, data_dir),
        load_time,
    )


def customer_surrogate_keys(
    spark: SparkSession, data_dir: str, *, first_key: int = 1
) -> DataFrame:
    """Assign each version a sequential surrogate key and a per-customer version number."""
    numbered_versions = customers.with_version_numbers(
        common.read_customer_versions(spark, data_dir)
    )
    return customers.with_surrogate_keys(numbered_versions, first_key).select(
        "customer_key", "customer_id", "valid_from", "version_no", "customer_location"
    )


def customer_snapshot_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the dimension alongside current locations."""
    return customers.snapshot_as_of(
        common.read_customer_versions(spark, data_dir), moment
    )


def customer_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.10, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of the current customer versions."""
    keys = ["customer_id", "valid_from"]
    current_versions = common.read_customer_versions(spark, data_dir).filter(
        "is_current"
    )
    return deterministic_sample(current_versions, keys, fraction, seed).select(
        *keys, "customer_location"
    )


def _read_for_display(table: Table) -> DataFrame:
    return customers.with_valid_to_as_string(table.read())
