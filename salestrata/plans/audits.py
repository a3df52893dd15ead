"""Data quality plans for the inputs and warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from salestrata.layers import facts
from salestrata.plans import common
from salestrata.quality import cleaning, dimension, loads, locations, profiles
from salestrata.sources.inputs import read_input


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects by type in each bronze load to track source data quality over time."""
    return loads.count_defects_per_load(
        common.read_landed_transactions(spark, data_dir)
    )


def delivery_quality_gate(
    spark: SparkSession, data_dir: str, *, factor: float = 2
) -> DataFrame:
    """Compare the pending delivery's defect rates with those of earlier loads."""
    delivery = common.read_pending_delivery(spark, data_dir)
    landed = common.read_landed_transactions(spark, data_dir)
    return loads.check_delivery_quality(delivery, landed, factor)


def duplicate_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, distinguishing identical records from conflicting ones."""
    return loads.find_duplicate_transactions(
        common.read_landed_transactions(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between sale and ingestion to help size the refresh lookback window."""
    return loads.arrival_lag_distribution(common.clean(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column's nulls, maximum length and approximate distinct count."""
    return profiles.profile_columns(common.read_landed_transactions(spark, data_dir))


def hot_keys_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find hot customer and product keys in bronze that skew joins and aggregations."""
    columns = ["customer_id", "product_id"]
    return profiles.find_frequent_values(
        common.read_landed_transactions(spark, data_dir), columns, share
    )


def location_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw location spelling to its canonical location."""
    known_locations = read_input(spark, data_dir, "known_locations")
    return locations.match_known_locations(
        common.read_landed_transactions(spark, data_dir), known_locations
    )


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows rejected by cleaning, with the reason, so they can be resubmitted."""
    table = common.create_warehouse(spark).table(cleaning.QUARANTINE_TABLE)
    return table.replace(
        cleaning.find_rejected_rows(common.read_landed_transactions(spark, data_dir))
    ).read()


def imputed_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's revenue from imputed prices and the prices that could not be imputed."""
    return cleaning.audit_imputed_prices(
        common.read_landed_transactions(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and fact tables, then reconcile row counts and totals across the layers."""
    warehouse = common.create_warehouse(spark)
    silver_df = common.write_silver_table(warehouse, data_dir).read()
    fact_df = facts.rebuild(warehouse.table(facts.TABLE), silver_df).read()
    return cleaning.reconcile_layers(
        common.read_landed_transactions(spark, data_dir), silver_df, fact_df
    )


def star_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose sales would be dropped or duplicated by joining to current versions."""
    fact_df = common.fact(spark, data_dir)
    versions = common.read_customer_versions(spark, data_dir)
    return dimension.find_orphaned_customers(fact_df, versions)


def customer_update_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple updates in one load, which a simple keyed merge cannot apply."""
    return dimension.find_update_conflicts(
        common.read_customer_updates(spark, data_dir)
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SCD2 gaps, overlaps, empty intervals, incorrect flags and redundant versions."""
    return dimension.find_scd2_violations(
        common.read_customer_versions(spark, data_dir)
    )
