"""Apply corrections and load rollbacks to silver and the fact table without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, zeroifnull

from salestrata.functions.times import parse_time
from salestrata.layers import bronze, facts, sales, silver, upkeep
from salestrata.operators.joins import union_by_name
from salestrata.operators.merge import RowChanges, plan_merge
from salestrata.schemas import DELIVERY_SCHEMA, enforce_schema
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import Warehouse

_KEY = "transaction_id"


def apply_corrections(warehouse: Warehouse, corrections_df: DataFrame) -> RowChanges:
    """Merge corrections into silver, restate the fact table, and return the old and new rows.

    A correction applies if its quantity is positive and its ID exists in silver. Only non-null
    values overwrite stored ones. Conflicting corrections for the same ID are rejected. A later
    full refresh reverts every transaction to the first version received.
    """
    valid_df = silver.filter_valid_rows(
        enforce_schema(corrections_df, DELIVERY_SCHEMA).distinct()
    )
    source_df = valid_df.withColumn("txn_timestamp", parse_time(col("txn_timestamp")))
    update_exprs = {
        name: coalesce(f"source.{name}", f"target.{name}") for name in DELIVERY_SCHEMA
    }
    changes = plan_merge(
        warehouse.table(silver.TABLE), source_df, _KEY, update=update_exprs
    )
    _apply_changes(warehouse, changes)
    return changes


def withdraw_loads(warehouse: Warehouse, start: datetime, end: datetime) -> RowChanges:
    """Roll back the loads in [`start`, `end`) from silver and the fact table.

    Their rows remain in bronze but are excluded from later refreshes. A transaction that also
    appears in another load is restored from that load. No other row changes, even if its product's
    median price does. Returns the removed and restored rows.
    """
    bronze.record_withdrawal(warehouse, start, end)
    reader = bronze.LoadReader.of(warehouse)
    table = warehouse.table(silver.TABLE)
    removed_df = materialize(
        table.read_stored().filter(bronze.loaded_within(start, end))
    )
    candidates_df = reader.rows().join(removed_df.select(_KEY), _KEY, "left_semi")
    cleaned_df = materialize(silver.clean_without_imputation(candidates_df))
    restored_df = silver.fill_prices_from_counts(
        cleaned_df, sales.refresh_price_counts(warehouse, reader)
    )
    changes = RowChanges(_KEY, removed_df, materialize(restored_df))
    _apply_changes(warehouse, changes)
    return changes


def with_corrected_sales(fact_df: DataFrame, changes: RowChanges) -> DataFrame:
    """Add a `corrected_sales` column counting the corrected transactions in each fact row."""
    join_key = struct(*facts.GRAIN).alias("key")
    counts_df = facts.to_sale_lines(changes.entering).groupBy(join_key).count()
    joined_df = fact_df.select("*", join_key).join(counts_df, "key", "left")
    return joined_df.select(
        *fact_df.columns, zeroifnull("count").alias("corrected_sales")
    )


def build_withdrawal_report(warehouse: Warehouse, changes: RowChanges) -> DataFrame:
    """Report removed and restored row counts and current silver and fact totals by sales date."""
    dfs_by_metric = {
        "removed_rows": changes.leaving,
        "restored_rows": changes.entering,
        "silver_rows": warehouse.table(silver.TABLE).read(),
    }
    metric_dfs = [
        facts.to_sale_lines(df).select("sales_date", lit(1).alias(name))
        for name, df in dfs_by_metric.items()
    ]
    metric_dfs.append(
        warehouse.table(facts.TABLE).read().withColumn("fact_rows", lit(1))
    )
    totals = facts.sum_measures([*dfs_by_metric, "fact_rows", *facts.MEASURES])
    return union_by_name(metric_dfs).groupBy("sales_date").agg(*totals).fillna(0)


def _apply_changes(warehouse: Warehouse, changes: RowChanges) -> None:
    sales.follow_silver(warehouse)
    affected_dates = facts.collect_sales_dates(
        facts.to_sale_lines(union_by_name([changes.leaving, changes.entering]))
    )
    if not affected_dates:
        return
    table = warehouse.table(silver.TABLE)
    partitions, unchanged_df = changes.staying_rows(table)
    merged_df = unchanged_df.unionByName(
        silver.with_period(changes.entering, table.partition_by)
    )
    table.rewrite(
        upkeep.clustered(merged_df, table.partition_by, merged_df),
        partitions=partitions,
        marks=sales.SilverChange.next_of(table, sales.AMENDED, affected_dates).marks,
        clustered=True,
    )
    sales.follow_silver(warehouse)
