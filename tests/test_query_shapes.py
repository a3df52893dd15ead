"""Test the physical plans of the most expensive steps."""

import re

import pytest

from salestrata.layers import customers, facts, silver
from salestrata.operators.joins import lookup
from salestrata.plans import common
from tests.support import physical_plan


def get_physical_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_price_counts_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = physical_plan(
        silver.count_prices(common.read_landed_transactions(spark, awkward_dir))
    )
    assert "ReadSchema: struct<product_id:bigint,quantity:int,price:double>" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", plan)


def test_cleaning_shuffles_priced_rows_once(spark, awkward_dir, any_size):
    plan = physical_plan(common.clean(spark, awkward_dir))
    assert plan.count("hashpartitioning(transaction_id") == 1
    assert (
        get_physical_operators(common.build_unimputed_silver(spark, awkward_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_salted_lookup_does_not_recompute_derived_input(
    spark, awkward_dir, as_if_large
):
    locations_df = customers.get_current_locations(
        common.read_customer_versions(spark, awkward_dir)
    )

    def scans_source_files(df) -> bool:
        joined_df = lookup(df.select("customer_id"), locations_df, ["customer_id"])
        return any("landed_transactions" in path for path in joined_df.inputFiles())

    assert scans_source_files(common.read_landed_transactions(spark, awkward_dir))
    assert not scans_source_files(common.build_unimputed_silver(spark, awkward_dir))


def test_date_filter_prunes_fact_table_partitions(spark, warehouse, awkward_dir):
    table = facts.rebuild(
        warehouse.table(facts.TABLE), common.clean(spark, awkward_dir)
    )
    plan = physical_plan(table.read().filter("sales_date = '2024-01-01'"))
    assert re.search(r"PartitionFilters: .*sales_date#\d+ = 2024-01-01", plan)


@pytest.mark.parametrize("step", [common.clean, common.fact])
def test_only_hot_keys_are_broadcast_above_threshold(
    spark, awkward_dir, as_if_large, step
):
    plan = physical_plan(step(spark, awkward_dir))
    broadcast_columns = re.findall(r"BroadcastExchange\nInput \[\d+]: \[(\w+)#", plan)
    assert set(broadcast_columns) == {"_key"}
