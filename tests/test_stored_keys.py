"""Test that new keys are detected without shuffling the stored keys."""

import re
from pathlib import Path

from salestrata.operators.stored_keys import find_existing_keys, filter_new_rows
from tests.support import assert_same_rows, physical_plan


def keys(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "string(id) AS key", "id % 2 = 0 AS is_even"
    )


def test_only_incoming_keys_are_shuffled(spark, warehouse, as_if_large):
    table = warehouse.table("seen").replace(keys(spark, 0, 100))
    plan = physical_plan(find_existing_keys(table, keys(spark, 90, 110).select("key")))
    assert "Bucketed: true" in plan and ") Sort" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert re.search(r"Exchange \(\d+\)\n.*Project \(\d+\)\n.*Range", plan)


def test_filter_new_rows_reflects_appends_and_dropped_partitions(
    spark, warehouse, any_size
):
    table = warehouse.table("seen")
    incoming_df = keys(spark, 0, 30)
    assert_same_rows(filter_new_rows(table, incoming_df, "key"), incoming_df)
    table.append(keys(spark, 0, 10), partition_by="is_even")
    assert_same_rows(filter_new_rows(table, incoming_df, "key"), keys(spark, 10, 30))
    index_files = set(Path(table.location).glob("index/**/*.parquet"))

    table.append(keys(spark, 10, 20)).rewrite(keys(spark, 0, 1), partitions=[True])
    expected_df = incoming_df.filter("int(key) >= 20 OR is_even AND key != '0'")
    assert_same_rows(filter_new_rows(table, incoming_df, "key"), expected_df)
    assert index_files <= set(Path(table.location).glob("index/**/*.parquet"))
