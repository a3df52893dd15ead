"""Tables are registered in the Spark catalog and resolve to their latest committed version."""

import re
from dataclasses import replace

import pytest

from salestrata import Warehouse
from salestrata.plans import refresh
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    with_task_failure,
    physical_plan,
    run_statement,
    with_crash_on_write,
)
from tests.test_tables import MONDAY, ROWS, SALES_SCHEMA, TUESDAY


@pytest.fixture
def published(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the shop's warehouse"))


def test_catalog_table_reflects_every_write(spark, published, frame):
    table = published.table("sales")
    reader_session = spark.newSession()
    writes = [
        lambda: table.replace(frame(ROWS, SALES_SCHEMA), partition_by="day"),
        lambda: table.append(frame(ROWS, SALES_SCHEMA)),
        lambda: table.rewrite(
            frame([(None, 9)], SALES_SCHEMA), partitions=[None, TUESDAY]
        ),
        lambda: table.replace(table.read().selectExpr("string(units) AS label")),
        lambda: table.replace(
            table.read().selectExpr("*", "true AS _part"), partition_by="_part"
        ),
        lambda: table.replace(frame([], SALES_SCHEMA), partition_by="day"),
    ]
    for write, expected_count in zip(writes, [3, 6, 3, 3, 3, 0]):
        stored_df = write().read()
        catalog_df = reader_session.sql("SELECT * FROM sales")
        assert (
            catalog_df.dtypes == stored_df.dtypes and "_part" not in catalog_df.columns
        )
        assert_same_rows(catalog_df, stored_df)
        assert catalog_df.count() == expected_count
    assert not reader_session.catalog.getTable("sales").isTemporary


def test_failed_or_interrupted_write_is_not_visible(spark, published, frame):
    table = published.table("sales").replace(
        frame(ROWS, SALES_SCHEMA), partition_by="day"
    )
    with pytest.raises(Exception, match="lost disk"):
        table.append(with_task_failure(table.read()))
    with pytest.raises(SimulatedCrash):
        with_crash_on_write(published, lambda event: True).table("sales").append(
            table.read()
        )
    assert_same_rows(spark.table("sales"), ROWS)


def test_publish_registers_tables_and_skips_helper_tables(spark, warehouse, frame):
    warehouse.table("sales").replace(frame(ROWS, SALES_SCHEMA), partition_by="day")
    warehouse.helper_table("notes").replace(frame(ROWS, SALES_SCHEMA))
    assert replace(warehouse, database="shop").publish() == ["sales"]
    monday_df = spark.sql(f"SELECT * FROM shop.sales WHERE day = '{MONDAY}'")
    assert_same_rows(monday_df, ROWS[:1])
    assert re.search(
        rf"PartitionFilters: .*day#\d+ = {MONDAY}", physical_plan(monday_df)
    )


def test_each_refresh_is_visible_to_a_new_session(spark, awkward, awkward_dir):
    rows = refresh.warehouse_catalog_publish(spark, awkward_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 72
    first_counts, second_counts = (
        {r.table_name: r.row_count for r in rows if r.run_no == n} for n in (1, 2)
    )
    totals = run_statement("bronze_to_gold_run", awkward_dir).to_pylist()
    assert second_counts == {row["table_name"]: row["row_count"] for row in totals}
    assert first_counts["bronze_transactions"] == len(awkward["landed_transactions"])

    fact = run_statement("fact_sales_build", awkward_dir)
    actual = [row[2:] for row in rows if row[:2] == (1, "fact_sales")]
    dtypes = zip(fact.column_names, ["date", "bigint", "bigint", "bigint", "double"])
    assert_same_rows(
        actual,
        [(name, dtype, len(fact), fact[name].null_count) for name, dtype in dtypes],
    )
