"""Test the nightly jobs, their recovery from a crash at each write, and the CLI."""

from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from salestrata import cli
from salestrata.layers import bronze, customers, facts, nightly, silver, update_feed
from salestrata.layers.nightly import TABLES
from salestrata.plans import common, refresh
from salestrata.schemas import DELIVERY_SCHEMA, DROPPED_FILES_SCHEMA
from salestrata.sources.inputs import input_path
from tests.awkward_tables import write_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_statement,
    assert_same_rows,
    file_states,
    with_crash_on_write,
)
from tests.test_transactions import FIRST, make_sale

HEADER = ",".join(DELIVERY_SCHEMA)
# The file contents, including the truncated line, are synthetic test data.
CSV_LINE_TEMPLATE = "file 1,801,1,2024/08/01,{},2.0,Ohio"
DROPPED = [
    (
        "a.csv",
        "\n".join(
            [HEADER, CSV_LINE_TEMPLATE.format(9), CSV_LINE_TEMPLATE.format(3), "x,1"]
        ),
    ),
    ("b.jsonl", '{"transaction_id": "file 2", "product_id": 1, "quantity": 2}'),
]


@pytest.fixture
def landed(spark, warehouse, awkward_dir):
    """Return a warehouse containing only the bronze table of previous loads."""
    warehouse.table(bronze.TABLE).replace(
        common.read_landed_transactions(spark, awkward_dir)
    )
    return warehouse


@pytest.fixture
def standing(landed, awkward_dir):
    """Return a warehouse with all five tables in their pre-delivery state."""
    common.build_sales_tables(landed)
    common.write_customer_dimension(landed, awkward_dir)
    return landed


@pytest.fixture
def inputs(spark, awkward_dir) -> tuple:
    return (
        common.read_pending_delivery(spark, awkward_dir),
        common.read_customer_updates(spark, awkward_dir),
        common.LOAD_TIME,
    )


def get_table_versions(warehouse) -> list[int]:
    return [warehouse.table(name).version for name in TABLES]


def test_full_refresh_recovers_from_crash_during_each_write(
    landed, inputs, awkward_dir
):
    seen_writes = []

    def is_first_attempt(event) -> bool:
        """Trigger one crash per write, after its files are staged but before they are published."""
        write_key = (event.table, *event.marks)
        is_first = write_key not in seen_writes
        seen_writes.append(write_key)
        return is_first

    for attempt in count():
        assert attempt <= 8, "the job makes no progress"
        with suppress(SimulatedCrash):
            nightly.run_full_refresh(
                with_crash_on_write(landed, is_first_attempt), *inputs
            )
            break

    # Each of the eight writes emits three events: the failed attempt, the retry and the publish.
    assert list(Counter(seen_writes).values()) == [3] * 8
    assert_matches_statement(
        nightly.compute_table_totals(landed), "bronze_to_gold_run", awkward_dir
    )
    assert_matches_statement(
        landed.table(facts.TABLE).read(), "fact_with_delivery", awkward_dir
    )
    for name in (silver.TABLE, facts.TABLE):
        assert all(write.clustered for write in landed.table(name).writes)
        assert landed.table(name).version == 1

    versions_before_rerun = get_table_versions(landed)
    nightly.run_full_refresh(landed, *inputs)
    assert get_table_versions(landed) == versions_before_rerun


def test_incremental_refresh_resumes_and_skips_unaffected_partitions(
    standing, inputs, awkward_dir
):
    cli.compact(standing, min_new_files=1)
    files_before = file_states(standing.table(facts.TABLE))
    for name in (silver.TABLE, facts.TABLE, customers.TABLE):
        with pytest.raises(SimulatedCrash):
            crashing_warehouse = with_crash_on_write(
                standing, lambda event, name=name: event.table == name
            )
            nightly.run_incremental_refresh(crashing_warehouse, *inputs)
    nightly.run_incremental_refresh(standing, *inputs)

    totals_df = nightly.compute_table_totals(standing)
    assert_matches_statement(totals_df, "bronze_to_gold_incremental", awkward_dir)
    assert (
        0
        < len(files_before & file_states(standing.table(facts.TABLE)))
        < len(files_before)
    )


def test_nightly_jobs_can_be_chained(spark, landed, inputs, frame, any_size):
    warehouse, (delivery_df, updates_df, _) = (
        replace(landed, database="chained"),
        inputs,
    )
    nightly.run_full_refresh(warehouse, *inputs)
    snapshots = {name: warehouse.table(name) for name in TABLES}

    for day, batch_df in [
        (16, None),
        (17, delivery_df.union(frame([make_sale("last")], DELIVERY_SCHEMA))),
    ]:
        bronze.ingest_files(
            warehouse, frame(DROPPED, DROPPED_FILES_SCHEMA), datetime(2024, 7, day)
        )
        nightly.run_incremental_refresh(
            warehouse, batch_df, updates_df, datetime(2024, 7, day)
        )

    def get_added_rows(name: str):
        return spark.table(f"chained.{name}").exceptAll(snapshots[name].read())

    assert get_added_rows(bronze.TABLE).count() == 3 + delivery_df.count() + 1
    new_sales_df = get_added_rows(silver.TABLE).select("transaction_id", "quantity")
    assert_same_rows(new_sales_df, [("file 1", 3), ("file 2", 2), ("last", 1)])
    new_versions = [(801, "Ohio", datetime(2024, 7, 16), customers.OPEN_VALID_TO, True)]
    assert_same_rows(get_added_rows(customers.TABLE), new_versions)
    assert not warehouse.table(update_feed.LATE_UPDATES_TABLE).exists()

    silver_table = warehouse.table(silver.TABLE)
    assert_same_rows(
        spark.table(f"chained.{facts.TABLE}"),
        facts.build_daily_sales(silver_table.read()),
    )
    assert file_states(snapshots[silver.TABLE]) < file_states(silver_table)
    assert all(
        write.clustered
        for write in silver_table.writes + warehouse.table(facts.TABLE).writes
    )


def test_incremental_refresh_leaves_no_orphaned_facts(standing, inputs):
    nightly.run_incremental_refresh(standing, *inputs)
    current_customers_df = (
        standing.table(customers.TABLE)
        .read()
        .filter("is_current")
        .select("customer_id")
    )
    assert (
        standing.table(facts.TABLE)
        .read()
        .select("customer_id")
        .subtract(current_customers_df)
        .isEmpty()
    )


def test_ingested_files_propagate_to_all_tables(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        landed_transactions=[(*make_sale("a", price=5.0), FIRST)],
        dropped_files=DROPPED,
    )
    # The missing price is imputed as 2.0, the median of 2.0, 2.0 and 5.0.
    expected = [
        ("bronze_transactions", 4, 3, None, None),
        ("silver_transactions", 3, 3, 6, 15.0),
        ("dim_customer", 3, 2, None, None),
        ("fact_sales", 3, 2, 6, 15.0),
        ("dim_date", 154, 154, None, None),
    ]
    assert_same_rows(refresh.dropped_files_to_gold(spark, input_dir), expected)


def test_cli_builds_warehouse_from_scratch(
    warehouse, awkward, awkward_dir, tmp_path, capsys
):
    landing_dir = tmp_path / "dropped"
    landing_dir.mkdir()
    for name, text in awkward["dropped_files"]:
        (landing_dir / name).write_bytes(text.encode())
    cli.main(
        ["land-files", warehouse.location, str(landing_dir), "--load-time=2024-07-14"]
    )
    cli.main(
        [
            "refresh",
            warehouse.location,
            f"--delivery={input_path(awkward_dir, 'incoming_transactions')}",
            f"--updates={input_path(awkward_dir, 'customer_updates')}",
            "--load-time=2024-07-15",
        ]
    )
    cli.main(["totals", warehouse.location])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in TABLES)
    assert (
        warehouse.table(bronze.TABLE).read().count()
        == len(awkward["incoming_transactions"]) + 2
    )
    assert warehouse.table(bronze.REJECTED_LINES_TABLE).read().count() == 2


def test_cli_lists_and_runs_plans(spark, awkward_dir, tmp_path: Path, capsys):
    cli.main(["plans"])
    assert "location_moves: Where customers move" in capsys.readouterr().out
    output_path = str(tmp_path / "moves")
    cli.main(["run", "location_moves", awkward_dir, "--output", output_path])
    assert_matches_statement(
        spark.read.parquet(output_path), "location_moves", awkward_dir
    )
