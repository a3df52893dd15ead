"""Test the SCD Type 2 merge against worked examples and a pure-Python reference implementation."""

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from salestrata import Warehouse
from salestrata.layers import customer_updates, customers, update_feed
from salestrata.layers.customers import OPEN_VALID_TO
from salestrata.plans import common, history
from salestrata.quality.dimension import find_scd2_violations, find_orphaned_customers
from salestrata.schemas import CUSTOMER_UPDATES_SCHEMA, CUSTOMER_VERSIONS_SCHEMA
from tests.support import (
    SimulatedCrash,
    assert_matches_statement,
    assert_same_rows,
    file_states,
    with_crash_on_write,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))

VERSIONS = [
    (1, "Ohio", JANUARY, OPEN_VALID_TO, True),
    (2, "Iowa", JANUARY, OPEN_VALID_TO, True),
    (3, "Ohio", JANUARY, FEBRUARY, False),
    (4, None, JANUARY, OPEN_VALID_TO, True),
    (5, "Ohio", MARCH, OPEN_VALID_TO, True),
]
UPDATES = [(customer_id, "Iowa", MARCH, MARCH) for customer_id in range(1, 7)]


def reference_scd2_merge(versions: list[tuple], batch: list[tuple]) -> list[tuple]:
    for customer_id in {update[0] for update in batch}:
        latest_ts = max(update[2] for update in batch if update[0] == customer_id)
        tied_locations = [
            update[1]
            for update in batch
            if update[0] == customer_id and update[2] == latest_ts
        ]
        location = min(tied_locations, key=lambda loc: (loc is None, loc or ""))
        customer_versions = sorted(
            (row for row in versions if row[0] == customer_id), key=lambda row: row[2]
        )
        current = [row for row in customer_versions if row[4]]
        if customer_versions and customer_versions[-1][2] >= latest_ts:
            continue
        if current and (
            None in (location, current[-1][1]) or location == current[-1][1]
        ):
            continue
        versions = [
            (*row[:3], latest_ts, False) if row in current else row for row in versions
        ]
        versions.append((customer_id, location, latest_ts, OPEN_VALID_TO, True))
    return versions


@pytest.mark.parametrize(
    "null_safe, from_null", [(False, "null_location"), (True, "changed")]
)
def test_classify_updates_labels_every_outcome(frame, null_safe, from_null):
    classified_df = customer_updates.classify_updates(
        frame(VERSIONS, CUSTOMER_VERSIONS_SCHEMA),
        frame(UPDATES, CUSTOMER_UPDATES_SCHEMA),
        null_safe,
    )
    outcomes = [row.outcome for row in sorted(classified_df.collect())]
    assert outcomes == ["changed", "same", "new", from_null, "stale", "new"]


def test_merge_closes_and_inserts_versions_idempotently(warehouse, frame):
    table = warehouse.table(customers.TABLE).replace(
        frame(VERSIONS, CUSTOMER_VERSIONS_SCHEMA)
    )
    inserted = [
        (customer_id, "Iowa", MARCH, OPEN_VALID_TO, True) for customer_id in (1, 3, 6)
    ]
    expected = [(1, "Ohio", JANUARY, MARCH, False), *VERSIONS[1:], *inserted]
    for _ in range(2):
        customer_updates.merge_batch(table, frame(UPDATES, CUSTOMER_UPDATES_SCHEMA))
        assert_same_rows(table.read(), expected)


IDS = st.integers(1, 6)
LOCATIONS = st.sampled_from([None, "", "Iowa", "Ohio"])
DAYS = st.builds(datetime, st.just(2024), st.just(1), st.integers(1, 12))
LOAD_TIMESTAMPS = st.sampled_from([JANUARY, FEBRUARY, MARCH])


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    versions=st.lists(
        st.tuples(IDS, LOCATIONS, DAYS, DAYS | st.just(OPEN_VALID_TO), st.booleans()),
        unique_by=lambda version: (version[0], version[2]),
    ),
    updates=st.lists(st.tuples(IDS, LOCATIONS, DAYS, LOAD_TIMESTAMPS), min_size=15),
)
def test_replay_matches_sequential_merges(
    spark, frame, tmp_path_factory, versions, updates
):
    table = Warehouse(spark, str(tmp_path_factory.mktemp("replay"))).table(
        customers.TABLE
    )
    table.replace(frame(versions, CUSTOMER_VERSIONS_SCHEMA))
    customer_updates.replay_loads(table, frame(updates, CUSTOMER_UPDATES_SCHEMA))
    for load_ts in (JANUARY, FEBRUARY, MARCH):
        versions = reference_scd2_merge(
            versions, [update for update in updates if update[3] == load_ts]
        )
    assert_same_rows(table.read(), versions)


def test_interrupted_replay_resumes_from_next_load(spark, warehouse, awkward_dir):
    common.write_customer_dimension(warehouse, awkward_dir)
    updates_df = common.read_customer_updates(spark, awkward_dir)
    for should_crash in (
        lambda event: event.published,
        lambda event: not event.published,
    ):
        with pytest.raises(SimulatedCrash):
            table = with_crash_on_write(warehouse, should_crash).table(customers.TABLE)
            customer_updates.replay_loads(table, updates_df, loads_per_pass=2)

    table = warehouse.table(customers.TABLE)
    customer_updates.replay_loads(table, updates_df, loads_per_pass=2)
    actual_df = customers.with_valid_to_as_string(table.read())
    assert_matches_statement(actual_df, "scd2_replay_loads", awkward_dir)
    assert table.version == 4


def test_repaired_versions_have_no_scd2_violations(spark, awkward_dir):
    versions_df = common.read_customer_versions(spark, awkward_dir)
    assert find_scd2_violations(versions_df).select("problem").distinct().count() == 7
    assert find_scd2_violations(customers.repair_versions(versions_df)).isEmpty()


def test_inferred_versions_leave_no_orphaned_sales(spark, awkward_dir):
    fact_df = common.fact(spark, awkward_dir)
    dim_df = common.read_customer_versions(spark, awkward_dir)

    def count_orphaned_rows(versions_df) -> int:
        current_df = versions_df.filter("is_current").select(
            col("customer_id").alias("current_id")
        )
        return fact_df.join(
            current_df, expr("customer_id <=> current_id"), "left_anti"
        ).count()

    problems = {
        row.problem for row in find_orphaned_customers(fact_df, dim_df).collect()
    }
    assert count_orphaned_rows(dim_df) > 0 and len(problems) > 1
    assert (
        count_orphaned_rows(history.dim_customer_inferred_members(spark, awkward_dir))
        == 0
    )


def test_inferred_version_starts_at_first_sale_without_overlapping_history(frame):
    schema = {
        "transaction_id": "string",
        "customer_id": "bigint",
        "customer_location": "string",
    }
    sales = [("a", customer_id, "Utah", JANUARY) for customer_id in (1, 3, 9, None)]
    inferred_df = customers.infer_missing_versions(
        frame(sales, {**schema, "txn_timestamp": "timestamp_ntz"}),
        frame(VERSIONS, CUSTOMER_VERSIONS_SCHEMA),
        MARCH,
    )
    start_times = {3: FEBRUARY, 9: JANUARY, None: JANUARY}
    assert_same_rows(
        inferred_df,
        [(key, "Utah", ts, OPEN_VALID_TO, True) for key, ts in start_times.items()],
    )


def test_merge_does_not_rewrite_closed_version_files(warehouse, frame, any_size):
    table = customers.store(
        warehouse.table(customers.TABLE), frame(VERSIONS, CUSTOMER_VERSIONS_SCHEMA)
    )
    closed_files = {
        state for state in file_states(table) if "is_current=false" in state[0]
    }
    customer_updates.merge_batch(table, frame(UPDATES, CUSTOMER_UPDATES_SCHEMA))
    assert closed_files and closed_files < file_states(table)
    newly_closed = (1, "Ohio", JANUARY, MARCH, False)
    assert_same_rows(table.read_partitions([False]), [VERSIONS[2], newly_closed])


def test_late_or_split_loads_are_quarantined_once(warehouse, frame, caplog):
    customers.store(
        warehouse.table(customers.TABLE), frame(VERSIONS, CUSTOMER_VERSIONS_SCHEMA)
    )
    merged_df = update_feed.replay(
        warehouse, frame(UPDATES, CUSTOMER_UPDATES_SCHEMA)
    ).read()
    update_feed.replay(warehouse, frame(UPDATES[::-1], CUSTOMER_UPDATES_SCHEMA))
    assert not warehouse.table(update_feed.LATE_UPDATES_TABLE).exists()

    late_updates = [(7, "Utah", FEBRUARY, FEBRUARY), (8, "Utah", MARCH, MARCH)]
    for _ in range(2):
        dimension = update_feed.replay(
            warehouse, frame(late_updates, CUSTOMER_UPDATES_SCHEMA)
        )
        assert_same_rows(dimension.read(), merged_df)
    assert_same_rows(
        warehouse.table(update_feed.LATE_UPDATES_TABLE).read(), late_updates
    )
    assert caplog.text.count("2 customer updates came after later loads") == 1
