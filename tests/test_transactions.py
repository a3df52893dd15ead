"""Tests for transaction ingestion, cleaning and aggregation on small, hand-written datasets."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from salestrata.layers import bronze, dates, facts, sales, sendings, silver
from salestrata.operators.merge import AmbiguousMergeError
from salestrata.plans import landing
from salestrata.quality import cleaning
from salestrata.schemas import BRONZE_SCHEMA, DELIVERY_SCHEMA, SchemaMismatchError
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, file_states

FIRST, SECOND, THIRD = (datetime(2024, 3, day) for day in (2, 3, 4))


def make_sale(
    name, *, customer=1, product=1, time="2024/03/01", quantity=1, price=1.0
) -> tuple:
    return (name, customer, product, time, quantity, price, "Ohio")


def make_landed_sale(name, load_time=FIRST, **overrides) -> tuple:
    return (*make_sale(name, **overrides), load_time)


def test_ingest_preserves_raw_rows_and_is_idempotent_per_load_time(warehouse, frame):
    rows = [make_sale(" A", time="soon", quantity=-1, price=None)] * 2
    table = warehouse.table(bronze.TABLE)
    for load_time in (FIRST, FIRST, SECOND):
        bronze.ingest_batch(table, frame(rows, DELIVERY_SCHEMA), load_time)
    assert_same_rows(
        table.read(), [(*row, time) for row in rows for time in (FIRST, SECOND)]
    )


@pytest.mark.parametrize(
    "other", [[], [make_sale("a", product=None)], [make_sale("a", customer=None)] * 2]
)
def test_ingest_rejects_different_batch_with_existing_load_time(
    warehouse, frame, other
):
    rows = [make_sale("a", customer=None)]
    table = bronze.ingest_batch(
        warehouse.table(bronze.TABLE), frame(rows, DELIVERY_SCHEMA), FIRST
    )
    with pytest.raises(bronze.LoadConflictError):
        bronze.ingest_batch(table, frame(other, DELIVERY_SCHEMA), FIRST)


def test_deduplication_within_a_load_is_order_independent(frame, any_size):
    rows = [
        *[make_landed_sale("quantity", quantity=quantity) for quantity in (9, 1)],
        *[make_landed_sale("null last", customer=customer) for customer in (None, 5)],
        *[
            make_landed_sale("raw text", time=time)
            for time in ("2024/03/01", "03/02/2024 00:00")
        ],
        *[make_landed_sale("raw price", price=price) for price in (None, 7.0)],
    ]
    expected = [
        make_landed_sale("quantity", time=datetime(2024, 3, 1)),
        make_landed_sale("null last", time=datetime(2024, 3, 1), customer=5),
        make_landed_sale("raw text", time=datetime(2024, 3, 2)),
        make_landed_sale("raw price", time=datetime(2024, 3, 1), price=7.0),
    ]
    for ordered_rows in (rows, rows[::-1]):
        assert_same_rows(silver.clean(frame(ordered_rows, BRONZE_SCHEMA)), expected)


def test_incremental_medians_use_stored_counts_without_rereading_old_loads(
    warehouse, frame
):
    bronze_table = warehouse.table(bronze.TABLE).replace(
        frame([make_landed_sale("old", price=3.0)] * 2, BRONZE_SCHEMA)
    )
    sales.rebuild_silver(warehouse)
    # Corrupt the old load's files so that any attempt to reread them fails.
    for path in Path(bronze_table.folders()[0]).glob("*.parquet"):
        path.write_bytes(b"spoilt")
    bronze.ingest_batch(
        bronze_table,
        frame(
            [make_sale("gap", price=None), make_sale("new", price=9.0)], DELIVERY_SCHEMA
        ),
        SECOND,
    )
    actual_df = (
        sales.append_to_silver(warehouse).read().select("transaction_id", "price")
    )
    assert_same_rows(actual_df, [("old", 3.0), ("gap", 3.0), ("new", 9.0)])


def test_upsert_rewrites_only_partitions_with_superseded_rows(
    warehouse, frame, any_size
):
    existing_rows = [
        make_landed_sale("same"),
        make_landed_sale("amended", SECOND),
        make_landed_sale("neighbour", SECOND),
    ]
    table = sendings.rebuild(
        warehouse.table(sendings.TABLE), frame(existing_rows, BRONZE_SCHEMA)
    )
    first_load_files = {
        state for state in file_states(table) if str(FIRST.date()) in state[0]
    }
    sendings.upsert(
        table,
        frame([make_sale("same"), make_sale("amended", quantity=2)], DELIVERY_SCHEMA),
        THIRD,
    )
    assert first_load_files and first_load_files < file_states(table)
    expected = [
        existing_rows[0],
        existing_rows[2],
        make_landed_sale("amended", THIRD, quantity=2),
    ]
    assert_same_rows(table.read().drop("last_change"), expected)


def test_load_time_defaults_to_now(warehouse, frame):
    start_time = bronze.now()
    table = bronze.ingest_batch(
        warehouse.table(bronze.TABLE), frame([make_sale("a")], DELIVERY_SCHEMA)
    )
    assert start_time <= table.read().first().ingestion_timestamp <= bronze.now()


def test_ingest_rejects_mismatched_column_type(warehouse, frame):
    with pytest.raises(SchemaMismatchError):
        bronze.ingest_batch(
            warehouse.table(bronze.TABLE),
            frame([], {**DELIVERY_SCHEMA, "quantity": "double"}),
        )
    assert not warehouse.table(bronze.TABLE).exists()


def test_imputes_prices_with_lower_median_of_valid_rows_including_duplicates(
    frame, any_size
):
    rows = [
        *[
            make_landed_sale(f"even {price}", price=price)
            for price in (4.0, 1.0, 3.0, 2.0)
        ],
        make_landed_sale("invalid", quantity=0, price=99.0),
        *[make_landed_sale("copy", product=2, price=8.0)] * 3,
        *[make_landed_sale(f"cheap {i}", product=2, price=1.0) for i in range(2)],
        make_landed_sale("no product", product=None, price=5.0),
        make_landed_sale("gap null", price=None),
        make_landed_sale("gap nan", price=math.nan),
        make_landed_sale("gap outvoted", product=2, price=math.inf),
        make_landed_sale("gap never priced", product=3, price=math.nan),
        make_landed_sale("gap without product", product=None, price=None),
    ]
    imputed_df = silver.clean(frame(rows, BRONZE_SCHEMA)).filter(
        "transaction_id LIKE 'gap%'"
    )
    assert dict(imputed_df.select("transaction_id", "price").collect()) == {
        "gap null": 2.0,
        "gap nan": 2.0,
        "gap outvoted": 8.0,
        "gap never priced": None,
        "gap without product": None,
    }


def test_keeps_first_valid_record_and_quarantines_the_rest(frame):
    rows = [
        make_landed_sale("a", quantity=None),
        *[make_landed_sale("a", SECOND, quantity=2)] * 2,
        make_landed_sale("a", THIRD),
    ]
    bronze_df = frame(rows, BRONZE_SCHEMA)
    assert_same_rows(
        silver.clean(bronze_df).select("quantity", "ingestion_timestamp"), [(2, SECOND)]
    )
    rejected_df = cleaning.find_rejected_rows(bronze_df).select(
        "ingestion_timestamp", "reason"
    )
    assert_same_rows(
        rejected_df,
        [(FIRST, "null_quantity"), (SECOND, "duplicate"), (THIRD, "duplicate")],
    )


def test_merging_a_batch_into_silver_is_append_only(warehouse, frame):
    existing_df = frame(
        [
            make_landed_sale("stored", price=1.0),
            make_landed_sale("was invalid", quantity=-1),
        ],
        BRONZE_SCHEMA,
    )
    bronze_table = warehouse.table(bronze.TABLE).replace(existing_df)
    existing_files = file_states(sales.rebuild_silver(warehouse))
    batch = [
        make_sale("stored", price=5.0),
        make_sale("was invalid", price=7.0),
        make_sale("new", price=None),
    ]
    for load_time in (SECOND, SECOND, THIRD):
        bronze.ingest_batch(bronze_table, frame(batch, DELIVERY_SCHEMA), load_time)
        table = sales.append_to_silver(warehouse)

    assert existing_files < file_states(table)
    assert_same_rows(
        table.read().select("transaction_id", "price", "ingestion_timestamp"),
        [("stored", 1.0, FIRST), ("was invalid", 7.0, SECOND), ("new", 5.0, SECOND)],
    )


def test_upsert_is_idempotent(warehouse, frame):
    existing_df = frame(
        [make_landed_sale("same", price=math.nan), make_landed_sale("amended")],
        BRONZE_SCHEMA,
    )
    table = sendings.rebuild(warehouse.table(sendings.TABLE), existing_df)
    rows = [
        make_sale("same", price=math.nan),
        make_sale("amended", price=None),
        make_sale("new"),
        make_sale("new"),
    ]
    merged_df = sendings.upsert(table, frame(rows, DELIVERY_SCHEMA), SECOND).read()
    actions_df = sendings.with_load_actions(merged_df, SECOND).select(
        "transaction_id", "action"
    )
    assert_same_rows(
        actions_df, [("same", "kept"), ("amended", "updated"), ("new", "inserted")]
    )
    assert_same_rows(
        sendings.upsert(table, frame(rows, DELIVERY_SCHEMA), THIRD).read(), merged_df
    )


def test_upsert_rejects_batch_with_conflicting_duplicates(warehouse, frame):
    table = sendings.rebuild(
        warehouse.table(sendings.TABLE), frame([make_landed_sale("a")], BRONZE_SCHEMA)
    )
    with pytest.raises(AmbiguousMergeError):
        sendings.upsert(
            table,
            frame([make_sale("b"), make_sale("b", quantity=2)], DELIVERY_SCHEMA),
            SECOND,
        )
    assert warehouse.table(sendings.TABLE).read().count() == 1


def test_row_uuids_are_stable_across_reordering_and_later_loads(
    spark, tmp_path, awkward, awkward_dir
):
    def get_row_uuids(data_dir: str) -> dict:
        return {
            row[:3]: row.row_uuid
            for row in landing.bronze_row_uuids(spark, data_dir).collect()
        }

    rows = awkward["landed_transactions"]
    earlier_rows = [row for row in reversed(rows) if row[-1] < FIRST]
    all_uuids = get_row_uuids(awkward_dir)
    earlier_uuids = get_row_uuids(
        write_tables(tmp_path, landed_transactions=earlier_rows)
    )
    assert len(set(all_uuids.values())) == len(rows)
    assert len(earlier_uuids) == len(earlier_rows)
    assert earlier_uuids.items() < all_uuids.items()


def test_add_sales_rewrites_only_partitions_with_updated_rows(warehouse, frame):
    def make_sale_lines(*rows):
        return facts.to_sale_lines(
            silver.clean_without_imputation(frame(list(rows), BRONZE_SCHEMA))
        )

    table = warehouse.table(facts.TABLE)
    facts.add_sales(
        table,
        make_sale_lines(
            make_landed_sale("a"), make_landed_sale("b", time=None, customer=None)
        ),
    )
    dated_files = {state for state in file_states(table) if "2024-03-01" in state[0]}
    facts.add_sales(
        table,
        make_sale_lines(
            make_landed_sale("c", product=2),
            make_landed_sale("d", time=None, customer=None),
        ),
    )

    assert dated_files < file_states(table)
    day = date(2024, 3, 1)
    assert_same_rows(
        table.read(),
        [(day, 1, 1, 1, 1.0), (day, 1, 2, 1, 1.0), (None, None, 1, 2, 2.0)],
    )


def test_date_dimension_populates_attributes_and_extends_in_both_directions(
    warehouse, frame
):
    def make_sales_dates(*days):
        return frame([(day,) for day in days], {"sales_date": "date"})

    saturday = date(2025, 3, 1)
    table = dates.rebuild(
        warehouse.table(dates.TABLE), make_sales_dates(saturday, None)
    )
    expected_row = (saturday, 20250301, 2025, 3, "March", 1, 1, 7, "Saturday", True)
    assert_same_rows(table.read(), [expected_row])
    assert (
        dates.extend(table, make_sales_dates(date(2025, 2, 27), date(2025, 3, 3)))
        .read()
        .count()
        == 5
    )


def test_reconciliation_detects_rows_missing_from_a_layer(frame):
    bronze_df = frame(
        [
            make_landed_sale("a"),
            make_landed_sale("b"),
            make_landed_sale("b"),
            make_landed_sale("c", quantity=0),
        ],
        BRONZE_SCHEMA,
    )
    silver_df = silver.clean(bronze_df)
    incomplete_df = silver_df.filter("transaction_id != 'a'")
    row = cleaning.reconcile_layers(
        bronze_df, incomplete_df, facts.build_daily_sales(silver_df)
    ).first()
    assert (row.bronze_rows, row.invalid_rows, row.duplicate_rows, row.silver_rows) == (
        4,
        1,
        1,
        1,
    )
    assert (row.silver_quantity, row.fact_quantity) == (1, 2)
