"""Corrections and withdrawals change only the affected sales and recover from a crash."""

import math
from datetime import date, datetime

import pytest

from salestrata import cli
from salestrata.layers import amendments, bronze, dates, facts, nightly, sales, silver
from salestrata.operators.merge import AmbiguousMergeError
from salestrata.plans import common
from salestrata.schemas import BRONZE_SCHEMA, CUSTOMER_UPDATES_SCHEMA, DELIVERY_SCHEMA
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    file_states,
    with_crash_on_write,
)
from tests.test_transactions import FIRST, SECOND, THIRD, make_landed_sale, make_sale

JANUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 3, 4))
UNAFFECTED_ROW = make_landed_sale("bystander", time="2024/01/01", price=None)


@pytest.fixture
def standing(warehouse, frame):
    def build_warehouse(*rows):
        warehouse.table(bronze.TABLE).replace(
            frame([UNAFFECTED_ROW, *rows], BRONZE_SCHEMA)
        )
        return common.build_sales_tables(warehouse)

    return build_warehouse


def january_files(warehouse) -> set:
    tables = map(warehouse.table, (silver.TABLE, facts.TABLE))
    return {
        state
        for table in tables
        for state in file_states(table)
        if "2024-01-01" in state[0]
    }


def test_corrections_move_sales_and_rewrite_only_affected_partitions(
    standing, frame, any_size
):
    warehouse = standing(
        make_landed_sale("moved", price=2.0), make_landed_sale("repriced", price=2.0)
    )
    january_before = january_files(warehouse)
    corrections = [
        *[make_sale("moved", time="2024/04/01", customer=None, price=math.nan)] * 2,
        make_sale("repriced", time="04/01/2024 00:00", price=3.0),
        make_sale("bystander", time="unreadable", price=None),
        make_sale("bystander", quantity=-5),
        make_sale("never seen"),
    ]
    changes = amendments.apply_corrections(
        warehouse, frame(corrections, DELIVERY_SCHEMA)
    )

    fact_df = amendments.with_corrected_sales(
        warehouse.table(facts.TABLE).read(), changes
    )
    assert_same_rows(fact_df, [(JANUARY, 1, 1, 1, 2.0, 0), (APRIL, 1, 1, 2, 5.0, 2)])
    assert len(january_before) == 2 and january_files(warehouse) == january_before
    assert warehouse.table(dates.TABLE).read().count() == (APRIL - JANUARY).days + 1

    version = warehouse.table(silver.TABLE).version
    assert amendments.apply_corrections(
        warehouse, frame(corrections, DELIVERY_SCHEMA)
    ).entering.isEmpty()
    assert warehouse.table(silver.TABLE).version == version


def test_conflicting_corrections_raise_ambiguous_merge_error(standing, frame):
    corrections_df = frame(
        [make_sale("a", quantity=2), make_sale("a", quantity=3)], DELIVERY_SCHEMA
    )
    with pytest.raises(AmbiguousMergeError):
        amendments.apply_corrections(standing(make_landed_sale("a")), corrections_df)


def test_next_sync_repairs_stale_fact_after_interrupted_correction(standing, frame):
    warehouse = standing(make_landed_sale("a"))
    crashing_warehouse = with_crash_on_write(
        warehouse, lambda event: event.table == facts.TABLE
    )
    with pytest.raises(SimulatedCrash):
        amendments.apply_corrections(
            crashing_warehouse, frame([make_sale("a", quantity=4)], DELIVERY_SCHEMA)
        )
    bronze.ingest_batch(
        warehouse.table(bronze.TABLE), frame([make_sale("b")], DELIVERY_SCHEMA), THIRD
    )
    sales.sync_from_bronze(warehouse)
    expected = [(JANUARY, 1, 1, 1, 1.0), (MARCH, 1, 1, 5, 5.0)]
    assert_same_rows(warehouse.table(facts.TABLE).read(), expected)


def test_withdrawn_loads_are_removed_and_stay_excluded_after_full_refresh(
    standing, frame, any_size
):
    warehouse = standing(
        *[make_landed_sale("only here", SECOND, time="2024/04/01", price=9.0)] * 2,
        make_landed_sale("resent", SECOND, price=9.0),
        make_landed_sale("resent", THIRD, time=None, quantity=2, price=None),
        make_landed_sale("sound", FIRST, price=4.0),
    )
    january_before = january_files(warehouse)
    bronze_before = file_states(warehouse.table(bronze.TABLE))
    changes = amendments.withdraw_loads(warehouse, SECOND, THIRD)

    # The unaffected sale keeps its imputed median, 9.0; the restored sale gets the current one, 4.0.
    expected = [
        (JANUARY, 0, 0, 1, 1, 1, 9.0),
        (MARCH, 1, 0, 1, 1, 1, 4.0),
        (APRIL, 1, 0, 0, 0, 0, 0.0),
        (None, 0, 1, 1, 1, 2, 8.0),
    ]
    assert_same_rows(amendments.build_withdrawal_report(warehouse, changes), expected)
    assert january_files(warehouse) == january_before
    assert file_states(warehouse.table(bronze.TABLE)) == bronze_before
    assert warehouse.table(dates.TABLE).read().count() == (MARCH - JANUARY).days + 1
    assert amendments.withdraw_loads(warehouse, SECOND, THIRD).leaving.isEmpty()

    empty_inputs = frame([], DELIVERY_SCHEMA), frame([], CUSTOMER_UPDATES_SCHEMA)
    nightly.run_full_refresh(warehouse, *empty_inputs, datetime(2024, 7, 1))
    silver_df = (
        warehouse.table(silver.TABLE)
        .read()
        .select("transaction_id", "ingestion_timestamp")
    )
    assert_same_rows(
        silver_df, [("bystander", FIRST), ("sound", FIRST), ("resent", THIRD)]
    )


def test_cli_correct_and_withdraw_commands(standing, frame, tmp_path, capsys):
    warehouse = standing(make_landed_sale("a", SECOND))
    corrections_path = str(tmp_path / "resends")
    frame([make_sale("a", quantity=2)], DELIVERY_SCHEMA).write.parquet(corrections_path)
    cli.main(["correct", warehouse.location, corrections_path])
    cli.main(["withdraw", warehouse.location, SECOND.isoformat(), THIRD.isoformat()])
    assert capsys.readouterr().out == "1 sales corrected\n1 sales removed, 0 restored\n"
