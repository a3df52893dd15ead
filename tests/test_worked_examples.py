"""Test reports and quality checks against hand-computed results on a small synthetic dataset.

The seven sales that remain after cleaning are:

    a  customer 1     product 1     Sunday 2023-12-31      2 x 10, imputed price
    b  customer 1     product 1     Monday 2024-01-01      1 x 10, imputed price
    c  customer 2     product 2     Monday 2024-01-01      1 x 30
    d  null customer  product 2     Monday 2024-01-08      3 x 20
    e  customer 1     null product  Tuesday 2024-01-30     1, null price
    f  customer 2     product 1     unparseable timestamp  4 x 5
    g  customer 3     product 3     Thursday 2024-02-01    1, null price

Only b's price is imputed; a's price of 10 comes from the source and is the median used for b.
"""

from datetime import date, datetime

import pytest

from salestrata.layers.customers import OPEN_VALID_TO
from salestrata.plans.catalog import discover_plans
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows

OPEN = "9999-12-31 00:00:00"
OCT = date(2023, 10, 1)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
EVE = date(2023, 12, 31)
JAN_8 = date(2024, 1, 8)
JAN_30 = date(2024, 1, 30)
NOVEMBER = datetime(2023, 11, 1)
NEW_YEAR = datetime(2024, 1, 1)
MARCH = datetime(2024, 3, 1)
EARLY = datetime(2024, 1, 2)
LATE = datetime(2024, 1, 31)
JULY_20, JULY_21, FEED, NEXT_FEED = (datetime(2024, 7, day) for day in (20, 21, 22, 29))

INPUT_TABLES = {
    "landed_transactions": [
        ("a", 1, 1, "2023/12/31", 2, 10.0, "Ohio", EARLY),
        ("a", 1, 1, "2023/12/31", 2, 10.0, "Ohio", EARLY),
        ("b", 1, 1, "2024-01-01 00:00:00", 1, None, "Iowa", EARLY),
        ("c", 2, 2, "01/01/2024 23:59", 1, 30.0, " OHIO", EARLY),
        ("c", 2, 2, "01-JAN-2024 23:59:00", 0, 30.0, " OHIO", LATE),
        ("d", None, 2, "2024/01/08", 3, 20.0, None, LATE),
        ("e", 1, None, "2024/01/30", 1, None, "Iowa", LATE),
        ("f", 2, 1, "soon", 4, 5.0, "Iowaaa", LATE),
        ("g", 3, 3, "2024/02/01", 1, float("nan"), "Iowaaaa", LATE),
    ],
    "incoming_transactions": [
        ("a", 1, 1, "2023/12/31", 9, 1.0, "Ohio"),
        ("h", 4, 1, "2024/07/01", 1, 2.0, "Utah"),
        ("i", 4, 1, "2024/07/01", -1, 2.0, "Maine"),
        ("j", 4, 1, None, 0, 2.0, "Texas"),
    ],
    "customer_versions": [
        (1, "Ohio", NOVEMBER, NEW_YEAR, False),
        (1, "Iowa", NEW_YEAR, OPEN_VALID_TO, True),
        (2, "Ohio", NOVEMBER, MARCH, False),
        (2, None, datetime(2024, 2, 1), MARCH, False),
        (2, "Iowa", MARCH, MARCH, False),
    ],
    "customer_updates": [
        (1, "Utah", NEW_YEAR, FEED),
        (1, "Ohio", NEW_YEAR, FEED),
        (1, "Maine", JULY_20, NEXT_FEED),
        (1, "Maine", JULY_21, NEXT_FEED),
        (2, None, JULY_20, FEED),
        (2, None, JULY_20, FEED),
        (2, None, JULY_21, NEXT_FEED),
    ],
    "report_filters": [
        (1, None, None, None, None),
        (2, JAN, JAN_8, None, None),
        (3, JAN_8, JAN, None, None),
        (4, None, None, 2, None),
        (5, None, FEB, 2, None),
        (6, JAN_30, None, None, None),
        (7, None, None, 1, 1),
    ],
    "known_locations": [("Ohio",), ("Iowa",)],
}

EXPECTED = {
    "calendar_rollup": [
        ("month", 2023, 4, 12, 2, 20.0, 1, 1),
        ("month", 2024, 1, 1, 6, 100.0, 2, 2),
        ("month", 2024, 1, 2, 1, None, 1, 1),
        ("quarter", 2023, 4, None, 2, 20.0, 1, 1),
        ("quarter", 2024, 1, None, 7, 100.0, 3, 3),
        ("year", 2023, None, None, 2, 20.0, 1, 1),
        ("year", 2024, None, None, 7, 100.0, 3, 3),
        ("all", None, None, None, 9, 120.0, 3, 3),
    ],
    "revenue_to_date": [
        (EVE, 20.0, 20.0, 20.0, 20.0, None),
        (JAN, 40.0, 40.0, 40.0, 40.0, None),
        *[(date(2024, 1, day), 0.0, 40.0, 40.0, 40.0, None) for day in range(2, 7)],
        (date(2024, 1, 7), 0.0, 40.0, 40.0, 40.0, 20.0),
        (JAN_8, 60.0, 100.0, 100.0, 100.0, 40.0),
        *[
            (date(2024, 1, day), 0.0, 100.0, 100.0, 100.0, 60.0 * (day == 15))
            for day in range(9, 32)
        ],
        (FEB, 0.0, 0.0, 100.0, 100.0, 0.0),
    ],
    "weekday_profile": [
        (1, "Sunday", True, 5, 1, 0.4, 4.0, 0.2),
        (2, "Monday", False, 5, 2, 1.0, 20.0, 0.4),
        (3, "Tuesday", False, 5, 1, 0.2, 0.0, 0.2),
        (4, "Wednesday", False, 5, 0, 0.0, 0.0, 0.0),
        (5, "Thursday", False, 5, 1, 0.2, 0.0, 0.2),
        (6, "Friday", False, 4, 0, 0.0, 0.0, 0.0),
        (7, "Saturday", True, 4, 0, 0.0, 0.0, 0.0),
    ],
    "product_month_change": [
        (1, DEC, 2, 20.0, None, None),
        (1, JAN, 1, 10.0, 20.0, 0.5),
        (1, FEB, 0, 0.0, 10.0, 0.0),
        (2, JAN, 4, 90.0, None, None),
        (2, FEB, 0, 0.0, 90.0, 0.0),
        (3, FEB, 1, 0.0, None, None),
    ],
    "top_products_by_location": [
        (OCT, "Iowa", 1, 1, 2, 20.0),
        (JAN, "Iowa", 1, 1, 1, 10.0),
        (JAN, None, 1, 2, 4, 90.0),
        (JAN, None, 2, 3, 1, None),
    ],
    "customer_rolling_revenue": [
        (1, EVE, 20.0, 20.0, 1, None),
        (1, JAN, 10.0, 30.0, 2, 1),
        (1, JAN_30, 0.0, 10.0, 2, 29),
        (2, JAN, 30.0, 30.0, 1, None),
        (3, FEB, 0.0, 0.0, 1, None),
    ],
    "customer_value_ranking": [
        (1, 30, 3, 2, 1, 1, 0.5),
        (2, 30, 1, 31, 2, 4, 1.0),
        (3, 0, 1, 0, 3, 7, 1.0),
    ],
    "cohort_retention": [
        (DEC, 0, 1, 1, 1.0, 20.0),
        (DEC, 1, 1, 1, 1.0, 10.0),
        (JAN, 0, 1, 1, 1.0, 30.0),
        (FEB, 0, 1, 1, 1.0, None),
    ],
    "report_filter_totals": [
        (1, 7, 13, 140.0),
        (2, 3, 5, 100.0),
        (3, 0, 0, None),
        (4, 2, 5, 50.0),
        (5, 1, 1, 30.0),
        (6, 2, 2, None),
        (7, 2, 3, 30.0),
    ],
    "revenue_by_location": [
        ("at_sale", DEC, "Ohio", 1, 2, 20.0),
        ("at_sale", JAN, "Iowa", 2, 2, 10.0),
        ("at_sale", JAN, "Ohio", 1, 1, 30.0),
        ("at_sale", JAN, None, 1, 3, 60.0),
        ("at_sale", FEB, None, 1, 1, None),
        ("at_sale", None, None, 1, 4, 20.0),
        ("current", DEC, "Iowa", 1, 2, 20.0),
        ("current", JAN, "Iowa", 2, 2, 10.0),
        ("current", JAN, None, 2, 4, 90.0),
        ("current", FEB, None, 1, 1, None),
        ("current", None, None, 1, 4, 20.0),
    ],
    "location_headcount_by_month": [
        (date(2023, 11, 1), "Ohio", 2),
        (DEC, "Ohio", 2),
        (JAN, "Ohio", 1),
        (FEB, None, 1),
        *[(date(2024, month, 1), "Iowa", 1) for month in range(1, 8)],
    ],
    "location_moves": [("Ohio", "Iowa", 1, 1, 61.0)],
    "location_conformance": [
        ("Ohio", 2, "exact", "Ohio"),
        ("Iowa", 2, "exact", "Iowa"),
        (" OHIO", 2, "folded", "Ohio"),
        ("Iowaaa", 1, "near", "Iowa"),
        ("Iowaaaa", 1, "unknown", None),
        (None, 1, "missing", None),
    ],
    "load_quality_report": [
        (EARLY, 4, 0, 0, 1, 0, 0, 1, 0),
        (LATE, 5, 1, 1, 2, 1, 1, 0, 1),
    ],
    "delivery_quality_gate": [
        ("bad_times", 1, 4, 1, 9, False),
        ("bad_quantities", 2, 4, 1, 9, False),
        ("missing_prices", 0, 4, 3, 9, True),
        ("null_customers", 0, 4, 1, 9, True),
        ("null_products", 0, 4, 1, 9, True),
        ("extra_copies", 0, 4, 1, 9, True),
    ],
    "duplicate_conflict_report": [
        ("a", 2, 1, EARLY, EARLY, 1, ""),
        ("c", 2, 2, EARLY, LATE, 2, "txn_timestamp,quantity"),
    ],
    "late_arrival_profile": [
        (-1, 1, None, 1 / 6),
        (1, 3, 40.0, 4 / 6),
        (2, 1, 20.0, 5 / 6),
        (23, 1, 60.0, 1.0),
    ],
    "imputed_price_audit": [
        (1, 3, 1, 10.0, 10.0, 50.0),
        (3, 1, 1, None, None, None),
        (None, 1, 1, None, None, None),
    ],
    "customer_update_conflicts": [
        (FEED, 1, 2, 2, NEW_YEAR, "tie"),
        (NEXT_FEED, 1, 2, 2, JULY_21, "sequence"),
        (FEED, 2, 2, 1, JULY_20, "copies"),
    ],
    "customer_feed_union": [
        *[(*update[:3], "upstream") for update in INPUT_TABLES["customer_updates"]],
        (4, "Maine", datetime(2024, 7, 15), "new_buyer"),
    ],
    "customer_snapshot_as_of": [
        (1, NEW_YEAR, "Iowa", "Iowa", True),
        (2, NOVEMBER, "Ohio", None, False),
    ],
    "scd2_late_update_repair": [
        (1, "Ohio", NOVEMBER, "2024-07-20 00:00:00", False),
        (1, "Maine", JULY_20, OPEN, True),
        (2, "Ohio", NOVEMBER, "2024-03-01 00:00:00", False),
        (2, None, datetime(2024, 2, 1), "2024-03-01 00:00:00", False),
        (2, "Iowa", MARCH, "2024-03-01 00:00:00", False),
    ],
    "scd2_backfill_from_transactions": [
        (1, "Ohio", datetime(2023, 12, 31), "2024-01-01 00:00:00", False),
        (1, "Iowa", NEW_YEAR, OPEN, True),
        (2, " OHIO", datetime(2024, 1, 1, 23, 59), OPEN, True),
        (3, "Iowaaaa", datetime(2024, 2, 1), OPEN, True),
    ],
    # With the incoming batch, product 1 has prices 1, 2, 5, 10 and 10, so its median drops to 5.
    "fact_restatement_diff": [
        (JAN, 1, 1, "restated", 1, 1, 10.0, 5.0),
        (date(2024, 7, 1), 4, 1, "added", None, 1, None, 2.0),
    ],
    "dim_product_build": [
        (1, EVE, JAN, 10.0, 10.0),
        (2, JAN, JAN_8, 20.0, 20.0),
        (3, FEB, FEB, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_output_matches_hand_computed_rows(spark, folder, name):
    assert_same_rows(discover_plans()[name](spark, folder), EXPECTED[name])


def test_top_products_breaks_ties_by_id_and_limits_to_five(spark, tmp_path):
    rows = [
        (str(n), 1, n, "2024/01/01", 1 + (n == 7), 1.0, "Ohio", EARLY)
        for n in range(1, 8)
    ]
    actual_df = discover_plans()["top_products_by_location"](
        spark, write_tables(tmp_path, landed_transactions=rows)
    )
    assert_same_rows(
        actual_df.select("product_rank", "product_id"), enumerate([7, 1, 2, 3, 4], 1)
    )


def test_large_outlier_masks_smaller_outlier_until_second_pass(spark, tmp_path):
    prices = [10.0] * 18 + [29.0, 1791.0]
    rows = [
        (str(n), 1, 1, "2024/01/01", 1, price, "Ohio", EARLY)
        for n, price in enumerate(prices)
    ]
    actual_df = discover_plans()["price_outlier_clipping"](
        spark, write_tables(tmp_path, landed_transactions=rows)
    )
    assert_same_rows(actual_df, [("19", 1, 1791.0, 1, 100.0), ("18", 1, 29.0, 2, 11.0)])
