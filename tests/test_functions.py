import bisect
import math
import re
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, col, collect_list, lit

from salestrata.functions import curves, identity, money, search, times
from tests.awkward_tables import UNPARSEABLE_TIMESTAMPS


@pytest.fixture
def evaluate(frame):
    """Return a helper that loads values into column `x` and evaluates an expression on each."""

    def evaluate_expr(build_expr, values, dtype):
        df = frame([(value,) for value in values], {"x": dtype})
        return [row[0] for row in df.select(build_expr(col("x"))).collect()]

    return evaluate_expr


def test_parse_time_supports_every_source_pattern(evaluate, new_york_zone):
    expected = {
        "2024-03-10 02:30:12": datetime(2024, 3, 10, 2, 30, 12),
        "03/04/2025 10:11": datetime(2025, 3, 4, 10, 11),
        "2024/02/29": datetime(2024, 2, 29),
        "31-dEC-9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "0001/01/01": datetime(1, 1, 1),
        "1582/10/10": datetime(1582, 10, 10),
    }
    assert evaluate(times.parse_time, expected, "string") == list(expected.values())
    assert evaluate(times.pattern_number, expected, "string") == [1, 2, 3, 4, 3, 3]


def test_parse_time_returns_null_for_invalid_input(evaluate):
    invalid_inputs = [
        *UNPARSEABLE_TIMESTAMPS,
        "0000/01/01",
        "1900/02/29",
        "31-Apr-2024 00:00:00",
        "2024/03/4 ",
    ]
    assert evaluate(times.parse_time, invalid_inputs, "string") == [None] * len(
        invalid_inputs
    )


def test_timestamps_are_formatted_without_rounding_or_time_zone_shift(
    evaluate, new_york_zone
):
    def format_all_patterns(ts_col):
        return array(
            *[times.format_time(ts_col, pattern) for pattern in times.SOURCE_PATTERNS]
        )

    timestamps = [datetime(2024, 3, 10, 2, 59, 59, 999_999)]
    assert evaluate(format_all_patterns, timestamps, "timestamp_ntz") == [
        [
            "2024-03-10 02:59:59",
            "03/10/2024 02:59",
            "2024/03/10",
            "10-Mar-2024 02:59:59",
        ]
    ]
    assert evaluate(times.hour_start, timestamps, "timestamp_ntz") == [
        datetime(2024, 3, 10, 2)
    ]


def test_epoch_seconds_ignores_session_time_zone(evaluate, new_york_zone):
    timestamps = [
        datetime(1970, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]
    assert evaluate(times.epoch_seconds, timestamps, "timestamp_ntz") == [
        86_400,
        -1,
        None,
    ]


def test_finite_replaces_nan_and_infinity_with_null(evaluate):
    numbers = [0.0, -1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(money.finite, numbers, "double") == [
        0.0,
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_exact_price_rounds_decimal_representation_half_up(evaluate):
    prices = evaluate(money.exact_price, [2.675, -1.005, 1e15, 1e16, None], "double")
    assert prices == [Decimal("2.68"), Decimal("-1.01"), Decimal(10**15), None, None]


def test_values_are_rounded_after_exact_multiplication(evaluate):
    values = evaluate(
        lambda x: money.rounded_value(lit(3), x), [0.145, -0.145, 1e300], "double"
    )
    assert values == [0.44, -0.44, 3e300]


@pytest.fixture(scope="module")
def grid(spark):
    cells_df = spark.range(curves.BUCKETS**2)
    return cells_df.selectExpr(
        f"int(id div {curves.BUCKETS}) x", f"int(id % {curves.BUCKETS}) y"
    )


def test_z_order_curve_interleaves_bits(grid):
    for x, y, value in grid.select("*", curves.z_value(col("x"), col("y"))).collect():
        assert value == int("".join(a + b for a, b in zip(f"{x:08b}", f"{y:08b}")), 2)


def test_hilbert_curve_is_continuous_and_visits_every_cell(grid):
    path = sorted(
        grid.select(curves.hilbert_value(col("x"), col("y")), "x", "y").collect()
    )
    assert [cell[0] for cell in path] == list(range(curves.BUCKETS**2))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in pairwise(path))


@pytest.mark.parametrize("values", [[], [4], [1, 4, 4, 4, 6, 8, 9], list(range(8))])
def test_binary_search_count_matches_bisect_right(frame, values):
    values_df = frame([(value,) for value in values], {"x": "bigint"})
    (sorted_values,) = search.collect_sorted_values(
        values_df.agg(collect_list("x").alias("values"))
    )
    numbers_df = frame(
        [(None,), *[(number,) for number in range(-1, 11)]], {"x": "bigint"}
    )
    for number, count in sorted_values.with_count_up_to(
        numbers_df, col("x"), "count"
    ).collect():
        assert count == (0 if number is None else bisect.bisect_right(values, number))


@pytest.mark.parametrize("listed", [[], [None], [1], [1, None]])
def test_isin_null_safe_treats_null_as_a_value(evaluate, listed):
    actual = evaluate(lambda x: search.isin_null_safe(x, listed), [1, 2, None], "int")
    assert actual == [value in listed for value in (1, 2, None)]


def test_isin_null_safe_handles_pre_gregorian_dates(evaluate):
    dates = [date(224, 1, 1), date(1582, 10, 10)]
    actual = evaluate(
        lambda x: search.isin_null_safe(x, dates), [*dates, date(1582, 10, 20)], "date"
    )
    assert actual == [True, True, False]


def test_stable_uuid_avoids_key_concatenation_collisions(frame):
    keys_df = frame(
        [("a,", "b"), ("a", ",b"), (None, "b"), ("", "b")],
        {"x": "string", "y": "string"},
    )
    uuids = {row[0] for row in keys_df.select(identity.stable_uuid("x", "y")).collect()}
    assert len(uuids) == 4
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", uuid)
        for uuid in uuids
    )
