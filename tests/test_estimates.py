"""Compare sketch-based and sampled approximations with exact results."""

import math
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from salestrata.layers import silver
from salestrata.plans import audits, cleaning, history, reporting
from salestrata.sources.inputs import input_path
from tests.support import run_statement


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def read_columns(
    data_dir: str, table_name: str = "landed_transactions"
) -> dict[str, list]:
    return pq.read_table(input_path(data_dir, table_name)).to_pydict()


def rank_error(values: list, estimate, quantile: float) -> int:
    target_rank = math.ceil(quantile * len(values))
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    return min(abs(rank - target_rank) for rank in ranks)


def test_approx_median_is_exact_for_small_groups(spark, folder):
    landed = read_columns(folder)
    prices_by_product = {}
    for product_id, quantity, price in zip(
        landed["product_id"], landed["quantity"], landed["price"]
    ):
        if (quantity or 0) > 0:
            prices = prices_by_product.setdefault(product_id, [])
            prices += [price] if price is not None and math.isfinite(price) else []
    expected = {
        product_id: (
            len(prices),
            sorted(prices)[(len(prices) - 1) // 2] if prices else None,
        )
        for product_id, prices in prices_by_product.items()
    }
    actual = cleaning.product_median_price(spark, folder).collect()
    assert {row.product_id: row[1:] for row in actual} == expected


def test_approx_median_is_within_rank_tolerance_for_large_group(spark):
    num_rows = 500_000
    df = spark.range(0, num_rows, 1, 20).selectExpr(
        "1 AS product_id",
        "1 AS quantity",
        f"double(id * 7919 % {num_rows} + 1) AS price",
    )
    estimate = silver.estimate_median_prices(df).first()
    assert estimate.price_count == num_rows
    assert abs(estimate.median_price - num_rows / 2) <= num_rows / 10_000


def test_column_profile_is_exact_except_for_distinct_counts(spark, folder):
    landed = read_columns(folder)
    profile = audits.bronze_column_profile(spark, folder).collect()
    assert [row.column_name for row in profile] == list(landed)
    for row in profile:
        values = landed[row.column_name]
        non_null = [value for value in values if value is not None]
        assert (row.row_count, row.null_count) == (
            len(values),
            len(values) - len(non_null),
        )
        assert row.max_length == (
            max(map(len, non_null)) if isinstance(non_null[0], str) else None
        )
        assert row.distinct_estimate == pytest.approx(
            len(set(map(repr, non_null))), rel=0.03
        )


def test_hot_keys_are_keys_with_at_least_one_percent_of_rows(spark, folder):
    landed = read_columns(folder)
    expected = {
        (column, value, row_count)
        for column in ("customer_id", "product_id")
        for value, row_count in Counter(landed[column]).items()
        if row_count * 100 >= len(landed[column])
    }
    assert set(map(tuple, audits.hot_keys_approx(spark, folder).collect())) == expected


def test_approx_active_customers_are_within_tolerance_for_every_date(spark, folder):
    customers_by_date = {}
    for row in run_statement("fact_sales_build", folder).to_pylist():
        customers_by_date.setdefault(row["sales_date"], set()).add(row["customer_id"])
    actual = reporting.active_customers_approx(spark, folder).collect()
    calendar_dates = run_statement("dim_date_build", folder)[
        "calendar_date"
    ].to_pylist()
    assert sorted(row.calendar_date for row in actual) == sorted(calendar_dates)
    for row in actual:
        for window_days in (1, 7, 30):
            days = [
                row.calendar_date - timedelta(days=offset)
                for offset in range(window_days)
            ]
            active_ids = set().union(
                *(customers_by_date.get(day, ()) for day in days)
            ) - {None}
            assert row[f"customers_{window_days}d"] == pytest.approx(
                len(active_ids), rel=0.03
            )


def test_approx_revenue_quantiles_are_within_rank_tolerance(spark, folder):
    revenues_by_month = {}
    for row in run_statement("silver_build", folder).to_pylist():
        if row["price"] is not None:
            month = row["txn_timestamp"] and row["txn_timestamp"].date().replace(day=1)
            revenues_by_month.setdefault(month, []).append(
                row["quantity"] * row["price"]
            )
    actual = reporting.revenue_quantiles_approx(spark, folder).collect()
    assert {row[0]: row[1] for row in actual} == {
        month: len(values) for month, values in revenues_by_month.items()
    }
    for row in actual:
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            error = rank_error(revenues_by_month[row.month_start], estimate, quantile)
            assert error <= row.transactions / 1000 + 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", None])
def test_customer_sample_is_unbiased_across_locations_and_ids(
    spark, data_root, awkward_dir, scale
):
    data_dir = str(data_root / scale) if scale else awkward_dir
    versions = pq.read_table(input_path(data_dir, "customer_versions")).to_pylist()
    current = sorted(
        (row["customer_id"], row["valid_from"], row["customer_location"])
        for row in versions
        if row["is_current"]
    )
    sample = Counter(map(tuple, history.customer_sample(spark, data_dir).collect()))
    assert sample <= Counter(current)

    num_rows = len(current)
    id_deciles = [
        current[num_rows * i // 10 : num_rows * (i + 1) // 10] for i in range(10)
    ]
    location_groups = [
        [row for row in current if row[2] == loc] for loc in {row[2] for row in current}
    ]
    for group in (current, *id_deciles, *location_groups):
        sampled_count = sum(row in sample for row in group)
        assert abs(sampled_count - len(group) / 10) <= 1.5 * math.sqrt(len(group)) + 2
