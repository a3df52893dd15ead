"""Test model accuracy on held-out data, determinism and absence of data leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, to_date, when

from salestrata.models import demand, prices, repeat_purchases, segments
from salestrata.plans import common, learning
from salestrata.schemas import DELIVERY_SCHEMA
from salestrata.sources.inputs import read_input
from salestrata.sources.scratch import materialize, scratch_path, scratch_scope
from tests.awkward_tables import KNOWN_LOCATIONS
from tests.support import assert_same_rows, run_statement

SALES_SCHEMA = {**DELIVERY_SCHEMA, "txn_timestamp": "timestamp_ntz"}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def test_price_model_beats_median_baseline_on_holdout(spark, folder):
    predictions = learning.price_imputation_model(spark, folder).toPandas()
    held_out = predictions[predictions.row_role == "held_out"]

    def clipped_mape(estimate) -> float:
        return (
            ((estimate - held_out.actual_price).abs() / held_out.actual_price)
            .clip(0, 1)
            .mean()
        )

    assert len(held_out) > 1000
    assert clipped_mape(held_out.predicted_price) <= 0.9 * clipped_mape(
        held_out.median_price
    )


def test_predicted_prices_depend_on_training_prices_only(spark, awkward_dir, any_size):
    sales_df = common.build_unimputed_silver(spark, awkward_dir)
    is_held_out = col("transaction_id").startswith("0")
    perturbed_df = sales_df.withColumn(
        "price", col("price") * when(is_held_out, 1.5).otherwise(1)
    )
    predictions, perturbed_predictions = (
        sorted(prices.predict_prices(df, is_held_out).drop("actual_price").collect())
        for df in (sales_df, perturbed_df.repartition(5))
    )
    assert predictions == perturbed_predictions
    assert all(0 < row.predicted_price < math.inf for row in predictions)

    rows = run_statement("stream_silver_clean", awkward_dir).to_pylist()
    training_prices, to_predict = {}, []
    for row in rows:
        if row["price"] is None or (
            row["price"] > 0 and row["transaction_id"].startswith("0")
        ):
            to_predict.append((row["transaction_id"], row["product_id"]))
        elif row["price"] > 0 and row["product_id"] is not None:
            training_prices.setdefault(row["product_id"], []).append(row["price"])
    medians = {
        product: sorted(values)[(len(values) - 1) // 2]
        for product, values in training_prices.items()
    }
    expected = {
        txn_id: medians[product] for txn_id, product in to_predict if product in medians
    }
    assert {row.transaction_id: row.median_price for row in predictions} == expected


def test_price_model_learns_promotions_and_bulk_discounts_but_ignores_outliers(
    spark, frame, as_if_large
):
    def make_sale(txn_id: str, week: int, quantity: int, price: float | None) -> tuple:
        return (
            txn_id,
            1,
            1,
            datetime(2024, 1, 3) + timedelta(weeks=week),
            quantity,
            price,
            "Ohio",
        )

    rows = [make_sale("usual", n % 8, [1, 10][n // 8 % 2], 10.0) for n in range(400)]
    rows += [make_sale("bulk", n % 8, 50, 8.0) for n in range(80)]
    rows += [make_sale("offer", 9, [1, 10][n % 2], 4.0) for n in range(20)] + [
        make_sale("typo", 12, 1, 1e3)
    ]
    rows += [
        make_sale("offer", 9, 1, None),
        make_sale("bulk", 1, 50, None),
        make_sale("ten", 1, 10, None),
    ]
    rows += [make_sale("typo", 12, 1, None)]
    with scratch_scope(spark):
        predictions = prices.predict_prices(
            frame(rows, SALES_SCHEMA), lit(False)
        ).collect()
        scratch_tables = list(
            Path(urlparse(scratch_path(spark, "any")).path).parent.iterdir()
        )
    predicted_prices = {row.transaction_id: row.predicted_price for row in predictions}
    assert predicted_prices == pytest.approx(
        {"offer": 4, "bulk": 8, "ten": 10, "typo": 10}, rel=0.06
    )
    assert len(scratch_tables) <= 9


def test_forecast_covers_locations_with_only_old_sales(frame):
    cutoff = datetime(2024, 6, 3)
    ages = {"Old": range(800, 814), "Recent": range(1, 15)}
    rows = [
        ("a", 1, 1, cutoff - timedelta(n), 5, 1.0, name)
        for name in ages
        for n in ages[name]
    ]
    locations_df = frame(list(zip(ages)), {"location_name": "string"})
    forecasts = demand.forecast_units(
        frame(rows, SALES_SCHEMA), locations_df, cutoff.date()
    ).collect()
    assert all(
        0 < row.forecast_units < 1 for row in forecasts if row.location_name == "Old"
    )
    assert all(
        4 < row.forecast_units <= 5
        for row in forecasts
        if row.location_name == "Recent"
    )


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    forecasts = learning.daily_units_forecast(spark, folder).toPandas()
    errors = (
        forecasts[["forecast_units", "naive_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.naive_units


def test_forecast_does_not_leak_future_data(spark, awkward_dir, any_size):
    sales_df = materialize(common.build_unimputed_silver(spark, awkward_dir))
    cutoff = date(2024, 6, 3)
    locations_df = read_input(spark, awkward_dir, "known_locations").union(
        spark.sql("SELECT 'Nowhere'")
    )
    forecast_df = demand.forecast_units(sales_df, locations_df, cutoff)
    history_only_df = demand.forecast_units(
        sales_df.where(to_date("txn_timestamp") < cutoff), locations_df, cutoff
    )
    assert_same_rows(
        forecast_df.drop("actual_units"), history_only_df.drop("actual_units")
    )

    daily_df = sales_df.groupBy("customer_location", to_date("txn_timestamp")).sum(
        "quantity"
    )
    units = {row[:2]: row[2] for row in daily_df.collect()}
    rows = forecast_df.collect()
    assert len(rows) == 28 * (len(KNOWN_LOCATIONS) + 1)
    for location, day, actual, naive, forecast in rows:
        last_week = date.fromordinal(cutoff.toordinal() - 7 + (day - cutoff).days % 7)
        assert (actual, naive) == (
            units.get((location, day), 0),
            units.get((location, last_week), 0),
        )
        assert forecast == 0 if location == "Nowhere" else 0 <= forecast < math.inf


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_converges_with_low_inertia(spark, data_root, scale):
    result = learning.customer_segments(spark, str(data_root / scale)).toPandas()
    log_features = np.log1p(result[list(segments.FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= 0.3 * (points**2).sum()
    )


def test_segments_are_independent_of_partitioning(spark, awkward_dir, any_size):
    sales_df = materialize(common.build_unit_sales(spark, awkward_dir))
    single_partition_df, multi_partition_df = (
        segments.segment_customers(sales_df.repartition(n)) for n in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)

    purchases = {}
    for row in sales_df.dropna(subset=["customer_id", "sales_date"]).collect():
        purchases.setdefault(row.customer_id, Counter())[
            row.sales_date
        ] += row.total_quantity
    latest_date = max(map(max, purchases.values()))
    expected = [
        (customer, (latest_date - max(units)).days, len(units), units.total())
        for customer, units in purchases.items()
    ]
    assert_same_rows(single_partition_df.drop("segment"), expected)


@pytest.mark.parametrize("buyers", [1, 3])
def test_assigns_distinct_segments_when_fewer_buyers_than_segments(spark, buyers):
    sales_df = spark.range(buyers).selectExpr(
        "id AS customer_id",
        "DATE '2024-01-01' AS sales_date",
        "id + 1 AS total_quantity",
    )
    segments_df = segments.segment_customers(sales_df)
    assert_same_rows(segments_df, [(i, 0, 1, i + 1, i) for i in range(buyers)])


def test_repeat_purchase_model_meets_calibration_and_auc_thresholds(spark, folder):
    scores = learning.repeat_purchase_model(spark, folder).toPandas()
    assert scores.probability.mean() == pytest.approx(
        scores.bought_again.mean(), abs=0.08
    )
    positives = scores.bought_again.sum()
    negatives = (~scores.bought_again).sum()
    rank_sum = scores.probability.rank()[scores.bought_again].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.75


def test_repeat_purchase_model_does_not_leak_future_data(spark, awkward_dir, any_size):
    sales_df = materialize(common.build_unit_sales(spark, awkward_dir))
    cutoff = date(2024, 3, 29)
    scores_df = repeat_purchases.score_customers(sales_df, cutoff)
    history_only_df = repeat_purchases.score_customers(
        sales_df.where(col("sales_date") < cutoff), cutoff
    )
    assert_same_rows(
        scores_df.drop("bought_again"), history_only_df.drop("bought_again")
    )

    ages_by_customer = {}
    for row in sales_df.dropna(subset=["customer_id", "sales_date"]).collect():
        ages_by_customer.setdefault(row.customer_id, set()).add(
            (cutoff - row.sales_date).days
        )
    expected = [
        (
            customer,
            min(pre_cutoff_ages),
            len(pre_cutoff_ages),
            any(-60 < age <= 0 for age in ages),
        )
        for customer, ages in ages_by_customer.items()
        if (pre_cutoff_ages := [age for age in ages if age > 0])
    ]
    assert_same_rows(scores_df.drop("probability"), expected)
