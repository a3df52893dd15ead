"""Predict missing prices from product, week and quantity.

A price is modelled as the product's median times five factors: a quantity-bucket discount, an
exact-quantity discount, a store-wide weekly level, a product level, and a product-week promotion.
The factors are fitted sequentially, each as a weighted mean of the remaining residuals, with
shrinkage.

Every training price contributes, but its weight approaches zero near ten times or a tenth of the
median. An isolated typo therefore has negligible effect, while a discount of any size is learned
given enough sales. Logarithms and weights are fixed-point integers (millionths), so sums are exact
in any order and results are deterministic.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    next_day,
    rint,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from salestrata.operators.joins import lookup
from salestrata.operators.medians import lower_median, value_counts
from salestrata.sources.scratch import materialize

_FIXED_POINT_SCALE = 1_000_000
# The ratio to the median at which a price's weight is halved, and the steepness of the decay.
_HALF_WEIGHT_FACTOR = 4
_WEIGHT_STEEPNESS = 12
# Shrinkage priors: each mean includes this many pseudo-observations with zero effect.
_SHARED_PRIOR_ROWS = 5
_PRODUCT_PRIOR_ROWS = 1
_OFFER_PRIOR_ROWS = 0.25

_CELL_KEYS = ("product_id", "week", "quantity")


def predict_prices(unimputed_df: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict missing and held-out prices, training on all other positive prices.

    `unimputed_df` is silver data before price imputation. Products without training rows get no
    prediction. The product's training median is also returned as a baseline.
    """
    price = col("price")
    row_role = (
        when(price.isNull(), "missing")
        .when(is_held_out, "held_out")
        .otherwise("training")
    )
    week_end = next_day(to_date("txn_timestamp"), "Monday")
    sales_df = materialize(
        unimputed_df.filter(
            col("product_id").isNotNull() & (price.isNull() | (price > 0))
        ).select(
            "transaction_id",
            "product_id",
            "price",
            "quantity",
            row_role.alias("row_role"),
            coalesce(unix_date(week_end), lit(0)).alias("week"),
        )
    )
    scoring_df = lookup(
        sales_df.filter(col("row_role") != "training"),
        _fit_cells(sales_df),
        _CELL_KEYS,
        "inner",
    )
    predicted_price = col("median") * exp(col("effect") / _FIXED_POINT_SCALE)
    clamped_price = least(
        greatest(predicted_price, lit(math.ulp(0))), lit(sys.float_info.max)
    )
    return scoring_df.select(
        "transaction_id",
        "product_id",
        "row_role",
        price.alias("actual_price"),
        col("median").alias("median_price"),
        clamped_price.alias("predicted_price"),
    )


def _fit_cells(sales_df: DataFrame) -> DataFrame:
    """Return the product `median` and total log `effect` for each cell that needs a prediction."""
    is_training = col("row_role") == "training"
    counts_df = value_counts(sales_df.filter(is_training), ["product_id"], "price")
    medians_df = lower_median(counts_df, ["product_id"], "price")
    log_deviation = when(is_training, log("price") - log("median"))
    weight = 1 / (
        1 + F.pow(log_deviation / math.log(_HALF_WEIGHT_FACTOR), _WEIGHT_STEEPNESS)
    )
    scaled_weight = ceil(weight * _FIXED_POINT_SCALE)
    cells_df = materialize(
        lookup(sales_df, medians_df, ["product_id"], "inner")
        .groupBy(*_CELL_KEYS, "median")
        .agg(
            F.sum(zeroifnull(scaled_weight)).alias("weight"),
            F.sum(zeroifnull(_round_to_bigint(scaled_weight * log_deviation))).alias(
                "deviation"
            ),
            bool_or(~is_training).alias("is_asked"),
        )
    )

    # These windows hold at most one row per week and quantity, regardless of sales volume.
    shared_df = cells_df.groupBy("week", "quantity").agg(
        F.sum("weight").alias("weight"), F.sum("deviation").alias("deviation")
    )
    shared_df = shared_df.withColumn("effect", lit(0))
    for key in (floor(log2("quantity")), "quantity", "week"):
        shared_df = _with_effect(shared_df, [key], _SHARED_PRIOR_ROWS)
    fitted_df = lookup(
        cells_df, shared_df.select("week", "quantity", "effect"), ["week", "quantity"]
    )
    fitted_df = _with_effect(fitted_df, ["product_id"], _PRODUCT_PRIOR_ROWS)
    fitted_df = _with_effect(fitted_df, ["product_id", "week"], _OFFER_PRIOR_ROWS)
    return fitted_df.filter("is_asked").select(*_CELL_KEYS, "median", "effect")


def _with_effect(
    cells_df: DataFrame, keys: list[Column | str], prior_rows: float
) -> DataFrame:
    """Add each key's mean residual to `effect`, shrunk towards zero by `prior_rows`."""
    window = Window.partitionBy(*keys)
    residual = col("deviation") - _round_to_bigint(
        col("weight") * (col("effect") / _FIXED_POINT_SCALE)
    )
    effective_rows = F.sum("weight").over(window) / _FIXED_POINT_SCALE + prior_rows
    mean_residual = _round_to_bigint(F.sum(residual).over(window) / effective_rows)
    return cells_df.withColumn("effect", col("effect") + mean_residual)


def _round_to_bigint(value: Column) -> Column:
    return rint(value).cast("bigint")
