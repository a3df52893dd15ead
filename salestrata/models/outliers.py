"""Detect mistyped prices with iterative sigma clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    nanvl,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from salestrata.operators.joins import all_not_null, lookup
from salestrata.operators.skew import find_skewed_keys
from salestrata.sources.scratch import materialize

# Prevents floating-point error from producing outliers for a product with a constant price.
_TOLERANCE = 0.001


def find_price_outliers(
    unimputed_df: DataFrame, num_stddevs: float = 3, max_passes: int = 10
) -> DataFrame:
    """Return sales whose price is an outlier for the product, with the pass that removed each.

    Each pass removes prices more than `num_stddevs` standard deviations from the mean of the
    remaining prices, so that an extreme outlier does not mask a smaller one.
    """
    priced_df = unimputed_df.filter(all_not_null(["product_id", "price"]))
    prices_df = materialize(priced_df.select("transaction_id", "product_id", "price"))
    skewed_keys_df = broadcast(
        find_skewed_keys(prices_df, ["product_id"]).select("_key.product_id")
    )
    flagged_df = _sigma_clip_grouped(
        prices_df.join(skewed_keys_df, "product_id", "anti"), num_stddevs, max_passes
    )
    if not skewed_keys_df.isEmpty():
        skewed_prices_df = prices_df.join(skewed_keys_df, "product_id", "semi")
        flagged_df = flagged_df.unionByName(
            _sigma_clip_skewed(skewed_prices_df, num_stddevs, max_passes)
        )
    outliers_df = flagged_df.filter(col("removal").isNotNull())
    return outliers_df.select(
        *prices_df.columns, "removal.round_no", "removal.round_mean"
    )


def _sigma_clip_grouped(
    prices_df: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Flag outliers for non-skewed products, running all passes after a single shuffle."""
    window = Window.partitionBy("product_id")
    flagged_df = prices_df.withColumn("removal", lit(None))
    inlier_price = when(col("removal").isNull(), col("price"))
    for pass_number in range(1, max_passes + 1):
        mean = avg(inlier_price).over(window)
        stddev = stddev_samp(inlier_price).over(window)
        flagged_df = flagged_df.withColumn(
            "limits", _clip_bounds(pass_number, mean, num_stddevs * stddev)
        )
        removal = coalesce("removal", when(_is_outlier(col("limits")), col("limits")))
        flagged_df = flagged_df.select(*prices_df.columns, removal.alias("removal"))
    return flagged_df


def _sigma_clip_skewed(
    prices_df: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Flag outliers for skewed products, broadcasting per-pass limits to avoid shuffling rows."""
    price, limits = col("price"), col("limits")
    inliers_df = prices_df.withColumns(
        {"least": lit(-float("inf")), "greatest": lit(float("inf"))}
    )
    pass_stats = []
    for pass_number in range(1, max_passes + 1):
        stats_df = inliers_df.groupBy("product_id", "least", "greatest").agg(
            _clip_bounds(
                pass_number, avg(price), num_stddevs * stddev_samp(price)
            ).alias("limits"),
            F.min(price).alias("cheapest"),
            F.max(price).alias("dearest"),
        )
        pass_stats.append(materialize(stats_df))
        has_outliers = (col("cheapest") < limits["low"]) | (
            col("dearest") > limits["high"]
        )
        if pass_stats[-1].filter(has_outliers).isEmpty():
            break
        bounds_df = pass_stats[-1].select(
            "product_id",
            greatest("least", limits["low"]).alias("least"),
            least("greatest", limits["high"]).alias("greatest"),
        )
        bounded_df = lookup(prices_df, bounds_df, ["product_id"])
        inliers_df = bounded_df.filter(price.between(col("least"), col("greatest")))

    sorted_limits = sort_array(collect_list(limits)).alias("passes")
    history_df = (
        reduce(DataFrame.union, pass_stats).groupBy("product_id").agg(sorted_limits)
    )
    removal = get(F.filter("passes", _is_outlier), 0).alias("removal")
    return lookup(prices_df, history_df, ["product_id"]).select(
        *prices_df.columns, removal
    )


def _clip_bounds(pass_number: int, mean: Column, margin: Column) -> Column:
    """Return one pass's price bounds. With fewer than two rows they are null and clip nothing."""
    margin = nanvl(margin, lit(None)) + _TOLERANCE
    return struct(
        lit(pass_number).alias("round_no"),
        mean.alias("round_mean"),
        (mean - margin).alias("low"),
        (mean + margin).alias("high"),
    )


def _is_outlier(limits: Column) -> Column:
    return ~col("price").between(limits["low"], limits["high"])
