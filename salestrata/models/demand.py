"""Forecast daily unit demand per location."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    dayofweek,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    to_date,
    try_divide,
)

from salestrata.sources.scratch import materialize

# Exponential decay half-lives for the location level and the weekday profile.
_LEVEL_HALF_LIFE_DAYS = 6 * 7
_PROFILE_HALF_LIFE_DAYS = 52 * 7
# Weights are integers from 1 to this value, so no day has zero weight and sums are exact.
_WEIGHT_SCALE = 1_000_000


def forecast_units(
    silver_df: DataFrame, locations_df: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units for each given location, starting at the cutoff.

    The forecast is the location's level times a weekday factor. Both are fitted on all sales before
    the cutoff, with exponentially decaying weights. The factors are pooled across locations, since
    small locations are too noisy to fit individually. Days with no sales at any location are
    treated as closures and ignored. `naive_units` is a baseline that repeats the last week.
    """
    daily_df = materialize(
        silver_df.groupBy(
            col("customer_location").alias("location_name"),
            to_date("txn_timestamp").alias("sales_date"),
        )
        .agg(F.sum("quantity").alias("units"))
        .join(locations_df, "location_name", "left_semi")
        .withColumn("weekday", dayofweek("sales_date"))
    )
    forecast_dates = sequence(
        lit(cutoff), lit(cutoff + timedelta(days=horizon_days - 1))
    )
    grid_df = locations_df.withColumn("sales_date", explode(forecast_dates))

    actuals_df = daily_df.select(
        "location_name", "sales_date", col("units").alias("actual_units")
    )
    last_week_df = daily_df.filter(_age_days(cutoff).between(1, 7)).select(
        "location_name", "weekday", col("units").alias("naive_units")
    )
    history_df = daily_df.filter(_age_days(cutoff) > 0)
    weekday_factor, exposure = _fit_weekday_factors(history_df, cutoff)
    weighted_units = F.sum(
        col("units") * _decay_weight(cutoff, _LEVEL_HALF_LIFE_DAYS)
    ).cast("double")
    levels_df = history_df.groupBy("location_name").agg(
        try_divide(weighted_units, lit(exposure)).alias("level")
    )
    return (
        grid_df.withColumn("weekday", dayofweek("sales_date"))
        .join(actuals_df, ["location_name", "sales_date"], "left")
        .join(last_week_df, ["location_name", "weekday"], "left")
        .join(levels_df, "location_name", "left")
        .select(
            "location_name",
            "sales_date",
            "actual_units",
            "naive_units",
            (col("level") * weekday_factor).alias("forecast_units"),
        )
        .fillna(0)
    )


def _fit_weekday_factors(history_df: DataFrame, cutoff: date) -> tuple[Column, float]:
    """Return mean units per open day by `weekday`, and their level-weighted sum over open days."""
    weight = _decay_weight(cutoff, _PROFILE_HALF_LIFE_DAYS)
    weekday_stats = sorted(
        history_df.groupBy("sales_date", "weekday")
        .agg(F.sum("units").alias("units"))
        .groupBy("weekday")
        .agg(
            (F.sum(col("units") * weight).cast("double") / F.sum(weight)).alias(
                "factor"
            ),
            F.sum(_decay_weight(cutoff, _LEVEL_HALF_LIFE_DAYS))
            .cast("double")
            .alias("days"),
        )
        .collect()
    )
    factors = {row.weekday: row.factor for row in weekday_stats}
    factor_array = lit([factors.get(weekday, 0.0) for weekday in range(1, 8)])
    exposure = sum(row.factor * row.days for row in weekday_stats)
    return element_at(factor_array, col("weekday")), float(exposure)


def _age_days(cutoff: date) -> Column:
    return datediff(lit(cutoff), "sales_date")


def _decay_weight(cutoff: date, half_life_days: int) -> Column:
    weight = ceil(_WEIGHT_SCALE * F.pow(0.5, _age_days(cutoff) / half_life_days))
    return greatest(weight, lit(1)).cast("decimal(7,0)")
