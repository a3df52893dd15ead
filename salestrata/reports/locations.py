"""Customer counts, relocations and revenue by location, based on the dimension's SCD2 history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    when,
)

from salestrata.functions.times import seconds_between
from salestrata.layers import customers, facts
from salestrata.operators.intervals import point_in_time_join
from salestrata.operators.ordering import previous_row, scan_in_order

_SECONDS_PER_DAY = 86_400


def headcount_by_month(
    versions_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers per location at each month start in a range, counting each once per month.

    A single aggregation by customer covers all months, to avoid shuffling a version once per month.
    """
    if last_month < first_month:
        raise ValueError(
            f"the range of months is reversed: {first_month} to {last_month}"
        )

    def build_snapshot(month_index: int) -> Column:
        month_start = datetime(month_index // 12, month_index % 12 + 1, 1)
        active_valid_from = when(customers.is_valid_at(month_start), col("valid_from"))
        return struct(
            lit(month_start.date()).alias("month_start"),
            max_by("customer_location", active_valid_from).alias("customer_location"),
            (count(active_valid_from) > 0).alias("is_covered"),
        )

    first_index, last_index = (
        month.year * 12 + month.month - 1 for month in (first_month, last_month)
    )
    return (
        versions_df.groupBy("customer_id")
        .agg(
            array(*map(build_snapshot, range(first_index, last_index + 1))).alias(
                "months"
            )
        )
        .select(inline("months"))
        .filter("is_covered")
        .groupBy("month_start", "customer_location")
        .agg(count("*").alias("customers"))
    )


def summarize_relocations(versions_df: DataFrame) -> DataFrame:
    """Count moves between consecutive versions per location pair, with the average prior stay."""
    transitions_df = scan_in_order(
        versions_df.select("customer_id", "valid_from", "customer_location"),
        ["customer_id"],
        ["valid_from"],
        before=previous_row("valid_from", "customer_location"),
    )
    origin = col("before.customer_location")
    destination = col("customer_location")
    stay_seconds = seconds_between(col("before.valid_from"), col("valid_from")).cast(
        "double"
    )
    return (
        transitions_df.filter(origin != destination)
        .groupBy(origin.alias("from_location"), destination.alias("to_location"))
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            avg(stay_seconds / _SECONDS_PER_DAY).alias("mean_stay_days"),
        )
    )


def revenue_by_location(silver_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Aggregate monthly sales by point-in-time ('at_sale') and 'current' customer location.

    The current location is joined after the monthly aggregation, which removes customer key skew.
    """
    sale_lines_df = facts.to_sale_lines(silver_df, "txn_timestamp").drop(
        "sales_date", "product_id"
    )
    measures = ("transactions", *facts.MEASURES)
    monthly_df = (
        point_in_time_join(
            sale_lines_df,
            versions_df,
            "customer_id",
            "txn_timestamp",
            ["customer_location"],
        )
        .groupBy(
            "customer_id",
            trunc(to_date("txn_timestamp"), "month").alias("month_start"),
            col("customer_location").alias("at_sale"),
        )
        .agg(count("*").alias("transactions"), *facts.sum_measures())
    )
    return (
        monthly_df.join(
            customers.get_current_locations(versions_df), "customer_id", "left"
        )
        .withColumnRenamed("customer_location", "current")
        .unpivot(
            ["month_start", *measures],
            ["at_sale", "current"],
            "basis",
            "customer_location",
        )
        .groupBy("basis", "month_start", "customer_location")
        .agg(*facts.sum_measures(measures))
    )
