"""Batch evaluation of dashboard filter requests against the fact table.

A request filters by date range, customer and product; null means no filter on that field.
"""

from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from salestrata.layers import facts
from salestrata.operators.joins import lookup
from salestrata.sources.scratch import materialize


def request_totals(fact_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Count the matching fact rows and sum their measures for each request.

    Requests are never joined directly to fact rows. The fact table is pre-aggregated into one time
    series per requested slice, with at most one entry per day, and each request sums its date range
    within one series.
    """
    filters_df = requests_df.select(
        "filter_id", "date_from", "date_to", _slice_key().alias("slice")
    )
    # A null ID yields the same key as "no filter", which is the only request it can match.
    slice_keys = array_distinct(
        array(*starmap(_slice_key, product((True, False), repeat=2)))
    )
    series_df = materialize(
        fact_df.withColumn("slice", explode(slice_keys))
        .groupBy("slice", "sales_date")
        .agg(count("*").alias("fact_rows"), *facts.sum_measures())
        .join(filters_df.select("slice").distinct(), "slice", "left_semi")
        .groupBy("slice")
        .agg(
            collect_list(struct("sales_date", "fact_rows", *facts.MEASURES)).alias(
                "days"
            )
        )
    )
    sales_date = col("sales_date")
    start = col("date_from")
    end = col("date_to")
    is_in_range = (start.isNull() | (sales_date >= start)) & (
        end.isNull() | (sales_date <= end)
    )
    totals = [
        F.sum(when(is_in_range, col(name))).alias(name)
        for name in ("fact_rows", *facts.MEASURES)
    ]
    return (
        lookup(filters_df, series_df, ["slice"])
        .select("filter_id", start, end, inline_outer("days"))
        .groupBy("filter_id")
        .agg(*totals)
        .fillna(0, ["fact_rows", "total_quantity"])
    )


def _slice_key(by_customer: bool = True, by_product: bool = True) -> Column:
    return struct(
        when(lit(by_customer), col("customer_id")).alias("customer_id"),
        when(lit(by_product), col("product_id")).alias("product_id"),
    )
