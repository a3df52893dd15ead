"""Sales reports by calendar period. Windows run over daily rows, so the calendar bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    month,
    percentile_approx,
    quarter,
    sequence,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from salestrata.functions.money import sale_value
from salestrata.layers import dates, facts
from salestrata.quality.profiles import SKETCH_BITS
from salestrata.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def rollup_by_period(sales: DataFrame) -> DataFrame:
    """Return totals and exact customer and product counts by month, quarter, year and overall.

    Sales are pre-aggregated by month and customer, and by month and product, before the rollup.
    This avoids expanding every sale once per grouping level and distinct count.
    """
    sales_date = col("sales_date")
    period_cols = ["year", "quarter", "month"]
    entities = array(
        struct(lit("customer").alias("role"), col("customer_id").alias("id")),
        struct(lit("product").alias("role"), col("product_id").alias("id")),
    )
    monthly = (
        sales.filter(sales_date.isNotNull())
        .select(
            trunc(sales_date, "month").alias("sales_date"),
            inline(entities),
            *facts.MEASURES,
        )
        .groupBy("sales_date", "role", "id")
        .agg(*facts.sum_measures())
        .withColumns(
            {
                "year": year(sales_date),
                "quarter": quarter(sales_date),
                "month": month(sales_date),
            }
        )
    )
    grouping_sets = [
        ["role", "id", *period_cols[:depth]] for depth in range(len(period_cols) + 1)
    ]
    entity_totals = monthly.groupingSets(grouping_sets, "role", "id", *period_cols).agg(
        *facts.sum_measures()
    )

    period_level = (
        when(col("year").isNull(), "all")
        .when(col("quarter").isNull(), "year")
        .when(col("month").isNull(), "quarter")
        .otherwise("month")
    )
    is_product = col("role") == "product"
    return entity_totals.groupBy(period_level.alias("period_level"), *period_cols).agg(
        *[F.sum(when(is_product, col(name))).alias(name) for name in facts.MEASURES],
        count(when(~is_product, col("id"))).alias("customers"),
        count(when(is_product, col("id"))).alias("products"),
    )


def revenue_to_date(sales: DataFrame) -> DataFrame:
    """Return daily revenue with MTD, QTD and YTD totals and the revenue from one week earlier."""
    daily = _join_to_calendar(sales, F.sum("total_revenue").alias("revenue"))
    daily = daily.withColumn("revenue", coalesce("revenue", lit(0.0)))

    def running_total(*period_cols: str) -> Column:
        return F.sum("revenue").over(
            Window.partitionBy(*period_cols).orderBy("calendar_date")
        )

    weekday_window = Window.partitionBy("day_of_week").orderBy("calendar_date")
    return daily.select(
        "calendar_date",
        "revenue",
        running_total("year", "month").alias("month_to_date"),
        running_total("year", "quarter").alias("quarter_to_date"),
        running_total("year").alias("year_to_date"),
        lag("revenue").over(weekday_window).alias("week_earlier"),
    )


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Average daily quantity, revenue and customers by weekday; days without sales count as zero."""
    daily = _join_to_calendar(
        sales,
        F.sum("total_quantity").alias("quantity"),
        F.sum("total_revenue").alias("revenue"),
        count_distinct("customer_id").alias("customers"),
    )
    return daily.groupBy("day_of_week", "day_name", "is_weekend").agg(
        count("*").alias("calendar_days"),
        count("sales_date").alias("selling_days"),
        *[
            avg(coalesce(name, lit(0))).alias(f"mean_{name}")
            for name in ("quantity", "revenue", "customers")
        ],
    )


def active_customers(
    sales: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct customers over each trailing window, for every calendar day.

    Builds one HyperLogLog sketch per day and unions the sketches for each window, so customer IDs
    are never shuffled.
    """
    sketches = materialize(
        sales.filter(col("sales_date").isNotNull())
        .groupBy("sales_date")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )
    day_offset = explode(sequence(lit(0), lit(max(window_days) - 1))).alias("age")
    output_cols = {days: f"customers_{days}d" for days in window_days}

    def estimate_customers(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("buyers")))
        )

    estimates = (
        sketches.select("*", day_offset)
        .groupBy(date_add("sales_date", "age").alias("calendar_date"))
        .agg(
            *[
                estimate_customers(days).alias(name)
                for days, name in output_cols.items()
            ]
        )
    )
    calendar = dates.build_date_dimension(sketches).select("calendar_date")
    return calendar.join(estimates, "calendar_date", "left").fillna(
        0, list(output_cols.values())
    )


def value_quantiles(silver: DataFrame) -> DataFrame:
    """Return approximate quantiles of transaction value by month, excluding null prices."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    monthly = (
        silver.filter(col("price").isNotNull())
        .groupBy(trunc(to_date("txn_timestamp"), "month").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            percentile_approx(sale_value(), list(quantiles.values())).alias("values"),
        )
    )
    quantile_cols = [
        col("values")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return monthly.select("month_start", "transactions", *quantile_cols)


def _join_to_calendar(sales: DataFrame, *measures: Column) -> DataFrame:
    """Join daily aggregates to the date dimension; measures are null on days without sales."""
    dated_sales = sales.filter(col("sales_date").isNotNull())
    daily = materialize(dated_sales.groupBy("sales_date").agg(*measures))
    return dates.build_date_dimension(daily).join(
        daily, col("calendar_date") == col("sales_date"), "left"
    )
