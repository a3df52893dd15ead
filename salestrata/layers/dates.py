"""Date dimension covering every day in the fact table's date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    month,
    quarter,
    sequence,
    year,
)

from salestrata.functions.times import date_key
from salestrata.sources.tables import CommitMarkers, Table

TABLE = "dim_date"

_SUNDAY, _SATURDAY = 1, 7


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per day from the min to the max `sales_date`; empty if no row has a date."""
    date_range = sales.agg(
        sequence(F.min("sales_date"), F.max("sales_date")).alias("days")
    )
    day = col("calendar_date")
    return date_range.select(explode("days").alias("calendar_date")).select(
        day,
        date_key(day).alias("date_key"),
        year(day).alias("year"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        quarter(day).alias("quarter"),
        dayofmonth(day).alias("day"),
        dayofweek(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofweek(day).isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
    )


def rebuild(
    table: Table, sales: DataFrame, marks: CommitMarkers | None = None
) -> Table:
    """Overwrite the date dimension to cover the date range of `sales`."""
    return table.replace(build_date_dimension(sales), marks=marks)


def extend(table: Table, sales: DataFrame, marks: CommitMarkers | None = None) -> Table:
    """Extend the date dimension in either direction to also cover the dates in `sales`."""
    existing = table.read().select(col("calendar_date").alias("sales_date"))
    return table.rewrite(
        build_date_dimension(existing.union(sales.select("sales_date"))), marks=marks
    )
