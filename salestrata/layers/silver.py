"""Silver layer: one cleaned row per transaction.

Cleaning filters to positive quantities, imputes missing prices with the product median, keeps the
first record per transaction and parses timestamps. Rows with unparseable timestamps are retained.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
)

from salestrata.functions.money import exact_price, finite, rounded_value
from salestrata.functions.search import isin_null_safe
from salestrata.functions.times import (
    SOURCE_PATTERNS,
    epoch_seconds,
    format_time,
    parse_time,
)
from salestrata.operators.joins import lookup, union_by_name
from salestrata.operators.key_filter import split_duplicate_candidates
from salestrata.operators.medians import lower_median, value_counts
from salestrata.operators.picking import first_per_key
from salestrata.operators.skew import is_broadcastable
from salestrata.schemas import DELIVERY_SCHEMA
from salestrata.sources.tables import Table

TABLE = "silver_transactions"

# Deduplication sort orders. The second puts the new batch last, even with clock skew between loads.
BY_LOAD_TIME = ("ingestion_timestamp",)
NEW_BATCH_LAST = ("is_new", *BY_LOAD_TIME)

_PERIOD_COLUMNS = {"day": "_sales_day", "month": "_sales_month"}


def has_valid_quantity() -> Column:
    """Return whether the quantity is positive; false for null."""
    return col("quantity").isNotNull() & (col("quantity") > 0)


def filter_valid_rows(bronze: DataFrame) -> DataFrame:
    """Keep rows with a positive quantity and normalize non-finite prices to null."""
    return bronze.filter(has_valid_quantity()).withColumn("price", finite(col("price")))


def count_prices(bronze: DataFrame) -> DataFrame:
    """Count valid rows per product and price, including duplicates."""
    valid_rows = filter_valid_rows(bronze).filter(col("product_id").isNotNull())
    return value_counts(valid_rows, ["product_id"], "price")


def merge_price_counts(counts: DataFrame) -> DataFrame:
    """Combine the `count_prices` results of multiple batches."""
    return counts.groupBy("product_id", "price").agg(
        F.sum("occurrences").alias("occurrences")
    )


def compute_median_prices(counts: DataFrame) -> DataFrame:
    """Compute each product's exact `median` price from the output of `count_prices`."""
    return lower_median(counts, ["product_id"], "price")


def estimate_median_prices(bronze: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate each product's median price; rank error is at most n / `accuracy` for n prices."""
    return (
        filter_valid_rows(bronze)
        .groupBy("product_id")
        .agg(
            count("price").alias("price_count"),
            percentile_approx("price", 0.5, accuracy).alias("median_price"),
        )
    )


def with_median(rows: DataFrame, medians: DataFrame, where: Column) -> DataFrame:
    """Join the product `median` onto rows matching `where`, without shuffling the other rows."""
    keyed_rows = rows.withColumn("_product", when(where, col("product_id")))
    median_lookup = medians.withColumnRenamed("product_id", "_product")
    return lookup(keyed_rows, median_lookup, ["_product"], many_null_keys=True).drop(
        "_product"
    )


def fill_prices(rows: DataFrame, medians: DataFrame) -> DataFrame:
    """Impute null prices with the product median, where available."""
    return _fill_price_with_median(
        with_median(rows, medians, where=col("price").isNull())
    )


def fill_prices_from_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Impute prices for a small materialized batch, computing only the medians it needs."""
    products_to_impute = (
        rows.filter(col("price").isNull()).select("product_id").distinct()
    )
    return fill_prices(
        rows,
        compute_median_prices(
            counts.join(products_to_impute, "product_id", "left_semi")
        ),
    )


def deduplicate_transactions(
    rows: DataFrame, arrival_order: Sequence[str] = BY_LOAD_TIME
) -> DataFrame:
    """Keep the earliest row per transaction and parse its timestamp.

    Ties in `arrival_order` are broken by the raw column values, ascending with nulls last.
    """
    tiebreakers = [
        asc_nulls_last(name)
        for name in list(DELIVERY_SCHEMA)[1:]
        if name in rows.columns
    ]
    return _with_parsed_time(
        first_per_key(rows, ["transaction_id"], [*arrival_order, *tiebreakers])
    )


def clean_without_imputation(bronze: DataFrame) -> DataFrame:
    """Clean bronze rows without imputing prices, avoiding the extra pass to compute medians."""
    return deduplicate_transactions(filter_valid_rows(bronze))


def clean_batch_without_imputation(bronze: DataFrame) -> DataFrame:
    """Like `clean_without_imputation`, for materialized input.

    Scans the input two extra times so that only potential duplicates are shuffled.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        filter_valid_rows(bronze), "transaction_id"
    )
    return clean_without_imputation(duplicate_candidates).unionByName(
        _with_parsed_time(unique_rows)
    )


def clean(
    bronze: DataFrame,
    arrival_order: Sequence[str] = BY_LOAD_TIME,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Clean bronze rows, preserving extra columns. Medians are computed from `bronze` by default."""
    valid_rows = filter_valid_rows(bronze)
    if medians is None:
        medians = compute_median_prices(count_prices(bronze))
    if is_broadcastable(medians):
        # Join last so the broadcast is built concurrently with the deduplication shuffle.
        return fill_prices(deduplicate_transactions(valid_rows, arrival_order), medians)
    rows_with_median = with_median(valid_rows, medians, where=col("price").isNull())
    return _fill_price_with_median(
        deduplicate_transactions(rows_with_median, arrival_order)
    )


def union_with_new_batch(existing: DataFrame, new_batch: DataFrame) -> DataFrame:
    """Union existing bronze rows with a new batch, flagging the new rows with `is_new`."""
    parts = {False: existing, True: new_batch}
    return union_by_name(
        part.withColumn("is_new", lit(is_new)) for is_new, part in parts.items()
    )


def clean_with_new_batch(
    existing: DataFrame, new_batch: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Clean existing bronze rows together with a new batch, both already materialized.

    Unique transactions that have a price need no deduplication or imputation and skip the shuffle.
    """
    bronze = union_with_new_batch(existing, new_batch)
    has_price = col("price").isNotNull()
    if medians is None:
        medians = compute_median_prices(count_prices(bronze))
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        filter_valid_rows(bronze), "transaction_id"
    )
    cleaned = clean(
        duplicate_candidates.unionByName(unique_rows.filter(~has_price)),
        NEW_BATCH_LAST,
        medians,
    )
    return cleaned.unionByName(_with_parsed_time(unique_rows.filter(has_price))).drop(
        "is_new"
    )


def rebuild(table: Table, bronze: DataFrame) -> Table:
    """Rebuild the table from all of bronze, without partitioning or clustering."""
    return table.replace(clean(bronze))


def period_column(period: str) -> str:
    """Return the partition column name for a sales period of 'day' or 'month'."""
    return _PERIOD_COLUMNS[period]


def with_period(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Add the partition column, if any, set to the first day of the sale's period."""
    if partition_by is None:
        return rows
    sales_date = to_date("txn_timestamp")
    is_monthly = partition_by == period_column("month")
    return rows.withColumn(
        partition_by, trunc(sales_date, "month") if is_monthly else sales_date
    )


def read_sales_for_dates(table: Table, days: Collection[date | None]) -> DataFrame:
    """Read sales for the given dates, using partition pruning."""
    partition_values = {
        period_column("day"): days,
        period_column("month"): {day and day.replace(day=1) for day in days},
    }
    rows = table.read_partitions(partition_values.get(table.partition_by))
    return rows.filter(isin_null_safe(to_date("txn_timestamp"), days))


def migrate_to_exact_money(table: Table) -> Table:
    """Migrate the table in place to a schema with decimal prices and a `sales_date` column."""
    migrated = table.read().select(
        "transaction_id",
        "customer_id",
        "product_id",
        "txn_timestamp",
        to_date("txn_timestamp").alias("sales_date"),
        col("quantity").cast("bigint").alias("quantity"),
        exact_price(col("price")).alias("price"),
        "customer_location",
    )
    return table.replace(migrated)


def format_for_export(silver: DataFrame) -> DataFrame:
    """Format transactions with the timestamp in every source pattern and revenue rounded to cents."""
    timestamp = col("txn_timestamp")
    return silver.select(
        "transaction_id",
        epoch_seconds(timestamp).alias("epoch_seconds"),
        *[
            format_time(timestamp, pattern).alias(f"time_{index}")
            for index, pattern in enumerate(SOURCE_PATTERNS, start=1)
        ],
        rounded_value(col("quantity"), col("price")).alias("line_revenue"),
        "customer_location",
    )


def _with_parsed_time(rows: DataFrame) -> DataFrame:
    return rows.withColumn("txn_timestamp", parse_time(col("txn_timestamp")))


def _fill_price_with_median(rows: DataFrame) -> DataFrame:
    return rows.withColumn("price", coalesce("price", "median")).drop("median")
