"""Customer dimension, modeled as a type 2 slowly changing dimension (SCD2).

Each row is a customer version, valid from `valid_from` (inclusive) to `valid_to` (exclusive).
Stored history may be inconsistent: versions can overlap or have gaps, and a customer can have
multiple current versions or none. When multiple versions match, the latest `valid_from` wins.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from salestrata.functions.times import format_time, time_literal
from salestrata.operators.joins import all_not_null
from salestrata.operators.ordering import (
    next_row,
    previous_row,
    row_number,
    scan_in_order,
)
from salestrata.operators.skew import materialize_if_large
from salestrata.sources.tables import CommitMarkers, Table

TABLE = "dim_customer"

# Sentinel `valid_to` for open-ended versions.
OPEN_VALID_TO = datetime(9999, 12, 31)


def store(
    table: Table, versions: DataFrame, markers: CommitMarkers | None = None
) -> Table:
    """Overwrite the dimension, partitioned by `is_current` so merges can skip closed versions."""
    return table.replace(versions, partition_by="is_current", marks=markers)


def version_end_columns(end: Column | None = None) -> list[Column]:
    """Return `valid_to` and `is_current` for a version ending at `end` (open-ended if null)."""
    end = lit(None) if end is None else end
    return [
        coalesce(end, time_literal(OPEN_VALID_TO)).alias("valid_to"),
        end.isNull().alias("is_current"),
    ]


def is_valid_at(as_of: datetime) -> Column:
    """Return a predicate for versions valid at `as_of`, regardless of `is_current`."""
    as_of_col = time_literal(as_of)
    return (col("valid_from") <= as_of_col) & (as_of_col < col("valid_to"))


def latest_version_where(condition: Column) -> Column:
    """Aggregate to the latest matching version's `valid_from` and `customer_location`, or null."""
    return F.max(when(condition, struct("valid_from", "customer_location")))


def get_latest_locations(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the location of each customer's latest sale, plus any `extra_aggs`.

    Null timestamps have the lowest priority, and the highest transaction ID breaks ties.
    """
    latest = max_by("customer_location", struct("txn_timestamp", "transaction_id"))
    return sales.groupBy("customer_id").agg(
        latest.alias("customer_location"), *extra_aggs
    )


def build_initial_versions(silver: DataFrame, load_time: datetime) -> DataFrame:
    """Build one open version per customer with their latest location, valid from `load_time`."""
    valid_from = time_literal(load_time).alias("valid_from")
    return get_latest_locations(silver).select("*", valid_from, *version_end_columns())


def infer_missing_versions(
    silver: DataFrame, versions: DataFrame, load_time: datetime, backdate: bool = True
) -> DataFrame:
    """Infer an open version for each customer in silver that has no current version.

    This includes the null customer (the unknown member), matched by a null-safe join. Each version
    uses the customer's latest location and starts at `load_time`. With `backdate`, it starts at
    their first sale if that is earlier, so point-in-time joins match all their sales. It never
    starts before the end of their existing history.
    """
    closed_at = when(col("valid_to") < time_literal(OPEN_VALID_TO), col("valid_to"))
    min_valid_to = col("valid_from") + timedelta(microseconds=1)
    history_summary = versions.groupBy(col("customer_id").alias("known")).agg(
        bool_or("is_current").alias("has_current"),
        F.max(greatest(closed_at, min_valid_to)).alias("free_from"),
    )
    first_sale = F.min("txn_timestamp") if backdate else lit(None)
    candidates = get_latest_locations(
        silver, least(first_sale, time_literal(load_time)).alias("wanted")
    )
    joined = candidates.join(
        history_summary, col("customer_id").eqNullSafe(col("known")), "left"
    )
    return joined.where(~col("has_current").eqNullSafe(True)).select(
        "customer_id",
        "customer_location",
        greatest("wanted", "free_from").alias("valid_from"),
        *version_end_columns(),
    )


def build_history_from_sales(silver: DataFrame) -> DataFrame:
    """Reconstruct each customer's full SCD2 history from the locations on their sales."""
    observations = (
        silver.where(
            all_not_null(["customer_id", "txn_timestamp", "customer_location"])
        )
        .groupBy("customer_id", col("txn_timestamp").alias("valid_from"))
        .agg(max_by("customer_location", "transaction_id").alias("customer_location"))
    )
    return build_versions_from_observations(observations)


def build_versions_from_observations(observations: DataFrame) -> DataFrame:
    """Collapse consecutive observations of a location into versions with no gaps or overlaps.

    `observations` must have one row per (`customer_id`, `valid_from`), with a `customer_location`.
    """
    window_keys = ["customer_id"], ["valid_from"]
    observations = materialize_if_large(observations)
    with_previous = scan_in_order(
        observations, *window_keys, before=previous_row("customer_location")
    )
    location_changed = ~col("before").eqNullSafe(struct("customer_location"))
    version_starts = materialize_if_large(
        with_previous.where(location_changed).drop("before")
    )
    return scan_in_order(
        version_starts, *window_keys, after=next_row("valid_from")
    ).select(
        "customer_id",
        "customer_location",
        "valid_from",
        *version_end_columns(col("after.valid_from")),
    )


def repair_versions(versions: DataFrame) -> DataFrame:
    """Recompute validity so each version ends when the next starts and only the last is current.

    Consecutive versions with the same location are merged.
    """
    return build_versions_from_observations(versions.drop("valid_to", "is_current"))


def get_current_locations(versions: DataFrame) -> DataFrame:
    """Return the current location of each customer that has a current version."""
    location = max_by("customer_location", "valid_from").alias("customer_location")
    return versions.where("is_current").groupBy("customer_id").agg(location)


def snapshot_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's version at `as_of`, along with their current location."""
    was_valid = is_valid_at(as_of)
    is_current = col("is_current")
    return (
        versions.where(was_valid | is_current)
        .groupBy("customer_id")
        .agg(
            latest_version_where(was_valid).alias("past"),
            latest_version_where(is_current).alias("present"),
        )
        .where(col("past").isNotNull())
        .select(
            "customer_id",
            "past.valid_from",
            col("past.customer_location").alias("location_then"),
            col("present.customer_location").alias("location_now"),
            col("present").isNotNull().alias("has_current"),
        )
    )


def with_surrogate_keys(versions: DataFrame, first_key: int = 1) -> DataFrame:
    """Add a sequential surrogate key, `customer_key`, ordered by `valid_from` and `customer_id`.

    Existing keys stay stable as long as new versions start after all existing ones.
    """
    numbered = scan_in_order(
        versions, [], ["valid_from", "customer_id"], customer_key=row_number()
    )
    return numbered.withColumn("customer_key", col("customer_key") + (first_key - 1))


def with_version_numbers(versions: DataFrame) -> DataFrame:
    """Add `version_no`, numbering each customer's versions from 1."""
    numbered = scan_in_order(
        versions, ["customer_id"], ["valid_from"], version_no=row_number()
    )
    return numbered.withColumn("version_no", col("version_no").cast("int"))


def with_valid_to_as_string(versions: DataFrame) -> DataFrame:
    """Format `valid_to` as a string, since `OPEN_VALID_TO` overflows pandas and Arrow timestamps."""
    return versions.withColumn("valid_to", format_time(col("valid_to")))
