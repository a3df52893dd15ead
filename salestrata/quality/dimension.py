"""Checks on the customer dimension, its update feed and the fact table's referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    struct,
    when,
)

from salestrata.functions.times import time_literal
from salestrata.layers.customers import OPEN_VALID_TO
from salestrata.operators.ordering import (
    preceding_max,
    next_row,
    previous_row,
    scan_in_order,
    total,
)


def find_scd2_violations(versions_df: DataFrame) -> DataFrame:
    """Return one row per version and SCD2 violation (`problem`), omitting valid versions."""
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_current = col("is_current")
    scanned_df = scan_in_order(
        versions_df,
        ["customer_id"],
        ["valid_from"],
        covered_until=preceding_max(valid_to),
        before=previous_row("customer_location"),
        after=next_row("valid_from"),
        current_versions=total(is_current.cast("int")),
    )
    is_last = col("after").isNull()
    conditions = {
        "empty_interval": valid_to <= valid_from,
        "gap": valid_from > col("covered_until"),
        "overlap": valid_from < col("covered_until"),
        "flag_mismatch": is_current != (valid_to == time_literal(OPEN_VALID_TO)),
        "superseded_current": is_current & ~is_last,
        "no_current": is_last & (col("current_versions") == 0),
        "repeated_location": col("before") == struct("customer_location"),
    }
    violations = array(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    exploded_df = scanned_df.select(
        "customer_id", "valid_from", explode(violations).alias("problem")
    )
    return exploded_df.filter(col("problem").isNotNull())


def find_update_conflicts(updates_df: DataFrame) -> DataFrame:
    """Find customers with multiple updates in one load, which a plain MERGE by key would reject.

    `conflict_kind` is 'copies' if all updates are identical, 'tie' if the latest updates have
    different locations, and 'sequence' otherwise.
    """
    keys = ["ingestion_timestamp", "customer_id"]
    per_timestamp_df = updates_df.groupBy(*keys, "update_ts").agg(
        count("*").alias("row_count"),
        count_distinct(struct("customer_location")).alias("locations"),
    )
    conflict_kind = (
        when(F.sum("locations") == 1, "copies")
        .when(max_by("locations", "update_ts") > 1, "tie")
        .otherwise("sequence")
    )
    return (
        per_timestamp_df.groupBy(keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("locations").alias("distinct_updates"),
            F.max("update_ts").alias("latest_update"),
            conflict_kind.alias("conflict_kind"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphaned_customers(fact_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Find customers in the fact table that do not have exactly one current dimension version.

    A report joining to the dimension would drop or double-count their sales.
    """
    customer_totals_df = fact_df.groupBy("customer_id").agg(
        count("*").alias("fact_rows"),
        F.sum("total_revenue").alias("total_revenue"),
        F.min("sales_date").alias("first_sale"),
    )
    version_counts_df = versions_df.groupBy("customer_id").agg(
        count_if("is_current").alias("current_versions")
    )
    current_versions = col("current_versions")
    problem = (
        when(col("customer_id").isNull(), "null_customer")
        .when(current_versions.isNull(), "no_version")
        .when(current_versions == 0, "no_current_version")
        .when(current_versions > 1, "several_current_versions")
    )
    return (
        customer_totals_df.join(version_counts_df, "customer_id", "left")
        .select(
            "customer_id",
            problem.alias("problem"),
            "fact_rows",
            "total_revenue",
            "first_sale",
        )
        .filter(col("problem").isNotNull())
    )
