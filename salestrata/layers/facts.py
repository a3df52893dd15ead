"""Sales fact table at (date, customer, product) grain, partitioned by date.

Rows with null grain columns are retained, so fact totals always reconcile with silver.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split, struct, to_date

from salestrata.functions.money import sale_value
from salestrata.functions.search import isin_null_safe
from salestrata.functions.times import date_key
from salestrata.layers import upkeep
from salestrata.layers.customers import with_surrogate_keys
from salestrata.operators.intervals import point_in_time_join
from salestrata.operators.skew import find_skewed_keys, is_broadcastable
from salestrata.sources.tables import CommitMarkers, Table

TABLE = "fact_sales"
KEYED_TABLE = "fact_sales_keyed"
GRAIN = ("sales_date", "customer_id", "product_id")
MEASURES = ("total_quantity", "total_revenue")


def sum_measures(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in measures]


def to_sale_lines(silver: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project silver rows to the fact schema without aggregating.

    Reports that only sum measures can use these rows to avoid the shuffle to the fact grain.
    """
    return silver.select(
        to_date("txn_timestamp").alias("sales_date"),
        "customer_id",
        "product_id",
        col("quantity").cast("bigint").alias("total_quantity"),
        sale_value().alias("total_revenue"),
        *extra_cols,
    )


def aggregate_to_grain(lines: DataFrame) -> DataFrame:
    """Group by date, customer and product, summing all other columns."""
    return lines.groupBy(*GRAIN).agg(
        *sum_measures([name for name in lines.columns if name not in GRAIN])
    )


def build_daily_sales(silver: DataFrame) -> DataFrame:
    """Aggregate silver transactions into daily fact rows."""
    return aggregate_to_grain(to_sale_lines(silver))


def collect_sales_dates(df: DataFrame) -> set[date | None]:
    """Collect the distinct `sales_date` values; the result is bounded by the date range."""
    return {row.sales_date for row in df.select("sales_date").distinct().collect()}


def get_partition_dates(table: Table) -> DataFrame:
    """Return the fact table's `sales_date` values, parsed from its partition names."""
    partition_values = {
        name.partition("=")[2] for write in table.writes for name in write.partitions
    }
    values_df = table.spark.tvf.explode(split(lit(",".join(partition_values)), ","))
    return values_df.select(col("col").try_cast("date").alias("sales_date"))


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date so each small partition is written by one task and large ones are split."""
    return df.hint("rebalance", "sales_date")


def store(
    table: Table, fact_df: DataFrame, markers: CommitMarkers | None = None
) -> Table:
    """Overwrite the entire fact table, dropping all existing date partitions."""
    return table.replace(
        rebalance_by_date(fact_df), partition_by="sales_date", marks=markers
    )


def rebuild(
    table: Table, silver: DataFrame, markers: CommitMarkers | None = None
) -> Table:
    """Rebuild the fact table from silver."""
    return store(table, build_daily_sales(silver), markers)


def aggregate_and_cluster(lines: DataFrame) -> DataFrame:
    """Aggregate materialized sale lines to the fact grain and cluster them as compaction would.

    Both steps share one shuffle, unless skewed grain keys require aggregating first.
    """
    if not is_broadcastable(lines) and not find_skewed_keys(lines, GRAIN).isEmpty():
        return upkeep.clustered(aggregate_to_grain(lines), "sales_date", lines)
    return upkeep.clustered(lines, "sales_date", lines, sum_measures())


def rebuild_clustered(
    table: Table, silver: DataFrame, markers: CommitMarkers | None = None
) -> Table:
    """Rebuild from a materialized silver table, writing clustered files that need no compaction."""
    fact_df = aggregate_and_cluster(to_sale_lines(silver))
    return table.replace(
        fact_df, partition_by="sales_date", marks=markers, clustered=True
    )


def restate(
    table: Table,
    lines: DataFrame,
    days: Collection[date | None],
    markers: CommitMarkers,
) -> Table:
    """Recompute the given date partitions from all their sale lines, dropping dates with no lines."""
    return table.rewrite(
        aggregate_and_cluster(lines), partitions=days, marks=markers, clustered=True
    )


def add_sales(
    table: Table, lines: DataFrame, markers: CommitMarkers | None = None
) -> Table:
    """Merge in new sale lines with minimal write amplification, for frequent small batches.

    Only partitions where an existing row changes are rewritten. Insert-only partitions get an
    extra file, which is compacted later. Not idempotent: re-adding lines double-counts them.
    """
    if not table.exists():
        return store(table, aggregate_to_grain(lines), markers)
    existing = table.read_partitions(collect_sales_dates(lines))
    join_key = struct(*GRAIN).alias("key")
    matched = existing.select("sales_date", join_key).join(
        lines.select(join_key).distinct(), "key", "semi"
    )
    changed_dates = collect_sales_dates(matched)
    merged = aggregate_to_grain(
        existing.filter(isin_null_safe(col("sales_date"), changed_dates)).unionByName(
            lines
        )
    )
    return table.rewrite(
        rebalance_by_date(merged), partitions=changed_dates, marks=markers
    )


def build_keyed_sales(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Build fact rows with foreign keys to the date and the customer version valid at sale time."""
    lines = to_sale_lines(silver, "txn_timestamp").drop("sales_date")
    keyed_lines = point_in_time_join(
        lines,
        with_surrogate_keys(versions),
        "customer_id",
        "txn_timestamp",
        ["customer_key"],
    )
    date_key_col = date_key(to_date("txn_timestamp")).alias("date_key")
    return keyed_lines.groupBy(
        date_key_col, "customer_id", "customer_key", "product_id"
    ).agg(*sum_measures())
