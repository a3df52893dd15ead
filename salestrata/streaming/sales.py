"""Streaming jobs that count each transaction exactly once, however late a duplicate arrives.

No watermark bounds how late a duplicate can be, and Spark's stateful deduplication keeps an
arbitrary row of a micro-batch, not the earliest. Seen IDs are therefore persisted in a table,
which each micro-batch checks without shuffling that table.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from salestrata import schemas
from salestrata.functions.money import sale_value
from salestrata.functions.times import hour_start
from salestrata.layers import customers, facts, silver, upkeep
from salestrata.operators.joins import lookup
from salestrata.operators.stored_keys import filter_new_rows
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import Table, Warehouse
from salestrata.streaming.job import MicroBatch, StreamingJob


def get_new_sales(bronze_df: DataFrame, seen_table: Table) -> DataFrame:
    """Return the earliest valid record, cleaned, for each transaction not yet in `seen_table`."""
    return filter_new_rows(
        seen_table, silver.clean_batch_without_imputation(bronze_df), "transaction_id"
    )


def upsert_running_totals(
    table: Table, increments_df: DataFrame, keys: list[str], batch: MicroBatch
) -> Table:
    """Upsert a micro-batch into a table of running totals, skipping it if already committed.

    The table is partitioned by the first key, and only affected partitions are rewritten.
    """

    def sum_by_keys(df: DataFrame) -> DataFrame:
        measures = [name for name in df.columns if name not in keys]
        return (
            df.groupBy(keys)
            .agg(*facts.sum_measures(measures))
            .hint("rebalance", keys[0])
        )

    if batch.is_in(table):
        return table
    if not table.exists():
        return table.replace(
            sum_by_keys(increments_df), partition_by=keys[0], marks=batch.marks
        )
    affected_partitions = [
        row[0] for row in increments_df.select(keys[0]).distinct().collect()
    ]
    totals_df = sum_by_keys(
        table.read_partitions(affected_partitions).unionByName(increments_df)
    )
    return table.rewrite(totals_df, partitions=affected_partitions, marks=batch.marks)


class SilverCleaning(StreamingJob):
    """Appends the earliest valid record of each transaction.

    Missing prices are not imputed because the medians change as data arrives.
    """

    name = "silver_cleaning"
    schema = schemas.BRONZE_SCHEMA
    TABLE = "silver_live"

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        table = self.warehouse.table(self.TABLE)
        if not batch.is_in(table):
            table.append(get_new_sales(batch_df, table), marks=batch.marks)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.TABLE).read()


class _SalesTotals(StreamingJob):
    """Base class for jobs that aggregate new sales and so must track seen IDs separately.

    The IDs are committed last to keep retries idempotent. If the job stops before that, the retried
    micro-batch finds the same new sales and skips the tables that already committed them.
    """

    schema = schemas.BRONZE_SCHEMA

    @abstractmethod
    def add(
        self, new_sales_df: DataFrame, batch_df: DataFrame, batch: MicroBatch
    ) -> None:
        """Update the totals with `new_sales_df`, the previously unseen sales in `batch_df`."""

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        seen_table = self.warehouse.helper_table(f"{self.name}_seen_ids")
        if not batch.is_in(seen_table):
            new_sales_df = materialize(
                get_new_sales(batch_df, seen_table).drop("customer_location")
            )
            self.add(new_sales_df, batch_df, batch)
            seen_table.append(new_sales_df.select("transaction_id"), marks=batch.marks)


class HourlyLocationTotals(_SalesTotals):
    """Aggregates sales by hour and current customer location.

    A late-arriving sale updates the hour of its event time.
    """

    name = "hourly_location_totals"
    TABLE = "hourly_location_totals"

    def __init__(self, warehouse: Warehouse, versions: DataFrame):
        super().__init__(warehouse)
        self._locations = materialize(customers.get_current_locations(versions))

    def add(
        self, new_sales_df: DataFrame, batch_df: DataFrame, batch: MicroBatch
    ) -> None:
        timestamped_df = new_sales_df.filter(col("txn_timestamp").isNotNull())
        increments_df = lookup(timestamped_df, self._locations, ["customer_id"]).select(
            to_date("txn_timestamp").alias("_sales_day"),
            hour_start(col("txn_timestamp")).alias("hour_start"),
            "customer_location",
            lit(1).alias("transactions"),
            col("price").isNull().cast("int").alias("unpriced"),
            col("quantity").alias("total_quantity"),
            sale_value().alias("priced_revenue"),
        )
        table = self.warehouse.table(self.TABLE)
        upsert_running_totals(
            table,
            increments_df,
            ["_sales_day", "hour_start", "customer_location"],
            batch,
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.TABLE).read()


class FactUpsert(_SalesTotals):
    """Incrementally updates the date-partitioned sales fact table.

    Nearly every micro-batch changes some median, and applying that immediately would scan all
    prices and rewrite most partitions each time. A missing price is instead imputed with the
    product's last computed median, if any, and fact rows store their `priced_revenue` and
    `unpriced_quantity`. Every `settle_every` micro-batches, `settle` recomputes the medians and
    updates revenue in the same rewrite that compacts the partitions.
    """

    name = "fact_upsert"
    TABLE = "fact_sales_live"
    PRICES_TABLE = "fact_upsert_price_counts"
    MEDIANS_TABLE = "fact_upsert_medians"

    def __init__(self, warehouse: Warehouse, settle_every: int = 24):
        super().__init__(warehouse)
        self.settle_every = settle_every

    def add(
        self, new_sales_df: DataFrame, batch_df: DataFrame, batch: MicroBatch
    ) -> None:
        prices_table = self.warehouse.helper_table(self.PRICES_TABLE)
        if not batch.is_in(prices_table):
            prices_table.append(silver.count_prices(batch_df), marks=batch.marks)
        fact_table = self.warehouse.table(self.TABLE)
        medians_table = self.warehouse.helper_table(self.MEDIANS_TABLE)
        if not batch.is_in(fact_table):
            lines_df = facts.to_sale_lines(
                new_sales_df,
                sale_value().alias("priced_revenue"),
                when(col("price").isNull(), col("quantity")).alias("unpriced_quantity"),
            )
            revenue_df = (
                _with_total_revenue(lines_df, medians_table.read())
                if medians_table.exists()
                else lines_df
            )
            facts.add_sales(fact_table, revenue_df, batch.marks)
        if (batch.number + 1) % self.settle_every == 0:
            self.settle()

    def settle(self) -> None:
        """Recompute imputed revenue with the current medians and compact the changed partitions."""
        fact_table = self.warehouse.table(self.TABLE)
        prices_table = self.warehouse.helper_table(self.PRICES_TABLE)
        refresh_marks = {
            f"valued at {name}": batch_id
            for name, batch_id in prices_table.marks.items()
        }
        if not fact_table.exists() or fact_table.has(refresh_marks):
            return
        if len(prices_table.writes) > 1:
            prices_table.rewrite(silver.merge_price_counts(prices_table.read()))
        medians_table = self.warehouse.helper_table(self.MEDIANS_TABLE)
        medians_df = medians_table.replace(
            silver.compute_median_prices(prices_table.read())
        ).read()
        imputed_df = fact_table.read().filter(col("unpriced_quantity").isNotNull())
        recomputed_df = _with_total_revenue(
            imputed_df.withColumn("stored_revenue", col("total_revenue")), medians_df
        )
        stale_df = recomputed_df.filter(
            ~col("total_revenue").eqNullSafe(col("stored_revenue"))
        )
        upkeep.compact_partitions(
            fact_table,
            also=facts.collect_sales_dates(stale_df),
            transform=lambda df: _with_total_revenue(df, medians_df),
            marks=refresh_marks,
        )

    def finish(self) -> None:
        self.settle()

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(self.TABLE)
            .read()
            .select(*facts.GRAIN, *facts.MEASURES)
        )


def _with_total_revenue(df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Set `total_revenue` to priced revenue plus unpriced quantity times the product's median."""
    priced_revenue = col("priced_revenue")
    unpriced_quantity = col("unpriced_quantity")
    imputed_revenue = unpriced_quantity * col("median")
    return (
        silver.with_median(df, medians_df, where=unpriced_quantity.isNotNull())
        .withColumn(
            "total_revenue",
            coalesce(priced_revenue + imputed_revenue, priced_revenue, imputed_revenue),
        )
        .drop("median")
    )
