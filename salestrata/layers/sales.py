"""Keep silver, the fact table and the date dimension in sync with bronze.

Silver records its bronze checkpoint and its latest change. The fact table and date dimension record
the last silver change they applied. Each job derives its pending work from this persisted state, so
it is safe to rerun after a failure.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from salestrata.layers import dates, facts, silver, upkeep
from salestrata.layers.bronze import LoadReader
from salestrata.operators.stored_keys import filter_new_rows
from salestrata.sources.scratch import materialize, scratch_scope
from salestrata.sources.tables import CommitMarkers, Table, Warehouse

PRICE_COUNTS_TABLE = "silver_price_counts"

REBUILT = "rebuilt"
ADDED = "added"
AMENDED = "amended"

_CHANGE_MARKER = "last change"
_SYNCED_CHANGE_MARKER = "follows silver change"


@dataclass(frozen=True)
class SilverChange:
    """A silver data change, with the previous change's number (`before`) and affected sales dates."""

    number: int = 0
    before: int = 0
    kind: str = REBUILT
    dates: Collection[date | None] = ()

    @classmethod
    def last_of(cls, table: Table) -> SilverChange:
        if _CHANGE_MARKER not in table.marks:
            return cls()
        *fields, days = json.loads(table.marks[_CHANGE_MARKER])
        return cls(*fields, [day and date.fromisoformat(day) for day in days])

    @classmethod
    def next_of(
        cls, table: Table, kind: str, days: Collection[date | None] = ()
    ) -> SilverChange:
        return cls(table.version + 1, cls.last_of(table).number, kind, days)

    @property
    def marks(self) -> CommitMarkers:
        """Commit markers that record this change on the silver table."""
        fields = [self.number, self.before, self.kind, list(self.dates)]
        return {_CHANGE_MARKER: json.dumps(fields, default=date.isoformat)}

    @property
    def followed(self) -> CommitMarkers:
        """Commit markers that a downstream table records once it has applied this change."""
        return {_SYNCED_CHANGE_MARKER: str(self.number)}

    def is_next_for(self, downstream: Table) -> bool:
        """Return whether `downstream` has all prior changes and only needs `dates` refreshed."""
        return self.kind != REBUILT and downstream.has(
            {_SYNCED_CHANGE_MARKER: str(self.before)}
        )

    def added_rows(self, table: Table) -> DataFrame | None:
        """Return the new rows if this change is append-only and still a separate write, else None."""
        last_write = table.writes[-1]
        return (
            table.read([last_write])
            if self.kind == ADDED and _CHANGE_MARKER in last_write.marks
            else None
        )


def refresh_price_counts(warehouse: Warehouse, reader: LoadReader) -> DataFrame:
    """Return `silver.count_prices` for all of bronze, maintained incrementally in a helper table."""
    table = warehouse.helper_table(PRICE_COUNTS_TABLE)
    withdrawal_marker = {"withdrawals": str(len(reader.withdrawn))}
    markers = {**reader.position, **withdrawal_marker}
    if table.has(markers):
        return table.read()
    if table.has(withdrawal_marker) and reader.continues(table):
        combined_counts = table.read().unionByName(
            silver.count_prices(reader.rows_after(table))
        )
        return table.rewrite(
            silver.merge_price_counts(combined_counts), marks=markers
        ).read()
    return table.replace(silver.count_prices(reader.rows()), marks=markers).read()


def rebuild_silver(
    warehouse: Warehouse,
    load_time: datetime | None = None,
    markers: CommitMarkers | None = None,
    period: str = "month",
) -> Table:
    """Rebuild silver from all of bronze, clustered and partitioned by sales `period`.

    During deduplication, rows from the batch ingested at `load_time` have the lowest priority.
    """
    reader = LoadReader.of(warehouse)
    table = warehouse.table(silver.TABLE)
    partition_by = silver.period_column(period)
    with scratch_scope(warehouse.spark):
        medians = silver.compute_median_prices(refresh_price_counts(warehouse, reader))
        cleaned = silver.clean_with_new_batch(*reader.split_off(load_time), medians)
        clustered_df = upkeep.clustered(
            silver.with_period(cleaned, partition_by), partition_by, reader.rows()
        )
        markers = {
            **(markers or {}),
            **reader.position,
            **SilverChange.next_of(table, REBUILT).marks,
        }
        return table.replace(
            clustered_df, partition_by=partition_by, marks=markers, clustered=True
        )


def append_to_silver(warehouse: Warehouse) -> Table:
    """Clean unprocessed bronze rows and append the new transactions to silver.

    Handles rows from batch, file and streaming ingestion. Existing rows are never updated, and
    neither earlier bronze loads nor existing silver IDs are shuffled.
    """
    reader = LoadReader.of(warehouse)
    table = warehouse.table(silver.TABLE)
    if not table.exists():
        return rebuild_silver(warehouse)
    if table.has(reader.position):
        return table
    with scratch_scope(warehouse.spark):
        incoming = silver.clean_without_imputation(reader.rows_after(table))
        new_rows = materialize(filter_new_rows(table, incoming, "transaction_id"))
        change = SilverChange.next_of(
            table, ADDED, facts.collect_sales_dates(facts.to_sale_lines(new_rows))
        )
        imputed = silver.fill_prices_from_counts(
            new_rows, refresh_price_counts(warehouse, reader)
        )
        with_partition_col = silver.with_period(imputed, table.partition_by)
        clustered_df = upkeep.clustered(
            with_partition_col, table.partition_by, new_rows
        )
        return table.append(
            clustered_df, marks={**reader.position, **change.marks}, clustered=True
        )


def follow_silver(warehouse: Warehouse) -> None:
    """Sync the fact table and date dimension with silver, rewriting only the affected dates."""
    silver_table, fact_table, dim_date = map(
        warehouse.table, (silver.TABLE, facts.TABLE, dates.TABLE)
    )
    if not silver_table.exists():
        return
    change = SilverChange.last_of(silver_table)
    if not fact_table.has(change.followed):
        if not change.is_next_for(fact_table):
            facts.rebuild_clustered(fact_table, silver_table.read(), change.followed)
        elif (new_rows := change.added_rows(silver_table)) is not None:
            lines = fact_table.read_partitions(change.dates).unionByName(
                facts.to_sale_lines(new_rows)
            )
            facts.restate(fact_table, lines, change.dates, change.followed)
        else:
            lines = facts.to_sale_lines(
                silver.read_sales_for_dates(silver_table, change.dates)
            )
            facts.restate(fact_table, lines, change.dates, change.followed)
    if not dim_date.has(change.followed):
        is_append_only = change.kind == ADDED and change.is_next_for(dim_date)
        refresh_dates = dates.extend if is_append_only else dates.rebuild
        refresh_dates(dim_date, facts.get_partition_dates(fact_table), change.followed)


def sync_from_bronze(warehouse: Warehouse) -> SilverChange:
    """Propagate new bronze rows through to the fact table and return the latest silver change."""
    follow_silver(warehouse)
    silver_table = append_to_silver(warehouse)
    follow_silver(warehouse)
    return SilverChange.last_of(silver_table)
