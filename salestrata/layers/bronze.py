"""Bronze layer: raw transactions stored as received, with an ingestion timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from salestrata.functions.identity import fingerprint
from salestrata.functions.times import time_literal
from salestrata.schemas import DELIVERY_SCHEMA, enforce_schema
from salestrata.sources import dropped_files
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import CommitMarkers, Table, Warehouse, WriteEntry

TABLE = "bronze_transactions"
REJECTED_LINES_TABLE = "bronze_rejected_lines"
REJECTED_FILES_TABLE = "bronze_refused_files"
INGESTED_FILES_TABLE = "bronze_taken_files"
WITHDRAWALS_TABLE = "bronze_withdrawals"

_READ_OFFSET_MARKER = "bronze read up to"


class LoadConflictError(ValueError):
    """Raised when different rows were already ingested with the same load time."""


@dataclass(frozen=True)
class LoadReader:
    """Incremental bronze reader for downstream layers that excludes withdrawn loads."""

    table: Table
    withdrawn: Sequence[tuple[datetime, datetime]]

    @classmethod
    def of(cls, warehouse: Warehouse) -> LoadReader:
        withdrawals = warehouse.table(WITHDRAWALS_TABLE)
        return cls(
            warehouse.table(TABLE),
            withdrawals.read().collect() if withdrawals.exists() else [],
        )

    @property
    def position(self) -> CommitMarkers:
        """The read offset a downstream table commits once it has consumed all bronze writes."""
        return {_READ_OFFSET_MARKER: self.table.writes[-1].folder}

    def rows(self, writes: Sequence[WriteEntry] | None = None) -> DataFrame:
        df = self.table.read(writes)
        for start, end in self.withdrawn:
            df = df.filter(~loaded_within(start, end))
        return df

    def continues(self, downstream_table: Table) -> bool:
        """Check whether bronze has had only appends since the table committed its offset."""
        return self._writes_taken(downstream_table) > 0

    def rows_after(self, downstream_table: Table) -> DataFrame:
        """Return rows ingested after the table's offset, or all rows if the offset is unknown."""
        return self.rows(self.table.writes[self._writes_taken(downstream_table) :])

    def split_off(self, load_time: datetime | None) -> tuple[DataFrame, DataFrame]:
        """Split bronze into (all other rows, rows that `ingest_batch` appended for this load)."""
        marker = load_time and load_marker(load_time)
        load_writes = [write for write in self.table.writes if marker in write.marks]
        return self.rows(
            [write for write in self.table.writes if write not in load_writes]
        ), self.rows(load_writes)

    def _writes_taken(self, downstream_table: Table) -> int:
        offsets = {
            write.folder: offset for offset, write in enumerate(self.table.writes, 1)
        }
        return offsets.get(downstream_table.marks.get(_READ_OFFSET_MARKER), 0)


def now() -> datetime:
    """Return the current time as a naive datetime in UTC, the warehouse time zone."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_ingestion_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load time as `ingestion_timestamp`."""
    return df.withColumn("ingestion_timestamp", time_literal(load_time))


def load_marker(load_time: datetime, channel: str = "delivery") -> str:
    """Return the commit marker that records a load in a table."""
    return f"{channel} {load_time.isoformat()}"


def loaded_within(start: datetime, end: datetime) -> Column:
    """Check whether a row's load time is between `start` (inclusive) and `end` (exclusive)."""
    ingestion_ts = col("ingestion_timestamp")
    return (time_literal(start) <= ingestion_ts) & (ingestion_ts < time_literal(end))


def append_once(table: Table, df: DataFrame, marker: str) -> Table:
    """Append rows idempotently by commit marker. Reusing a marker for different rows raises."""
    if marker not in table.marks:
        return table.append(df, marks={marker: "appended"})
    existing_df = table.read([write for write in table.writes if marker in write.marks])
    existing_checksum, new_checksum = (
        batch_df.agg(fingerprint(*table.columns)).first()
        for batch_df in (existing_df, df)
    )
    if existing_checksum != new_checksum:
        raise LoadConflictError(f"{table.name} already holds other rows as {marker!r}")
    return table


def ingest_batch(
    table: Table, batch_df: DataFrame, load_time: datetime | None = None
) -> Table:
    """Append a raw batch, rejecting it if its columns or types do not match the declared schema.

    The load time is the idempotency key: re-ingesting the same batch is a no-op, and a different
    batch with the same load time raises `LoadConflictError`.
    """
    load_time = load_time or now()
    return append_once(
        table,
        with_ingestion_timestamp(enforce_schema(batch_df, DELIVERY_SCHEMA), load_time),
        load_marker(load_time),
    )


def record_withdrawal(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Mark the loads in [`start`, `end`) as withdrawn so that any later `LoadReader` skips them."""
    time_range_df = warehouse.spark.range(1).select(
        time_literal(start), time_literal(end)
    )
    marker = f"withdrawal {start.isoformat()} to {end.isoformat()}"
    append_once(
        warehouse.table(WITHDRAWALS_TABLE),
        time_range_df.toDF("loaded_from", "loaded_before"),
        marker,
    )


def ingest_files(
    warehouse: Warehouse, files: DataFrame, load_time: datetime
) -> DataFrame:
    """Ingest a drop folder's CSV and JSON Lines files exactly once and return each line's status.

    Files already ingested by another load with the same name and content are skipped, so the
    folder does not need to be emptied between loads.
    """
    ingestion_log = warehouse.table(INGESTED_FILES_TABLE)
    file_key = ["file_name", "content_hash"]
    files = files.withColumn("content_hash", xxhash64("file_text"))
    if ingestion_log.exists():
        ingested_df = ingestion_log.read().filter(
            col("ingestion_timestamp") != time_literal(load_time)
        )
        files = materialize(files.join(ingested_df, file_key, "left_anti"))
    line_dfs = [
        ingest(warehouse, files, load_time)
        for ingest in (land_csv_files, land_json_files)
    ]
    append_once(
        ingestion_log,
        with_ingestion_timestamp(files.select(file_key), load_time),
        load_marker(load_time, "files"),
    )
    return DataFrame.union(*line_dfs)


def land_csv_files(
    warehouse: Warehouse, files: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Ingest CSV files and return each line's status.

    Files with header drift are recorded as rejected and skipped. Invalid lines are quarantined.
    """
    load_time = load_time or now()
    marker = load_marker(load_time, "csv files")
    rejected_df = (
        dropped_files.check_csv_headers(files).filter(~col("accepted")).drop("accepted")
    )
    append_once(
        warehouse.table(REJECTED_FILES_TABLE),
        with_ingestion_timestamp(rejected_df, load_time),
        marker,
    )
    return _ingest_lines(warehouse, dropped_files.decode_csv(files), load_time, marker)


def land_json_files(
    warehouse: Warehouse, files: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Ingest JSON Lines files, quarantine invalid lines, and return each line's status."""
    load_time = load_time or now()
    marker = load_marker(load_time, "json files")
    return _ingest_lines(
        warehouse, dropped_files.decode_json_lines(files), load_time, marker
    )


def _ingest_lines(
    warehouse: Warehouse, lines_df: DataFrame, load_time: datetime, marker: str
) -> DataFrame:
    lines_df = materialize(lines_df)
    is_valid = col("status") == dropped_files.LOADED
    rejected_df = lines_df.filter(~is_valid).select("file_name", "raw_line")
    valid_df = lines_df.filter(is_valid).select(*DELIVERY_SCHEMA)
    append_once(
        warehouse.table(REJECTED_LINES_TABLE),
        with_ingestion_timestamp(rejected_df, load_time),
        marker,
    )
    append_once(
        warehouse.table(TABLE), with_ingestion_timestamp(valid_df, load_time), marker
    )
    return lines_df
