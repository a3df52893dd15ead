"""Versioned tables with atomic commits.

Spark cannot overwrite files that it is reading, and a failed overwrite loses the existing data.
Each write therefore goes to a new directory and then commits a versioned manifest that lists the
table's directories. Readers use the latest manifest and never see a write in progress:

    fact_sales/listings/00000002.json
    fact_sales/data/write_id=3f9c.../sales_date=2024-07-01/part-00000.parquet

This module never deletes data; `Table.superseded_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import concat, lit

from salestrata.schemas import Schema, enforce_schema, to_ddl
from salestrata.session import session_settings
from salestrata.sources import catalog
from salestrata.sources.compression import choose_parquet_codec
from salestrata.sources.paths import SharedPath

CommitMarkers = Mapping[str, str]
PartitionValue = date | bool | str | None

_log = logging.getLogger(__name__)

_BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp_ltz",
    "length": "bigint",
    "content": "binary",
}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the table since it was opened."""


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class WriteEntry:
    """A manifest entry recording one write's directory and its live partitions."""

    folder: str
    partitions: list[str] | None
    marks: CommitMarkers
    clustered: bool

    def paths(self) -> list[str]:
        if self.partitions is None:
            return [self.folder]
        return [f"{self.folder}/{partition}" for partition in self.partitions]


@dataclass(frozen=True)
class WriteEvent:
    """Emitted twice per write: after its files are written, and after the commit is visible."""

    table: str
    marks: CommitMarkers
    published: bool


WriteListener = Callable[[WriteEvent], None]


class Table:
    """A table snapshot taken when it was opened, plus the writes made through this instance.

    `marks` are commit markers that record progress, such as which delivery has been ingested. They
    are committed atomically with the data, so a job can resume idempotently. A table may be
    partitioned by one column of dates, booleans or strings without special characters. A partition
    column with a leading underscore is used only for the storage layout and hidden from readers.
    If `database` is set, the table's view in the Spark catalog is updated after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: FileFormat = PARQUET,
        on_write: WriteListener | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = self.location.rpartition("/")[2]
        self.schema: Schema = {}
        self.partition_by: str | None = None
        self.writes: list[WriteEntry] = []
        self.marks: CommitMarkers = {}
        self.version = 0
        self.data_folder = f"{self.location}/data"
        self._format = file_format
        self._on_write = on_write or (lambda event: None)
        self._database = database
        self._listings = SharedPath(spark, f"{self.location}/listings")
        self._open_newest_listing()

    @property
    def columns(self) -> list[str]:
        """The column names, excluding any hidden partition column."""
        return [
            name for name in self.schema if name != self.partition_by or name[0] != "_"
        ]

    def exists(self) -> bool:
        return self.version > 0

    def has(self, marks: CommitMarkers) -> bool:
        """Return whether the table has all the given commit markers."""
        return marks.items() <= self.marks.items()

    def read(self, writes: Sequence[WriteEntry] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given `writes`."""
        return self.read_stored(writes).select(self.columns)

    def read_stored(self, writes: Sequence[WriteEntry] | None = None) -> DataFrame:
        """Like `read`, but include any hidden partition column."""
        reader = self.spark.read.format(self._format.name).options(
            **self._format.read_options
        )
        return self._load(reader, self.schema, writes)

    def read_partitions(self, values: Collection[PartitionValue] | None) -> DataFrame:
        """Read the given partitions as stored, without listing the others' files; None reads all."""
        if values is None:
            return self.read_stored()
        selected = self._partition_names(values)
        return self.read_stored(
            self._writes_keeping(lambda partition: partition in selected)
        )

    def files(self) -> DataFrame:
        """Return each data file's `path`, `length`, partition value and `clustered` flag.

        This only lists directories; no file is opened.
        """
        schema = {**_BINARY_FILE_COLUMNS, "write_id": "string"}
        if self.partition_by:
            schema[self.partition_by] = self.schema[self.partition_by]
        folder = concat(lit("write_id="), "write_id")
        clustered = folder.isin(
            [write.folder for write in self.writes if write.clustered]
        )
        data_files = self._load(self.spark.read.format("binaryFile"), schema, None)
        return data_files.withColumn("clustered", clustered).drop("content", "write_id")

    def folders(self, writes: Sequence[WriteEntry] | None = None) -> list[str]:
        """Return the directories that contain the table's data files."""
        selected_writes = self.writes if writes is None else writes
        return [
            f"{self.data_folder}/{path}"
            for write in selected_writes
            for path in write.paths()
        ]

    def superseded_folders(self) -> list[str]:
        """List directories of replaced or failed writes. Delete them only while no job is running."""
        live_partitions = {write.folder: write.partitions for write in self.writes}
        superseded = []
        for folder in SharedPath(self.spark, self.data_folder).names():
            path = f"{self.data_folder}/{folder}"
            if folder not in live_partitions:
                superseded.append(path)
            elif self.partition_by:
                replaced = set(self._partitions_in(path, self.partition_by)) - set(
                    live_partitions[folder]
                )
                superseded.extend(
                    f"{path}/{partition}" for partition in sorted(replaced)
                )
        return superseded

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        marks: CommitMarkers | None = None,
        clustered: bool = False,
    ) -> Table:
        """Create or replace the table, including its data, schema, partitioning and commit markers."""
        write = self._write_files(df, partition_by, marks, clustered)
        return self._publish(dict(df.dtypes), partition_by, [], write, {})

    def append(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        marks: CommitMarkers | None = None,
        clustered: bool = False,
    ) -> Table:
        """Append rows matching the schema as new files. `partition_by` only applies to a new table."""
        if not self.exists():
            return self.replace(
                df, partition_by=partition_by, marks=marks, clustered=clustered
            )
        return self._change(self.writes, df, marks, clustered)

    def rewrite(
        self,
        df: DataFrame,
        *,
        partitions: Collection[PartitionValue] | None = None,
        marks: CommitMarkers | None = None,
        clustered: bool = False,
    ) -> Table:
        """Atomically drop the given `partitions` (all data by default) and add the rows in `df`.

        `df` may be derived from the table itself. Schema, partitioning and markers are preserved.
        """
        retained_writes = []
        if partitions is not None:
            dropped = self._partition_names(partitions)
            retained_writes = self._writes_keeping(
                lambda partition: partition not in dropped
            )
        return self._change(retained_writes, df, marks, clustered)

    def _open_newest_listing(self) -> None:
        names = [name for name in self._listings.names() if name.endswith(".json")]
        if names:
            manifest = json.loads((self._listings / names[-1]).read_text())
            self._adopt(int(names[-1].removesuffix(".json")), manifest)

    def _adopt(self, version: int, manifest: dict) -> None:
        self.version = version
        self.schema = manifest["schema"]
        self.partition_by = manifest["partition_by"]
        self.writes = [WriteEntry(**write) for write in manifest["writes"]]
        self.marks = manifest["marks"]

    def _load(
        self,
        reader: DataFrameReader,
        schema: Schema,
        writes: Sequence[WriteEntry] | None,
    ) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        folders = self.folders(writes)
        if not folders:
            return self.spark.read.schema(to_ddl(schema)).parquet()
        # Cap file listing parallelism; by default Spark starts one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with session_settings(self.spark, discovery_settings):
            df = reader.schema(to_ddl(schema)).load(folders, basePath=self.data_folder)
        return df.select(*schema)

    def _partition_names(self, values: Collection[PartitionValue]) -> set[str]:
        if not self.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        encoded_values = {None: catalog.NULL_PARTITION, False: "false", True: "true"}
        return {
            f"{self.partition_by}={encoded_values.get(value, value)}"
            for value in values
        }

    def _partitions_in(self, path: str, partition_by: str) -> list[str]:
        names = SharedPath(self.spark, path).names()
        return [name for name in names if name.startswith(f"{partition_by}=")]

    def _writes_keeping(self, predicate: Callable[[str], bool]) -> list[WriteEntry]:
        pruned_writes = [
            replace(write, partitions=list(filter(predicate, write.partitions)))
            for write in self.writes
        ]
        return [write for write in pruned_writes if write.partitions]

    def _change(
        self,
        retained_writes: list[WriteEntry],
        df: DataFrame,
        marks: CommitMarkers | None,
        clustered: bool,
    ) -> Table:
        write = self._write_files(
            enforce_schema(df, self.schema), self.partition_by, marks, clustered
        )
        return self._publish(
            self.schema, self.partition_by, retained_writes, write, self.marks
        )

    def _write_files(
        self,
        df: DataFrame,
        partition_by: str | None,
        marks: CommitMarkers | None,
        clustered: bool,
    ) -> WriteEntry:
        folder = f"write_id={uuid4()}"
        path = f"{self.data_folder}/{folder}"
        writer = df.write.format(self._format.name).options(
            **self._format.write_options
        )
        if self._format == PARQUET:
            writer = writer.option("compression", choose_parquet_codec(df))
        partitions = None
        if partition_by:
            # File-open cost dominates small partitioned writes, so limit AQE coalescing to use all cores.
            aqe_settings = {
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
            }
            with session_settings(df.sparkSession, aqe_settings):
                writer.partitionBy(partition_by).save(path)
            partitions = self._partitions_in(path, partition_by)
        else:
            writer.save(path)
        return WriteEntry(folder, partitions, dict(marks or {}), clustered)

    def _publish(
        self,
        schema: Schema,
        partition_by: str | None,
        retained_writes: list[WriteEntry],
        write: WriteEntry,
        retained_markers: CommitMarkers,
    ) -> Table:
        manifest = {
            "schema": schema,
            "partition_by": partition_by,
            "writes": [asdict(entry) for entry in [*retained_writes, write]],
            "marks": {**retained_markers, **write.marks},
        }
        self._on_write(WriteEvent(self.name, write.marks, published=False))
        try:
            (self._listings / f"{self.version + 1:08d}.json").create_text(
                json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.name} changed after it was opened"
            ) from exc
        self._adopt(self.version + 1, manifest)
        if self._database:
            catalog.publish(self, self._database)
        _log.info(
            "published version %d of %s %s", self.version, self.name, write.marks or ""
        )
        self._on_write(WriteEvent(self.name, write.marks, published=True))
        return self


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables that are also registered under `database` in the Spark catalog."""

    spark: SparkSession
    location: str
    on_write: WriteListener | None = None
    database: str | None = "default"

    def table(self, name: str) -> Table:
        """Open the latest snapshot of a table, which need not exist yet."""
        location = f"{self.location}/{name}"
        return Table(
            self.spark, location, on_write=self.on_write, database=self.database
        )

    def helper_table(self, name: str) -> Table:
        """Open a table for internal job state, which is not registered in the catalog."""
        return Table(
            self.spark, f"{self.location}/helpers/{name}", on_write=self.on_write
        )

    def publish(self) -> list[str]:
        """Sync all tables to a new or stale catalog and return their names."""
        if not self.database:
            return []
        tables = map(self.table, SharedPath(self.spark, self.location).names())
        existing_tables = [table for table in tables if table.exists()]
        for table in existing_tables:
            catalog.publish(table, self.database)
        return [table.name for table in existing_tables]
