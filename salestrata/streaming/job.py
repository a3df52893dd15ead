"""Common streaming job logic: the file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salestrata.schemas import Schema, to_ddl
from salestrata.sources.scratch import scratch_scope
from salestrata.sources.tables import CommitMarkers, Table, Warehouse

MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class MicroBatch:
    """Identifies one micro-batch of a job.

    Spark replays the last batch if the query stopped before checkpointing it. To stay idempotent,
    every write includes the batch's `marks` and is skipped if the table already has them.
    """

    job_name: str
    number: int

    @property
    def marks(self) -> CommitMarkers:
        return {self._mark_name: str(self.number)}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        last_batch_id = int(table.marks.get(self._mark_name, -1))
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.name} is ahead of the checkpoint of {self.job_name}; was that one reset?"
            )
        return last_batch_id == self.number

    @property
    def _mark_name(self) -> str:
        return f"stream {self.job_name}"


class StreamingJob(ABC):
    """Streams Parquet files from an input directory and applies them to warehouse tables.

    Jobs that depend on load boundaries expect loads to arrive oldest first and atomically, for
    example by a directory move. A micro-batch may contain any number of loads.
    """

    name: str
    schema: Schema
    needs_whole_loads = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        """Apply one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the stream."""
        return stream

    def finish(self) -> None:
        """Run any pending periodic work once no more input is expected."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Resume from the checkpoint; trigger every `interval`, or process available input and stop.

        A backlog is processed in micro-batches of `max_batch_bytes`, oldest files first, unless the
        job sets `needs_whole_loads`.
        """
        reader = self.warehouse.spark.readStream.schema(to_ddl(self.schema))
        if max_batch_bytes and not self.needs_whole_loads:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # Moved files keep their modification times, so raise maxFileAge to avoid skipping old ones.
        stream = reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            input_dir
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._take_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/checkpoints/{self.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def _take_batch(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.apply(df, MicroBatch(self.name, batch_id))
