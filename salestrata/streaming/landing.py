"""Streaming jobs for raw transactions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from salestrata import schemas
from salestrata.functions.times import parse_time, seconds_between, time_literal
from salestrata.layers import bronze
from salestrata.operators.joins import lookup
from salestrata.operators.ordering import preceding_max, scan_in_order
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import Warehouse
from salestrata.streaming.job import MicroBatch, StreamingJob


class BronzeIngest(StreamingJob):
    """Appends raw transactions to bronze with one ingestion timestamp per micro-batch."""

    name = "bronze_ingest"
    schema = schemas.DELIVERY_SCHEMA

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        table = self.warehouse.table(bronze.TABLE)
        if not batch.is_in(table):
            table.append(
                bronze.with_ingestion_timestamp(batch_df, bronze.now()),
                marks=batch.marks,
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(bronze.TABLE).read()


class LateRowRouting(StreamingJob):
    """Writes bronze rows to the 'late' or 'timely' `route` partition.

    A row is late if its event time is more than `allowance` behind its load's high watermark
    (`high_mark`): the maximum event time of all earlier loads, excluding timestamps that were in
    the future at ingestion. Spark's built-in watermark would drop late rows, and it advances per
    micro-batch rather than per load.
    """

    name = "late_row_routing"
    schema = schemas.BRONZE_SCHEMA
    needs_whole_loads = True
    TABLE = "bronze_routed"
    _HIGH_MARK = "high mark"

    def __init__(self, warehouse: Warehouse, allowance: timedelta = timedelta(days=7)):
        super().__init__(warehouse)
        self.allowance = allowance

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("sale_time", parse_time(col("txn_timestamp")))

    def apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        table = self.warehouse.table(self.TABLE)
        if batch.is_in(table):
            return
        ingestion_col = "ingestion_timestamp"
        event_time = col("sale_time")
        stored_watermark = table.marks.get(self._HIGH_MARK)
        prev_watermark = (
            time_literal(datetime.fromisoformat(stored_watermark))
            if stored_watermark
            else lit(None)
        )

        max_event_time = F.max(
            when(event_time <= col(ingestion_col), event_time)
        ).alias("latest")
        loads_df = materialize(batch_df.groupBy(ingestion_col).agg(max_event_time))
        running_max_df = scan_in_order(
            loads_df, [], [ingestion_col], in_batch=preceding_max(col("latest"))
        )
        watermarks_df = running_max_df.select(
            ingestion_col, greatest("in_batch", prev_watermark).alias("high_mark")
        )
        new_watermark = loads_df.agg(greatest(F.max("latest"), prev_watermark)).first()[
            0
        ]

        is_late = (
            seconds_between(event_time, col("high_mark"))
            > self.allowance.total_seconds()
        )
        routed_df = lookup(batch_df, watermarks_df, [ingestion_col]).select(
            *batch_df.columns,
            "high_mark",
            when(is_late, "late").otherwise("timely").alias("route")
        )
        marks = {
            **batch.marks,
            self._HIGH_MARK: new_watermark.isoformat() if new_watermark else "",
        }
        table.append(routed_df, partition_by="route", marks=marks)

    def result(self) -> DataFrame:
        """Return the late-arriving rows pending backfill."""
        late_df = self.warehouse.table(self.TABLE).read_partitions(["late"])
        return late_df.select(
            "transaction_id",
            "ingestion_timestamp",
            col("sale_time").alias("txn_timestamp"),
            "high_mark",
        )
