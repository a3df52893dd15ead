"""Streaming job for customer updates."""

from pyspark.sql import DataFrame

from salestrata import schemas
from salestrata.layers import customers, update_feed
from salestrata.streaming.job import MicroBatch, StreamingJob


class CustomerMerge(StreamingJob):
    """Merges each incoming load into the customer dimension as a separate batch.

    The dimension records the last applied load, so replaying a micro-batch is a no-op.
    Out-of-order loads and late parts of an already applied load are quarantined and reported.
    """

    name = "customer_merge"
    schema = schemas.CUSTOMER_UPDATES_SCHEMA
    needs_whole_loads = True

    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        update_feed.replay(self.warehouse, df)

    def result(self) -> DataFrame:
        return self.warehouse.table(customers.TABLE).read()
