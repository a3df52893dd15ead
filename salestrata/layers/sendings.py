"""Latest raw record per transaction, for consumers that need the amended values.

The table is partitioned by load date, so a merge only rewrites partitions with superseded rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, to_date, when

from salestrata.functions.times import time_literal
from salestrata.layers.bronze import with_ingestion_timestamp
from salestrata.operators.merge import plan_merge
from salestrata.operators.picking import first_per_key
from salestrata.schemas import BRONZE_SCHEMA, DELIVERY_SCHEMA, enforce_schema
from salestrata.sources.tables import Table

TABLE = "latest_sendings"

_LOAD_DATE = "_load_date"


def rebuild(table: Table, bronze: DataFrame) -> Table:
    """Overwrite the table with the most recently ingested row for each transaction."""
    latest = first_per_key(bronze, ["transaction_id"], [desc("ingestion_timestamp")])
    snapshot = latest.withColumn("last_change", lit(None).cast("string"))
    return table.replace(_rebalance_by_load_date(snapshot), partition_by=_LOAD_DATE)


def upsert(table: Table, batch: DataFrame, load_time: datetime) -> Table:
    """Update changed transactions and insert new ones in a single commit.

    Exact duplicates are dropped. A batch with conflicting rows for the same ID is rejected.
    """

    def payload_struct(side: str) -> Column:
        return struct(*[col(side)[name].alias(name) for name in DELIVERY_SCHEMA])

    source_values = {name: col("source")[name] for name in BRONZE_SCHEMA}
    merge_plan = plan_merge(
        table,
        with_ingestion_timestamp(
            enforce_schema(batch, DELIVERY_SCHEMA).distinct(), load_time
        ),
        "transaction_id",
        update_when=payload_struct("source") != payload_struct("target"),
        update={**source_values, "last_change": lit("updated")},
        insert={**source_values, "last_change": lit("inserted")},
    )
    partitions, unchanged_rows = merge_plan.staying_rows(table)
    merged = unchanged_rows.drop(_LOAD_DATE).unionByName(merge_plan.entering)
    return table.rewrite(_rebalance_by_load_date(merged), partitions=partitions)


def with_load_actions(latest_records: DataFrame, load_time: datetime) -> DataFrame:
    """Label each row with the given load's merge `action`: 'inserted', 'updated' or 'kept'."""
    is_from_load = col("ingestion_timestamp") == time_literal(load_time)
    action = coalesce(when(is_from_load, col("last_change")), lit("kept"))
    return latest_records.select(*BRONZE_SCHEMA, action.alias("action"))


def _rebalance_by_load_date(df: DataFrame) -> DataFrame:
    with_load_date = df.withColumn(_LOAD_DATE, to_date("ingestion_timestamp"))
    return with_load_date.hint("rebalance", _LOAD_DATE)
