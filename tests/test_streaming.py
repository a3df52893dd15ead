"""Test that streaming matches batch results regardless of micro-batch boundaries or crashes."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import to_date

from salestrata.layers import upkeep
from salestrata.plans import common, streams
from salestrata.schemas import BRONZE_SCHEMA
from salestrata.streaming.job import MicroBatch
from salestrata.streaming.landing import BronzeIngest, LateRowRouting
from salestrata.streaming.sales import FactUpsert, HourlyLocationTotals, SilverCleaning
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    with_crash_on_write,
)
from tests.test_transactions import FIRST, SECOND, THIRD, make_landed_sale


def run_with_crashes(make_job, warehouse, batches, source_dir: str):
    """Run a job over the batches, crashing after each published write, and return its result."""
    crash_count = 0
    for batch_index, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{source_dir}/{batch_index}")
        for attempt in count():
            assert attempt < 10, "the job makes no progress"
            job = make_job(
                with_crash_on_write(warehouse, lambda event: event.published)
            )
            try:
                job.start(source_dir).awaitTermination()
                break
            except StreamingQueryException as error:
                assert "raise Stop" in str(error)
                crash_count += 1
    assert crash_count >= len(batches)
    job = make_job(warehouse)
    job.finish()
    return job.result()


def split_by_load_time(df, cutoff_date: str) -> list:
    is_before_cutoff = to_date("ingestion_timestamp") < cutoff_date
    return [df.filter(is_before_cutoff), df.filter(~is_before_cutoff)]


def test_rows_are_ingested_exactly_once_with_micro_batch_timestamp(
    spark, warehouse, awkward_dir, tmp_path
):
    delivery_df = common.read_pending_delivery(spark, awkward_dir)
    bronze_df = run_with_crashes(
        BronzeIngest, warehouse, [delivery_df] * 2, str(tmp_path / "inbox")
    )
    assert_same_rows(
        bronze_df.drop("ingestion_timestamp"), delivery_df.union(delivery_df)
    )
    counts_by_timestamp = dict(
        bronze_df.groupBy("ingestion_timestamp").count().collect()
    )
    assert (
        None not in counts_by_timestamp
        and list(counts_by_timestamp.values()) == [delivery_df.count()] * 2
    )


def test_replayed_delivery_is_fully_ingested_across_micro_batches(
    spark, awkward, awkward_dir
):
    bronze_df = streams.stream_bronze_ingest(spark, awkward_dir, batches=4)
    assert_same_rows(
        bronze_df.drop("ingestion_timestamp"), awkward["incoming_transactions"]
    )
    assert bronze_df.select("ingestion_timestamp").distinct().count() == 4


@pytest.mark.parametrize(
    "name",
    [
        "stream_silver_clean",
        "stream_fact_upsert",
        "stream_hourly_location_totals",
        "stream_late_row_routing",
    ],
)
def test_sales_streams_recover_from_crash_after_each_write(
    spark, warehouse, awkward_dir, tmp_path, name
):
    versions_df = common.read_customer_versions(spark, awkward_dir)
    make_job = {
        "stream_silver_clean": SilverCleaning,
        "stream_fact_upsert": FactUpsert,
        "stream_hourly_location_totals": lambda job_warehouse: HourlyLocationTotals(
            job_warehouse, versions_df
        ),
        "stream_late_row_routing": LateRowRouting,
    }[name]
    batches = split_by_load_time(
        common.read_landed_transactions(spark, awkward_dir), "2024-01-05"
    )
    result_df = run_with_crashes(make_job, warehouse, batches, str(tmp_path / "inbox"))
    assert_matches_statement(result_df, name, awkward_dir)


def test_fact_upsert_compacts_and_reimputes_only_at_configured_interval(
    warehouse, frame
):
    job = FactUpsert(warehouse, settle_every=3)
    batches = [
        [
            make_landed_sale("gap", FIRST, customer=0, price=None),
            make_landed_sale("a", FIRST, price=4.0),
        ],
        [make_landed_sale("b", SECOND, customer=2, price=6.0)],
        [make_landed_sale("c", THIRD, customer=3, price=8.0)],
        [make_landed_sale("later gap", THIRD, customer=0, price=None, quantity=2)],
    ]
    states = []
    for batch_id, rows in enumerate(batches):
        job.apply(frame(rows, BRONZE_SCHEMA), MicroBatch(job.name, batch_id))
        file_count = (
            upkeep.get_partition_file_stats(warehouse.table(job.TABLE)).first().files
        )
        states.append(
            (file_count, job.result().filter("customer_id = 0").first().total_revenue)
        )
    assert states == [(1, None), (2, None), (1, 6.0), (1, 18.0)]


def test_checkpoint_reset_is_detected(warehouse, frame):
    job = SilverCleaning(warehouse)
    job.apply(frame([make_landed_sale("a")], BRONZE_SCHEMA), MicroBatch(job.name, 5))
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        job.apply(
            frame([make_landed_sale("b")], BRONZE_SCHEMA), MicroBatch(job.name, 0)
        )
