"""Tables above the broadcast threshold are refreshed without unnecessary shuffles or writes."""

import re
from datetime import datetime
from hashlib import md5
from pathlib import Path

import pytest

from salestrata.layers import bronze, customers, facts, nightly, silver, upkeep
from salestrata.operators import layout
from salestrata.operators.key_filter import (
    BloomFilter,
    split_duplicate_candidates,
    bloom_anti_join,
)
from salestrata.operators.skew import estimated_bytes
from salestrata.operators.stored_keys import find_existing_keys
from salestrata.plans import cleaning, common, streams
from salestrata.session import session_settings
from salestrata.sources.scratch import materialize
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    max_partition_fraction,
    physical_plan,
)

NUM_SALES = 6000


def make_sale(number: int, quantity: int = 1) -> tuple:
    transaction_id = md5(str(number).encode()).hexdigest()
    day = f"2024/01/0{number % 3 + 1}"
    price = None if number % 30 == 0 else 1.0 + number % 17
    return transaction_id, number % 211, number % 19, day, quantity, price, "Ohio"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write synthetic sales, with 10% resent in a later load and some in the incoming batch."""
    landed = [(*make_sale(n), datetime(2024, 1, 4 + n % 3)) for n in range(NUM_SALES)]
    landed += [
        (*make_sale(n, 2), datetime(2024, 1, 7)) for n in range(0, NUM_SALES, 10)
    ]
    incoming = [make_sale(n, 3) for n in range(NUM_SALES - 500, NUM_SALES + 500)]
    path = tmp_path_factory.mktemp("sales")
    return write_tables(
        path, landed_transactions=landed, incoming_transactions=incoming
    )


@pytest.fixture(autouse=True)
def room_for_a_filter_only(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        yield


@pytest.fixture
def ranked_rows(monkeypatch) -> list[int]:
    """Record the input row count of each `first_per_key` call."""
    counts = []
    original_first_per_key = silver.first_per_key

    def first_per_key_spy(df, *args):
        counts.append(df.count())
        return original_first_per_key(df, *args)

    monkeypatch.setattr(silver, "first_per_key", first_per_key_spy)
    return counts


def test_merge_ranks_only_duplicate_and_unpriced_sales(spark, folder, ranked_rows):
    merged_df = cleaning.silver_incremental_merge(spark, folder)
    assert_matches_statement(merged_df, "silver_incremental_merge", folder)
    assert max(ranked_rows) < NUM_SALES / 4


@pytest.mark.parametrize("repeated", [0, 10_000, 15_000])
def test_no_duplicate_key_is_missed_at_any_bloom_filter_saturation(spark, repeated):
    df = materialize(
        spark.range(20_000 + repeated).selectExpr("nullif(id % 20000, 0) AS key")
    )
    unique_df, candidates_df = split_duplicate_candidates(df, "key")
    assert_same_rows(unique_df.union(candidates_df), df)
    assert unique_df.filter(f"nvl(key, 0) < {repeated}").isEmpty()
    assert unique_df.isEmpty() == (BloomFilter.of(spark.range(repeated)) is None)


def test_ids_are_compressed_unless_codec_is_overridden(spark, warehouse, folder):
    ids_df = (
        common.read_landed_transactions(spark, folder)
        .select("transaction_id")
        .distinct()
        .coalesce(1)
    )
    table = warehouse.table("ids")
    raw_bytes = 32 * NUM_SALES
    assert estimated_bytes(table.replace(ids_df).read()) < 0.7 * raw_bytes
    assert estimated_bytes(materialize(ids_df)) < 0.7 * raw_bytes
    with session_settings(
        spark, {"spark.sql.parquet.compression.codec": "uncompressed"}
    ):
        assert estimated_bytes(materialize(ids_df)) > raw_bytes


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_totals_count_keys_exactly_and_shuffle_only_duplicates(spark, folder):
    warehouse = common.build_sales_tables(
        common.create_warehouse_with_bronze(spark, folder)
    )
    customers_df = spark.range(3000).selectExpr("nullif(id, 0) AS customer_id")
    warehouse.table(customers.TABLE).replace(customers_df)
    totals_df = nightly.compute_table_totals(warehouse)
    counts = {
        row.table_name: (row.row_count, row.key_count) for row in totals_df.collect()
    }
    assert counts[bronze.TABLE] == (NUM_SALES + NUM_SALES // 10, NUM_SALES)
    assert counts[silver.TABLE] == (NUM_SALES, NUM_SALES)
    assert counts[customers.TABLE] == (3000, 2999)
    assert count_shuffled_rows(totals_df) < NUM_SALES / 4


def test_partition_of_target_file_size_is_sorted_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(upkeep, "estimated_bytes", lambda df: upkeep.TARGET_FILE_BYTES)
    df = spark.range(8000).selectExpr(
        "true AS part", "id AS customer_id", "id % 7 AS product_id"
    )
    assert max_partition_fraction(upkeep.clustered(df, "part", df)) < 1 / 3


def test_clustering_splits_identical_keys_without_shuffling_a_hash_column(spark):
    df = materialize(
        spark.range(8000).selectExpr("id", "1 AS customer_id", "1 AS product_id")
    )
    clustered_df = layout.cluster(df, upkeep.CLUSTER_COLUMNS, files=8)
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)]", physical_plan(clustered_df)
    )
    assert shuffle_column_counts == [str(len([*df.columns, "_position"]))]
    assert max_partition_fraction(clustered_df) < 1 / 4


@pytest.mark.parametrize("file_bytes", [4000, upkeep.TARGET_FILE_BYTES])
def test_fact_is_aggregated_and_clustered_in_one_shuffle(
    spark, folder, monkeypatch, file_bytes
):
    monkeypatch.setattr(upkeep, "TARGET_FILE_BYTES", file_bytes)
    sales_df = materialize(common.sales(spark, folder))
    duplicated_df = sales_df.union(sales_df)
    totals_df = facts.aggregate_and_cluster(duplicated_df)
    assert physical_plan(totals_df).count(") Exchange") == 1
    assert_same_rows(totals_df, facts.aggregate_to_grain(duplicated_df))


def test_skewed_fact_key_is_pre_aggregated_before_shuffle(spark, folder, as_if_large):
    single_sale_df = materialize(common.sales(spark, folder).limit(1))
    skewed_df = materialize(single_sale_df.crossJoin(spark.range(5000)).drop("id"))
    totals_df = facts.aggregate_and_cluster(skewed_df)
    assert [row.total_quantity for row in totals_df.collect()] == [5000]
    assert count_shuffled_rows(totals_df) < 100


def test_stream_ranks_only_duplicate_sales_in_each_batch(spark, folder, ranked_rows):
    fact_df = streams.stream_fact_upsert(spark, folder)
    assert_matches_statement(fact_df, "stream_fact_upsert", folder)
    assert sum(ranked_rows) < NUM_SALES / 4


def test_bloom_anti_join_avoids_shuffling_most_unmatched_rows(spark):
    df = materialize(
        spark.range(10_000).selectExpr("id", "md5(string(nullif(id, 0))) AS key")
    )
    unmatched_df = bloom_anti_join(df, materialize(df.filter("id < 500").select("key")))
    assert_same_rows(unmatched_df, df.filter("id = 0 OR id >= 500"))
    assert count_shuffled_rows(unmatched_df) < 1500


def test_existing_key_lookup_does_not_copy_stored_ids(spark, warehouse, folder):
    table = common.write_silver_table(warehouse, folder)
    existing_df = find_existing_keys(
        table, common.read_pending_delivery(spark, folder).select("transaction_id")
    )
    assert_same_rows(
        existing_df, [make_sale(n)[:1] for n in range(NUM_SALES - 500, NUM_SALES)]
    )
    assert not Path(table.location, "index").exists()
    assert 0 < count_shuffled_rows(existing_df) < NUM_SALES / 3
