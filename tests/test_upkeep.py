"""Tests that compaction and clustering preserve all rows and enable file skipping."""

from collections import Counter
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, spark_partition_id

from salestrata.functions.curves import hilbert_value
from salestrata.layers import facts, upkeep
from salestrata.operators import layout
from salestrata.plans import common, files
from salestrata.reports import file_skipping
from salestrata.schemas import REPORT_FILTERS_SCHEMA
from tests.awkward_tables import write_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_statement,
    assert_same_rows,
    file_states,
    run_statement,
    with_crash_on_write,
)

BUSY_DAY = date(2024, 1, 1)
QUIET_DAY = date(2024, 1, 2)


@pytest.fixture
def fact(spark, warehouse):
    """Create a skewed fact table with four files per date partition.

    One date holds nearly all rows, and one customer accounts for a third of them.
    """
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        f"CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN DATE '{QUIET_DAY}' ELSE DATE '{BUSY_DAY}' END"
        " AS sales_date",
        "IF(id % 3 = 0, 7, nullif(pmod(xxhash64(id), 2000), 0) * 1000003) AS customer_id",
        "pmod(xxhash64(id, 1), 5000) AS product_id",
        "id AS total_quantity",
        "id / 7 AS total_revenue",
    )
    return warehouse.table(facts.TABLE).replace(df, partition_by="sales_date")


def files_per_date(table) -> dict:
    return dict(
        upkeep.get_partition_file_stats(table).select("sales_date", "files").collect()
    )


def mean_files_read(rows: list, id_column: str, file_column: str) -> float:
    """Return the mean number of files read per ID lookup, based on per-file min/max values."""
    ids_by_file = {}
    for row in rows:
        if row[id_column] is not None:
            ids_by_file.setdefault(row[file_column], set()).add(row[id_column])
    ranges = [(min(ids), max(ids)) for ids in ids_by_file.values()]
    return mean(
        sum(low <= value <= high for low, high in ranges)
        for value in set.union(*ids_by_file.values())
    )


def test_compaction_coalesces_small_partitions_and_clusters_large_ones_by_both_ids(
    fact,
):
    original_df = fact.read()
    upkeep.compact_partitions(fact, target_file_bytes=45_000)
    assert_same_rows(fact.read(), original_df)
    file_counts = files_per_date(fact)
    assert file_counts[None] == file_counts[QUIET_DAY] == 1
    assert file_counts[BUSY_DAY] > 10

    rows = (
        fact.read_partitions([BUSY_DAY]).withColumn("file", input_file_name()).collect()
    )
    assert (
        max(Counter(row.file for row in rows).values())
        < 2 * len(rows) / file_counts[BUSY_DAY]
    )
    for column in upkeep.CLUSTER_COLUMNS:
        assert mean_files_read(rows, column, "file") < file_counts[BUSY_DAY] / 2


def test_recompacts_only_partitions_with_enough_new_files(fact):
    compacted_files = file_states(upkeep.compact_partitions(fact))
    assert file_states(upkeep.compact_partitions(fact)) == compacted_files

    for days in ([None, QUIET_DAY], [None]):
        fact.append(fact.read_partitions(days).coalesce(1))
    dated_files = {
        state for state in file_states(fact) if "sales_date=2024" in state[0]
    }
    original_df = fact.read()
    upkeep.compact_partitions(fact, min_new_files=2)
    assert files_per_date(fact) == {None: 1, QUIET_DAY: 2, BUSY_DAY: 1}
    assert dated_files < file_states(fact)
    assert_same_rows(fact.read(), original_df)


def test_optimizing_fact_table_preserves_totals(spark, awkward_dir):
    rows = files.fact_sales_optimize(spark, awkward_dir).collect()
    by_date = common.fact(spark, awkward_dir).groupBy("sales_date")
    assert_same_rows(
        [row[:4] for row in rows], by_date.agg(count("*"), *facts.sum_measures())
    )
    assert max(row.files_before for row in rows) > 1
    assert {row.files_after for row in rows} == {1}


def test_compaction_report_distinguishes_compacted_and_skipped_partitions(
    spark, awkward_dir
):
    last_compaction = datetime(2024, 7, 14)
    rows = files.compact_due_partitions(
        spark, awkward_dir, last_compaction=last_compaction
    ).collect()
    expected_dates = (
        run_statement("fact_with_delivery", awkward_dir)["sales_date"]
        .unique()
        .to_pylist()
    )
    assert Counter(row.sales_date for row in rows) == Counter(expected_dates)
    compacted, skipped = (
        [row for row in rows if row.compacted == flag] for flag in (True, False)
    )
    assert compacted and all(
        row.files_before > row.files_after == 1 for row in compacted
    )
    assert skipped and all(row.bytes_before == row.bytes_after for row in skipped)


def test_optimized_silver_skips_most_files_when_filtering_on_either_id(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    optimized_df = files.silver_optimize(spark, data_dir, files=16)
    assert_matches_statement(optimized_df.drop("file_no"), "silver_build", data_dir)
    rows = optimized_df.collect()
    rows_per_file = Counter(row.file_no for row in rows)
    assert sorted(rows_per_file) == list(range(16))
    assert max(rows_per_file.values()) < len(rows) / 8
    for column in upkeep.CLUSTER_COLUMNS:
        assert mean_files_read(rows, column, "file_no") < 7


def test_optimized_silver_preserves_edge_case_rows(spark, awkward_dir):
    optimized_df = files.silver_optimize(spark, awkward_dir, files=4)
    assert_matches_statement(optimized_df.drop("file_no"), "silver_build", awkward_dir)
    assert {row.file_no for row in optimized_df.collect()} == set(range(4))


def test_failed_compaction_leaves_table_unchanged(warehouse, fact):
    original_files = file_states(fact)
    with pytest.raises(SimulatedCrash):
        upkeep.compact_partitions(
            with_crash_on_write(warehouse, lambda event: True).table(facts.TABLE)
        )
    assert file_states(warehouse.table(facts.TABLE)) == original_files


def test_scan_cost_estimates_match_brute_force_check(
    spark, warehouse, frame, awkward, awkward_dir
):
    unclustered_df = common.fact(spark, awkward_dir).repartition(9, "customer_id")
    table = warehouse.table(facts.TABLE).replace(
        unclustered_df, partition_by="sales_date"
    )
    file_stats_df = file_skipping.read_file_stats(table)

    by_file = table.read().groupBy(
        "sales_date", "_metadata.file_size", "_metadata.file_name"
    )
    scanned_stats_df = by_file.agg(
        *[
            agg_fn(column)
            for column in upkeep.CLUSTER_COLUMNS
            for agg_fn in (F.min, F.max)
        ]
    )
    assert_same_rows(file_stats_df, scanned_stats_df.drop("file_name"))

    def may_match(filter_value, low, high) -> bool:
        return filter_value is None or (low is not None and low <= filter_value <= high)

    file_stats, expected = file_stats_df.collect(), []
    for filter_id, start, end, customer, product in awkward["report_filters"]:
        matching_file_sizes = [
            file.bytes
            for file in file_stats
            if may_match(start, file.sales_date and date.min, file.sales_date)
            and may_match(end, file.sales_date, date.max)
            and may_match(customer, file.least_customer, file.greatest_customer)
            and may_match(product, file.least_product, file.greatest_product)
        ]
        expected.append((filter_id, len(matching_file_sizes), sum(matching_file_sizes)))
    filters_df = frame(awkward["report_filters"], REPORT_FILTERS_SCHEMA)
    assert_same_rows(
        file_skipping.estimate_scan_costs({"now": file_stats_df}, filters_df), expected
    )


def test_compaction_reduces_files_read_by_dashboards(spark, awkward, awkward_dir):
    rows = files.file_skipping_report(spark, awkward_dir).collect()
    assert len(rows) == len(awkward["report_filters"])
    assert (
        0 < sum(row.files_after for row in rows) < sum(row.files_before for row in rows)
    )


def test_clustering_lets_dashboards_skip_most_of_a_large_partition(spark, tmp_path):
    sales = [
        (
            str(n),
            n % 211,
            n % 199,
            "2024/01/01",
            1,
            1.0 + n,
            "Ohio",
            datetime(2024, 1, 2),
        )
        for n in range(30_000)
    ]
    filters = [
        (n, BUSY_DAY, BUSY_DAY, *[(n, None), (None, n)][n % 2]) for n in range(199)
    ]
    filters.append((-1, None, None, None, None))
    data_dir = write_tables(tmp_path, landed_transactions=sales, report_filters=filters)
    report_df = files.file_skipping_report(spark, data_dir, target_file_bytes=8000)
    full_scan, *rows = sorted(report_df.collect())
    assert full_scan.files_after >= 16
    for point_lookups in (rows[::2], rows[1::2]):
        assert all(row.bytes_before == full_scan.bytes_before for row in point_lookups)
        assert (
            mean(row.bytes_after for row in point_lookups) < 0.4 * full_scan.bytes_after
        )


def test_large_initial_write_needs_no_compaction(fact, monkeypatch):
    monkeypatch.setattr(upkeep, "TARGET_FILE_BYTES", 45_000)
    original_df = fact.read()
    fact.rewrite(
        upkeep.clustered(original_df, "sales_date", like=original_df), clustered=True
    )
    assert_same_rows(fact.read(), original_df)
    rows = (
        fact.read_partitions([BUSY_DAY]).withColumn("file", input_file_name()).collect()
    )
    file_count = files_per_date(fact)[BUSY_DAY]
    assert fact.files().agg(F.max("length")).first()[0] < 2 * upkeep.TARGET_FILE_BYTES
    assert all(
        mean_files_read(rows, column, "file") < file_count / 2
        for column in upkeep.CLUSTER_COLUMNS
    )


def test_clustering_splits_skewed_grid_cell_by_id(spark):
    ids_df = spark.range(8000).selectExpr("id AS customer_id", "1 AS product_id")
    single_cell_df = spark.range(1).selectExpr("-1 AS customer_id", "1 AS product_id")
    clustered_df = layout.cluster(
        ids_df, upkeep.CLUSTER_COLUMNS, files=8, like=single_cell_df
    )
    rows = clustered_df.withColumn("file", spark_partition_id()).collect()
    assert len({row.file for row in rows}) == 8
    assert mean_files_read(rows, "customer_id", "file") == 1


def test_bucket_count_scales_with_file_count_and_hilbert_curve_stays_continuous(spark):
    assert [
        layout.bucket_count_for_files(file_count) for file_count in (16, 800_000, 10**7)
    ] == [256, 4096, 65_536]
    subgrid_df = spark.range(512 * 512).selectExpr(
        "int(id % 512) AS x", "int(id DIV 512) AS y"
    )
    indexed_df = subgrid_df.withColumn(
        "position", hilbert_value(col("x"), col("y"), 4096)
    )
    deltas = indexed_df.toPandas().sort_values("position").diff().abs()[1:]
    assert (deltas.position == 1).all() and (deltas.x + deltas.y == 1).all()


def test_compacts_accumulated_small_clustered_files(fact):
    upkeep.compact_partitions(fact)
    single_row_df = fact.read_partitions([QUIET_DAY]).limit(1)
    for _ in range(16):
        fact.append(single_row_df, clustered=True)
    assert files_per_date(upkeep.compact_partitions(fact)) == {
        None: 1,
        QUIET_DAY: 1,
        BUSY_DAY: 1,
    }
