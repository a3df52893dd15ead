"""Test that table writes are atomic."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from salestrata.schemas import SchemaMismatchError
from salestrata.sources.csv_export import csv_export_table
from salestrata.sources.inputs import read_with_schema_check
from salestrata.sources.scratch import materialize, scratch_scope
from salestrata.sources.tables import ConcurrentWriteError
from tests.awkward_tables import LOCATIONS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    with_task_failure,
    file_states,
    with_crash_on_write,
)

SALES_SCHEMA = {"day": "date", "units": "int"}
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
ROWS = [(MONDAY, 1), (TUESDAY, 2), (None, 3)]


@pytest.fixture
def table(warehouse, frame):
    return warehouse.table("sales").replace(
        frame(ROWS, SALES_SCHEMA), partition_by="day"
    )


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("sales").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.table("sales").read()


def test_append_preserves_existing_files(warehouse, table, frame):
    files_before = file_states(table)
    table.append(frame(ROWS, SALES_SCHEMA).select("units", "day"))
    assert files_before < file_states(table)
    assert_same_rows(warehouse.table("sales").read(), ROWS * 2)


@pytest.mark.parametrize(
    "columns", [["day"], ["*", "1 AS extra"], ["day", "bigint(units) units"]]
)
def test_append_rejects_schema_mismatch(table, columns):
    with pytest.raises(SchemaMismatchError):
        table.append(table.read().selectExpr(*columns))


def test_replace_supports_self_overwrite_with_new_schema(warehouse, table):
    table.replace(table.read().selectExpr("string(units) AS label"))
    reopened = warehouse.table("sales")
    assert reopened.read().dtypes == [("label", "string")]
    assert_same_rows(reopened.read(), [("1",), ("2",), ("3",)])


def test_partition_rewrite_preserves_other_partitions(table, frame):
    monday_files = {state for state in file_states(table) if "2024-01-01" in state[0]}
    table.rewrite(frame([(None, 9)], SALES_SCHEMA), partitions=[None, TUESDAY])
    assert monday_files < file_states(table)
    assert_same_rows(table.read(), [(MONDAY, 1), (None, 9)])
    assert_same_rows(table.read_partitions([None, TUESDAY]), [(None, 9)])


@pytest.mark.parametrize("change", ["replace", "append", "rewrite"])
def test_failed_write_leaves_table_unchanged(warehouse, table, change):
    with pytest.raises(Exception, match="lost disk"):
        getattr(table, change)(with_task_failure(table.read()))
    assert_same_rows(warehouse.table("sales").read(), ROWS)


def test_rows_and_marks_are_published_atomically(warehouse, table):
    crashing_table = with_crash_on_write(
        warehouse, lambda event: not event.published
    ).table("sales")
    with pytest.raises(SimulatedCrash):
        crashing_table.append(table.read(), marks={"load": "1"})
    assert not warehouse.table("sales").has({"load": "1"})
    assert_same_rows(warehouse.table("sales").read(), ROWS)


def test_task_retry_does_not_duplicate_rows(spark, warehouse):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    df = spark.range(0, 100, 1, 2).mapInArrow(fail_at_end_of_first_attempt, "id bigint")
    assert_same_rows(warehouse.table("ids").replace(df).read(), spark.range(100))


def test_reads_have_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    table.replace(frame([], SALES_SCHEMA), partition_by="day")
    assert_same_rows(snapshot_df, ROWS)
    assert table.read().count() == table.files().count() == 0


def test_concurrent_write_is_rejected(warehouse, table):
    stale_table = warehouse.table("sales")
    table.append(table.read())
    with pytest.raises(ConcurrentWriteError):
        stale_table.append(stale_table.read())
    assert_same_rows(warehouse.table("sales").read(), ROWS * 2)


def test_superseded_folders_contain_exactly_the_unreferenced_files(table, frame):
    table.rewrite(table.read())
    table.rewrite(frame([(MONDAY, 5)], SALES_SCHEMA), partitions=[MONDAY])

    def list_parquet_files(*folders: str) -> set[Path]:
        return {path for folder in folders for path in Path(folder).rglob("*.parquet")}

    unreferenced_files = list_parquet_files(table.location) - list_parquet_files(
        *table.folders()
    )
    assert len(unreferenced_files) == 4
    assert list_parquet_files(*table.superseded_folders()) == unreferenced_files


def test_external_files_are_validated_against_declared_schema(spark, frame, tmp_path):
    path = str(tmp_path / "delivery")
    frame(ROWS, SALES_SCHEMA).write.parquet(path)
    assert_same_rows(read_with_schema_check(spark, path, SALES_SCHEMA), ROWS)
    frame(ROWS, SALES_SCHEMA).selectExpr("*", "1 AS extra").write.mode(
        "append"
    ).parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_with_schema_check(spark, path, SALES_SCHEMA)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in path for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_files = materialize(outer_df).inputFiles()
    assert inner_files and not any(
        Path(urlparse(path).path).exists() for path in inner_files
    )
    assert outer_df.count() == 3


def test_csv_export_round_trips_special_characters(spark, frame, tmp_path):
    texts = [*LOCATIONS, "\x00", "﻿marked", "\\N", '"', ",", "\n", "text", '\\"']
    rows = [(text, text) for text in texts]
    export = csv_export_table(spark, str(tmp_path / "export"))
    export.replace(frame(rows, {"text": "string", "again": "string"}))
    assert_same_rows(export.read(), rows)
    files = list(Path(export.folders()[0]).glob("*.csv"))
    assert files and all(path.read_text().startswith("text,again\n") for path in files)
