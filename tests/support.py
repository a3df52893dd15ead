"""Helpers for comparing results, inspecting query plans and files, and injecting failures."""

import io
import math
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    monotonically_increasing_id,
    spark_partition_id,
)

from salestrata.plans.statements import load_statement
from salestrata.session import session_settings
from salestrata.sources.inputs import INPUT_SCHEMAS, input_path
from salestrata.sources.tables import Table, Warehouse, WriteEvent


def run_statement(name: str, data_dir: Path | str) -> pa.Table:
    """Run a plan's SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(input_path(str(data_dir), table)).create_view(table)
        return conn.sql(load_statement(name)).to_arrow_table()


def assert_matches_statement(
    result_df: DataFrame, name: str, data_dir: Path | str
) -> None:
    actual = result_df.toArrow()
    expected = run_statement(name, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_tuples(actual), _tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return `df` with a filter that fails every task that processes a row."""
    return df.filter(
        assert_true(monotonically_increasing_id() < 0, "lost disk").isNull()
    )


def file_states(table: Table) -> set[tuple]:
    """Return the path, size and modification time of each data file."""
    return set(
        map(tuple, table.files().select("path", "length", "modificationTime").collect())
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, with AQE disabled."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[-1] for row in df.select("*", spark_partition_id()).collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def with_crash_on_write(
    warehouse: Warehouse, should_crash: Callable[[WriteEvent], bool]
) -> Warehouse:
    """Return a handle to the warehouse that crashes on the first write matching `should_crash`."""

    def on_write(event: WriteEvent) -> None:
        if should_crash(event):
            raise SimulatedCrash

    return Warehouse(warehouse.spark, warehouse.location, on_write, warehouse.database)


def _tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _same_value(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.4f}" for value in row if isinstance(value, float)
    ]
