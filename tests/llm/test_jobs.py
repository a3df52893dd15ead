"""Tests for broadcast joins on a job's intermediate tables."""

import pytest
from pyspark.sql import DataFrame

from salestrata.llm.support import jobs
from salestrata.operators.joins import lookup
from salestrata.operators.skew import get_broadcast_threshold
from tests.support import physical_plan


def plain_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(table, keys)


def is_broadcast(spark, join, num_rows: int) -> bool:
    plans = []

    @jobs.stored_result
    def job(rows: DataFrame) -> DataFrame:
        joined_df = join(jobs.store(rows.select("key")), jobs.store(rows), ["key"])
        plans.append(physical_plan(joined_df))
        return joined_df

    result_df = job(spark.range(num_rows).selectExpr("xxhash64(id) AS key", "id"))
    assert (
        result_df.filter("key = xxhash64(id)").count() == result_df.count() == num_rows
    )
    return "Broadcast" in plans[0]


@pytest.mark.parametrize("join", [plain_join, lookup])
def test_broadcasts_small_files_only_when_row_count_is_low(spark, join):
    assert not is_broadcast(spark, join, 100_000)
    assert is_broadcast(spark, join, 100)


def test_does_not_broadcast_when_disabled_in_session(spark, as_if_large):
    assert not is_broadcast(spark, plain_join, 100)


def test_failed_job_restores_session_broadcast_threshold(spark):
    @jobs.stored_result
    def job(rows: DataFrame) -> DataFrame:
        raise ValueError("no result")

    original_threshold = get_broadcast_threshold(spark)
    with pytest.raises(ValueError, match="no result"):
        job(spark.range(1))
    assert (
        get_broadcast_threshold(spark) == original_threshold > jobs.MAX_BROADCAST_BYTES
    )
