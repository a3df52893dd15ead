"""Joins that avoid broadcasting large inputs or sending a skewed key to a single task."""

import operator
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from salestrata.operators.skew import (
    find_skewed_keys,
    is_broadcastable,
    key_struct,
    materialize_if_derived,
    materialize_if_large,
)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def join_null_safe(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join two aggregates, each with one row per key, using null-safe equality."""
    renamed_df = right_df.withColumnRenamed(key, "_other")
    return left_df.join(renamed_df, col(key).eqNullSafe(col("_other"))).drop("_other")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "full"] = "left",
    many_null_keys: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table`, which must have at most one row per key.

    A small table is broadcast to avoid shuffling `rows`. Otherwise, an initial pass over the join
    keys detects skewed values, including null, and the join is salted for them. With
    `many_null_keys`, rows with a null key bypass the shuffle, since they cannot match.
    """
    keys = list(keys)
    table = materialize_if_large(table)
    if is_broadcastable(table):
        return _broadcast_join(rows, table, keys, how)
    rows = materialize_if_derived(rows)
    if many_null_keys and how != "inner":
        joined_df = _salted_join(rows.filter(all_not_null(keys)), table, keys, how)
        return union_by_name([joined_df, rows.filter(~all_not_null(keys))])
    return _salted_join(rows, table, keys, how)


def anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`. Keys must be unique on both sides.

    A plain anti join shuffles every existing key. If the keys of `rows` are small enough, they are
    broadcast to find the matches instead, so the existing keys are only scanned.
    """
    keys = list(keys)
    existing_keys_df = existing_df.select(keys)
    if not is_broadcastable(existing_keys_df) and is_broadcastable(rows.select(keys)):
        existing_keys_df = broadcast(
            existing_keys_df.join(broadcast(rows.select(keys)), keys, "left_semi")
        )
    return rows.join(existing_keys_df, keys, "left_anti").select(rows.columns)


def _broadcast_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if how != "full":
        return rows.join(broadcast(table), keys, how)
    unmatched_df = anti_join(table, rows.select(keys).distinct(), keys)
    return union_by_name([rows.join(broadcast(table), keys, "left"), unmatched_df])


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    skewed_keys_df = find_skewed_keys(rows, keys)
    if skewed_keys_df.isEmpty():
        return rows.join(table, keys, how)

    def with_salt(df: DataFrame, salt: Column, *flags: Column) -> DataFrame:
        keyed_df = df.withColumn("_key", key_struct(keys)).join(
            broadcast(skewed_keys_df), "_key", "left"
        )
        return keyed_df.select(*df.columns, salt.alias("_salt"), *flags)

    # Salt by partition ID: unlike a hash, it can separate identical rows, and unlike a random
    # number, it is stable across task retries.
    num_slices = coalesce("_slices", lit(1))
    salted_df = with_salt(
        rows, pmod(spark_partition_id(), num_slices), lit(True).alias("_is_row")
    )
    # A skewed key always has matching rows, so unmatched replicas of its lookup row can be dropped.
    is_replica = col("_slices").isNotNull() & all_not_null(keys)
    salts = explode(sequence(lit(0), when(is_replica, num_slices - 1).otherwise(0)))
    joined_df = salted_df.join(
        with_salt(table, salts, is_replica.alias("_is_copy")), [*keys, "_salt"], how
    )
    return joined_df.filter(col("_is_row") | ~col("_is_copy")).drop(
        "_salt", "_is_row", "_is_copy"
    )
