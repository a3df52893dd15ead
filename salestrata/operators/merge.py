"""Upsert by key: update matched target rows and insert unmatched source rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from salestrata.operators.joins import lookup
from salestrata.operators.stored_keys import find_existing_keys
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import PartitionValue, Table


class AmbiguousMergeError(ValueError):
    """Raised when duplicate source keys would make the merge result depend on row order."""


@dataclass(frozen=True)
class RowChanges:
    """Rows to delete (`leaving`) and insert (`entering`) in a table with a unique `key`."""

    key: str
    leaving: DataFrame
    entering: DataFrame

    def staying_rows(
        self, table: Table
    ) -> tuple[set[PartitionValue] | None, DataFrame]:
        """Return the partitions that must be rewritten due to deletes, and their retained rows."""
        partitions = _collect_partition_values(self.leaving, table)
        existing_df = table.read_partitions(partitions)
        return partitions, existing_df.join(
            self.leaving.select(self.key), self.key, "left_anti"
        )


def plan_merge(
    table: Table,
    source_df: DataFrame,
    key: str,
    *,
    update: Mapping[str, Column],
    insert: Mapping[str, Column] | None = None,
    update_when: Column | None = None,
) -> RowChanges:
    """Compute the changes `merge` would make to a table. Without `insert`, new keys are ignored.

    Only partitions containing a source key are read, and only their matching rows are merged.
    """
    source_df = materialize(source_df)
    keys_df = source_df.select(key)
    candidates_df = table.read_partitions(
        _collect_partition_values(find_existing_keys(table, keys_df), table)
    )
    matched_df = materialize(candidates_df.join(keys_df, key, "left_semi"))
    before_df = matched_df.select(table.columns)
    after_df = merge(
        before_df,
        source_df,
        target_key=col(key),
        source_key=col(key),
        update=update,
        insert=insert or {},
        update_when=update_when,
    )
    upserts_df = materialize(after_df.filter(col(key).isNotNull()).exceptAll(before_df))
    return RowChanges(
        key, matched_df.join(upserts_df.select(key), key, "left_semi"), upserts_df
    )


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    *,
    target_key: Column,
    source_key: Column,
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    update_when: Column | None = None,
) -> DataFrame:
    """Upsert the source into the target and return the result with the target's schema.

    Rows match when their keys are equal; null keys never match. Matched target rows are updated
    with the values in `update` if `update_when` holds. Unmatched source rows are inserted with the
    values in `insert`, and nulls elsewhere. All three arguments reference columns as
    `target.<column>` and `source.<column>`.

    The source is materialized up front. Duplicate source keys raise `AmbiguousMergeError`.
    """
    keyed_target_df = target_df.select(
        target_key.alias("key"), struct(*target_df.columns).alias("target")
    )
    keyed_source_df = materialize(
        source_df.select(
            source_key.alias("key"), struct(*source_df.columns).alias("source")
        )
    )
    _validate_unique_keys(keyed_source_df.filter(col("key").isNotNull()))

    should_update = col("source").isNotNull()
    if update_when is not None:
        should_update &= update_when

    def merge_column(name: str, dtype: str) -> Column:
        value = when(col("target").isNull(), insert.get(name, lit(None)).cast(dtype))
        if name in update:
            value = value.when(should_update, update[name].cast(dtype))
        return value.otherwise(col("target")[name]).alias(name)

    joined_df = lookup(
        keyed_target_df, keyed_source_df, ["key"], "full", many_null_keys=True
    )
    return joined_df.select(
        *[merge_column(name, dtype) for name, dtype in target_df.dtypes]
    )


def _collect_partition_values(
    df: DataFrame, table: Table
) -> set[PartitionValue] | None:
    if not table.partition_by:
        return None
    return {row[0] for row in df.select(table.partition_by).distinct().collect()}


def _validate_unique_keys(keyed_df: DataFrame) -> None:
    duplicate = keyed_df.groupBy("key").count().filter(col("count") > 1).first()
    if duplicate:
        raise AmbiguousMergeError(
            f"the source has {duplicate['count']} rows for key {duplicate.key!r}"
        )
