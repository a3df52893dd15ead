"""Apply the location change feed to the SCD Type 2 customer dimension.

A batch is merged in three steps: `classify_updates` determines each customer's outcome,
`stage_changes` builds the source for a single keyed merge, and `apply_staged_changes` runs it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from salestrata.functions.times import parse_time, time_literal
from salestrata.layers import customers
from salestrata.operators.joins import anti_join, lookup
from salestrata.operators.merge import merge
from salestrata.operators.picking import first_per_key
from salestrata.schemas import CUSTOMER_VERSIONS_SCHEMA
from salestrata.sources.tables import CommitMarkers, Table

LAST_LOAD_MARKER = "last update load"

_APPLIED_OUTCOMES = ("new", "changed")


def with_new_customers(
    updates_df: DataFrame,
    batch_df: DataFrame,
    versions_df: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Extend the upstream feed with an update for each batch customer not yet in the dimension."""
    sales_df = batch_df.filter(col("customer_id").isNotNull())
    sales_df = sales_df.withColumn("txn_timestamp", parse_time(col("txn_timestamp")))
    existing_ids_df = versions_df.select("customer_id").distinct()
    new_customers_df = anti_join(
        customers.get_latest_locations(sales_df), existing_ids_df, ["customer_id"]
    )
    upstream_df = updates_df.select(
        "customer_id", "customer_location", "update_ts", lit("upstream").alias("origin")
    )
    return upstream_df.unionByName(
        new_customers_df.withColumns(
            {"update_ts": time_literal(load_time), "origin": lit("new_buyer")}
        )
    )


def classify_updates(
    versions_df: DataFrame, updates_df: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Return each customer's latest update in the batch with its merge `outcome`.

    stale          an existing version starts at or after the update
    new            there is no current version, so one is inserted
    same           the location matches the current version
    null_location  exactly one of the locations is null; treated as changed with `null_safe`
    changed        the current versions are closed and a new one is inserted
    """
    outcome = _classify_update(
        struct("customer_location", "update_ts"), col("standing"), null_safe
    )
    return (
        _get_latest_updates(updates_df, ["customer_id"])
        .join(_get_customer_states(versions_df, updates_df), "customer_id", "left")
        .select(
            "customer_id",
            col("customer_location").alias("new_location"),
            "update_ts",
            col("standing.current.customer_location").alias("current_location"),
            outcome.alias("outcome"),
        )
    )


def stage_changes(classified_df: DataFrame) -> DataFrame:
    """Build the source for a single keyed merge that closes old versions and inserts new ones.

    A changed customer appears twice: with their ID as `merge_key`, to match the versions to close,
    and with a null key, which matches nothing and is inserted.
    """
    new_versions_df = classified_df.filter(
        col("outcome").isin(*_APPLIED_OUTCOMES)
    ).select(
        "customer_id",
        col("new_location").alias("customer_location"),
        "update_ts",
        *customers.version_end_columns(),
        lit(True).alias("is_first"),
        (col("outcome") == "changed").alias("has_current"),
    )
    return _to_merge_source(new_versions_df)


def apply_staged_changes(versions_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the dimension with staged changes merged in. Closed versions never match."""
    return merge(
        versions_df,
        staged_df,
        target_key=when(col("is_current"), col("customer_id")),
        source_key=col("merge_key"),
        update={"valid_to": col("source.update_ts"), "is_current": lit(False)},
        insert={name: col("source")[name] for name in CUSTOMER_VERSIONS_SCHEMA},
    )


def merge_batch(
    table: Table,
    updates_df: DataFrame,
    null_safe: bool = False,
    marks: CommitMarkers | None = None,
) -> Table:
    """Idempotently merge updates into the dimension table as one batch."""
    return _write_staged_changes(
        table,
        stage_changes(classify_updates(table.read(), updates_df, null_safe)),
        marks or {},
    )


def replay_loads(
    table: Table,
    updates_df: DataFrame,
    null_safe: bool = False,
    loads_per_pass: int = 10_000,
) -> Table:
    """Merge a backlog as if its loads were applied sequentially, oldest first.

    Each pass over the dimension processes multiple loads. The last applied load time is committed
    with the rows as a high-water mark, and loads up to it are skipped, so an interrupted replay is
    safe to restart. `update_feed.replay` also identifies skipped loads that were never merged.
    """
    ingestion_ts = col("ingestion_timestamp")
    while True:
        watermark = table.marks.get(LAST_LOAD_MARKER)
        pending_df = updates_df
        if watermark is not None:
            pending_df = updates_df.filter(
                ingestion_ts > time_literal(datetime.fromisoformat(watermark))
            )
        next_loads_df = (
            pending_df.select(ingestion_ts)
            .distinct()
            .orderBy(ingestion_ts)
            .limit(loads_per_pass)
        )
        load_count, last_load_time = next_loads_df.agg(
            count("*"), F.max(ingestion_ts)
        ).first()
        if load_count:
            batch_df = pending_df.filter(ingestion_ts <= time_literal(last_load_time))
            staged_df = _stage_loads(table.read(), batch_df, null_safe)
            _write_staged_changes(
                table, staged_df, {LAST_LOAD_MARKER: last_load_time.isoformat()}
            )
        if load_count < loads_per_pass:
            return table


def repair_history(table: Table, updates_df: DataFrame) -> Table:
    """Rebuild the updated customers' history in effective-time order.

    Late-arriving and backdated updates are inserted chronologically. On equal timestamps, an update
    takes precedence over a stored version, and ties between updates resolve to the location that
    sorts first. Updates with a null location are ignored.
    """
    valid_updates_df = updates_df.filter(col("customer_location").isNotNull())
    affected_df = valid_updates_df.select(
        "customer_id", lit(True).alias("affected")
    ).distinct()
    versions_df = lookup(table.read(), affected_df, ["customer_id"])

    def to_observations(
        df: DataFrame, timestamp_col: str, precedence: int
    ) -> DataFrame:
        candidate = struct(lit(precedence).alias("precedence"), "customer_location")
        return df.select(
            "customer_id",
            col(timestamp_col).alias("valid_from"),
            candidate.alias("claim"),
        )

    resolved_df = (
        to_observations(valid_updates_df, "update_ts", precedence=1)
        .union(
            to_observations(versions_df.filter("affected"), "valid_from", precedence=2)
        )
        .groupBy("customer_id", "valid_from")
        .agg(F.min("claim")["customer_location"].alias("customer_location"))
    )
    unchanged_df = versions_df.filter(col("affected").isNull()).drop("affected")
    return table.rewrite(
        unchanged_df.unionByName(
            customers.build_versions_from_observations(resolved_df)
        )
    )


def _write_staged_changes(
    table: Table, staged_df: DataFrame, marks: CommitMarkers
) -> Table:
    """Rewrite the current versions and append newly closed ones to the history as new files."""
    if not table.partition_by:
        return customers.store(
            table,
            apply_staged_changes(table.read(), staged_df),
            {**table.marks, **marks},
        )
    merged_df = apply_staged_changes(table.read_partitions([True]), staged_df)
    return table.rewrite(merged_df, partitions=[True], marks=marks)


def _get_latest_updates(updates_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest update per key, breaking ties by location ascending, nulls last."""
    return first_per_key(
        updates_df, keys, [desc("update_ts"), asc_nulls_last("customer_location")]
    )


def _get_customer_states(versions_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each updated customer's latest `valid_from` and current version as `standing`."""
    state = struct(
        F.max("valid_from").alias("latest_start"),
        customers.latest_version_where(col("is_current")).alias("current"),
    )
    return (
        versions_df.groupBy("customer_id")
        .agg(state.alias("standing"))
        .join(updates_df.select("customer_id").distinct(), "customer_id", "left_semi")
    )


def _classify_update(update: Column, state: Column, null_safe: bool) -> Column:
    new_location = update["customer_location"]
    current_location = state["current"]["customer_location"]
    return (
        when(state["latest_start"] >= update["update_ts"], "stale")
        .when(state["current"].isNull(), "new")
        .when(new_location.eqNullSafe(current_location), "same")
        .when(lit(null_safe) | (new_location != current_location), "changed")
        .otherwise("null_location")
    )


def _stage_loads(
    versions_df: DataFrame, updates_df: DataFrame, null_safe: bool
) -> DataFrame:
    """Stage changes from multiple loads at once.

    Whether an update applies depends on those applied before it, so each customer's updates are
    reduced in load order. Updates are first deduplicated to one per customer and load.
    """

    def append_if_applicable(acc: Column, update: Column) -> Column:
        last_applied = try_element_at(acc, lit(-1))
        state = when(last_applied.isNull(), col("standing")).otherwise(
            _state_after_update(last_applied)
        )
        should_apply = _classify_update(update, state, null_safe).isin(
            *_APPLIED_OUTCOMES
        )
        return when(should_apply, array_append(acc, update)).otherwise(acc)

    sorted_updates = sort_array(
        collect_list(struct("ingestion_timestamp", "update_ts", "customer_location"))
    )
    applied_df = (
        _get_latest_updates(updates_df, ["customer_id", "ingestion_timestamp"])
        .groupBy("customer_id")
        .agg(sorted_updates.alias("offered"))
        .join(_get_customer_states(versions_df, updates_df), "customer_id", "left")
        .withColumn(
            "applied",
            aggregate("offered", F.slice("offered", 1, 0), append_if_applicable),
        )
    )
    new_versions_df = applied_df.select(
        "*", posexplode("applied").alias("place", "update")
    ).select(
        "customer_id",
        "update.customer_location",
        "update.update_ts",
        *customers.version_end_columns(get("applied", col("place") + 1)["update_ts"]),
        (col("place") == 0).alias("is_first"),
        col("standing.current").isNotNull().alias("has_current"),
    )
    return _to_merge_source(new_versions_df)


def _state_after_update(update: Column) -> Column:
    valid_from = update["update_ts"]
    current_version = struct(
        valid_from.alias("valid_from"),
        update["customer_location"].alias("customer_location"),
    )
    return struct(valid_from.alias("latest_start"), current_version.alias("current"))


def _to_merge_source(new_versions_df: DataFrame) -> DataFrame:
    """Assign merge keys. Only a customer's first new version can close existing versions."""
    customer_id = col("customer_id")
    null_key = lit(None)
    merge_keys = (
        when(~col("is_first"), array(null_key))
        .when(col("has_current"), array(customer_id, null_key))
        .otherwise(array(customer_id))
    )
    return new_versions_df.select(
        explode(merge_keys).alias("merge_key"),
        "customer_id",
        "customer_location",
        "update_ts",
        col("update_ts").alias("valid_from"),
        "valid_to",
        "is_current",
        when(col("has_current"), customer_id).alias("dim_customer_id"),
    )
