"""Point-in-time joins against versions whose validity intervals may overlap or have gaps.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Where versions overlap,
the one with the latest start is active. A range join would compare every event of a key with every
version of it; here the cost scales with the sum of their counts rather than the product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    sort_array,
    struct,
    when,
)

from salestrata.operators.blocks import Blocks, bit_length
from salestrata.operators.joins import lookup, union_by_name
from salestrata.operators.ordering import (
    forward_fill,
    row_number,
    scan_in_order,
    with_tie_breaker,
)
from salestrata.operators.picking import top_k_per_key
from salestrata.operators.skew import materialize_if_derived
from salestrata.sources.scratch import materialize

# Maximum number of versions per key for the history to be searched as an array.
MAX_SHORT_HISTORY_VERSIONS = 64


def point_in_time_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the version of each event's key active at `time_col`, or nulls if none.

    Most keys have a short history, which is joined as an array and searched without sorting events.
    Only events for keys with longer histories are merged with their versions in time order.
    """
    version = struct("valid_from", "valid_to", *columns).alias("version")
    versions_df = versions_df.filter(col("valid_from") < col("valid_to")).select(
        key, version
    )
    histories_df = materialize(_collect_histories(versions_df, key))
    long_keys_df = histories_df.filter("is_long").select(key)
    has_long_histories = not long_keys_df.isEmpty()
    if has_long_histories:
        events_df = materialize_if_derived(events_df)
        long_keys_df = materialize(long_keys_df)

    event_time = col(time_col)
    valid_versions = F.filter(
        "history",
        lambda v: (v["valid_from"] <= event_time) & (event_time < v["valid_to"]),
    )
    joined_df = (
        lookup(events_df, histories_df, [key])
        .filter(~col("is_long").eqNullSafe(True))
        .select(*events_df.columns, get(valid_versions, 0).alias("version"))
    )
    if has_long_histories:
        changes_df = _build_version_timeline(
            lookup(versions_df, long_keys_df, [key], "inner"), key
        )
        filled_df = _forward_fill_versions(
            lookup(events_df, long_keys_df, [key], "inner"), changes_df, key, time_col
        )
        joined_df = joined_df.unionByName(filled_df)
    return joined_df.select(
        *events_df.columns, *[col("version")[name].alias(name) for name in columns]
    )


def _collect_histories(versions_df: DataFrame, key: str) -> DataFrame:
    """Collect each key's versions into a `history` array, newest first, or flag it as `is_long`."""
    is_long = count("*") > MAX_SHORT_HISTORY_VERSIONS
    history = when(~is_long, sort_array(collect_list("version"), asc=False))
    return (
        top_k_per_key(
            versions_df,
            [key],
            ["version.valid_from"],
            MAX_SHORT_HISTORY_VERSIONS + 1,
            "number",
        )
        .groupBy(key)
        .agg(is_long.alias("is_long"), history.alias("history"))
    )


def _forward_fill_versions(
    events_df: DataFrame, changes_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add `version` to each event by forward-filling the latest change for its key."""
    changes_df = changes_df.select(
        key, col("since").alias(time_col), struct("version").alias("_change")
    )
    combined_df = union_by_name(
        [with_tie_breaker(events_df, "_tie"), materialize(changes_df)]
    )
    # Changes have a null tie-breaker, so they sort before events with the same timestamp.
    filled_df = scan_in_order(
        combined_df, [key], [time_col, "_tie"], _last=forward_fill(col("_change"))
    )
    return filled_df.filter(col("_tie").isNotNull()).select(
        *events_df.columns, "_last.version"
    )


def _build_version_timeline(versions_df: DataFrame, key: str) -> DataFrame:
    """Return the active `version` at each of a key's interval boundaries (`since`).

    Each key's boundaries are numbered in time order, so each version covers a range of row numbers.
    Ranges and row numbers are then equi-joined through `Blocks`, so heavily overlapping versions
    add little cost. `version` is null during a gap.
    """
    versions_df = versions_df.select(key, "version.valid_from", "version")
    boundary = explode(array("valid_from", "version.valid_to")).alias("since")
    boundaries_df = with_tie_breaker(
        versions_df.select(key, "valid_from", boundary), "_tie"
    )
    numbered_df = materialize(
        scan_in_order(boundaries_df, [key], ["since", "_tie"], number=row_number())
    )
    row_num = col("number")
    start = col("start")
    end = col("end")
    ranges_df = numbered_df.groupBy(key, "valid_from").agg(
        F.min(row_num).alias("start"), F.max(row_num).alias("end")
    )
    timestamps_df = numbered_df.groupBy(key, "since").agg(
        F.max(row_num).alias("number")
    )

    blocks = Blocks("block")
    latest_per_block_df = materialize(
        blocks.covering(ranges_df, start, end - 1, bit_length(end - start))
        .groupBy(key, *blocks.keys)
        .agg(F.max("valid_from").alias("valid_from"))
    )
    # Row numbers start at 1, so a covering block's size never exceeds any row number it contains.
    active_df = (
        lookup(
            blocks.containing(timestamps_df, row_num, bit_length(row_num)),
            latest_per_block_df,
            [key, *blocks.keys],
        )
        .groupBy(key, "since")
        .agg(F.max("valid_from").alias("valid_from"))
    )
    return lookup(materialize(active_df), versions_df, [key, "valid_from"])
