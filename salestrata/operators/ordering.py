"""Window functions that stay parallel when the partition key is skewed or absent.

A Spark window sorts all rows of a key in one task. `scan_in_order` range-partitions a skewed key
into slices, evaluates the window within each slice, and combines the result with a carry value
from the other slices. Carry values are computed from one summary row per slice.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from salestrata.functions.search import SortedValues, collect_sorted_values
from salestrata.operators.skew import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    is_broadcastable,
    key_struct,
    get_rows_per_slice,
)
from salestrata.sources.scratch import materialize


@dataclass(frozen=True)
class Scan:
    """A window calculation that can be evaluated per slice and merged across slices.

    within: the window expression over the ordered rows of one slice.
    summary: an aggregate that summarizes a slice, given each row's sort key.
    carry: the contribution of the other slices, as a window over the key's ordered summaries.
    combine: merges `within` and `carry` into the final value; `carry` may be null.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        within=lambda rows: F.sum(value).over(_cumulative_frame(rows)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda within, carry: coalesce(within + carry, within),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number, as a 64-bit integer."""
    return running_sum(lit(1))


def total(value: Column) -> Scan:
    """Return a scan for the sum of a value over all rows of the key."""
    return Scan(
        within=lambda rows: F.sum(value).over(_unbounded_frame(rows)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda within, carry: coalesce(carry, within),
    )


def preceding_max(value: Column) -> Scan:
    """Return a scan for the maximum value over all preceding rows."""
    return Scan(
        within=lambda rows: F.max(value).over(_preceding_frame(rows)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def forward_fill(value: Column) -> Scan:
    """Return a scan for the last non-null value up to and including the current row."""
    return Scan(
        within=lambda rows: last(value, ignorenulls=True).over(_cumulative_frame(rows)),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def previous_row(*columns: str) -> Scan:
    """Return a scan for the previous row's `columns` as a struct; null on the first row."""
    return Scan(
        within=lambda rows: lag(struct(*columns)).over(rows),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        carry=lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: str) -> Scan:
    """Return a scan for the next row's `columns` as a struct; null on the last row."""
    return Scan(
        within=lambda rows: lead(struct(*columns)).over(rows),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carry=lambda summary, window: lead(summary).over(window),
    )


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, evaluated over each key's rows in ascending order, nulls first.

    If `keys` is empty, the scan is global. Input with no skewed key uses a regular window.
    Large input is read several times, so it should be materialized. `order_by` should be unique
    within a key, since tied rows cannot be split across slices. `with_tie_breaker` ensures both.
    """
    boundaries = (
        None
        if keys and is_broadcastable(rows)
        else _sample_slice_boundaries(rows, keys, order_by)
    )
    if boundaries is not None:
        return _scan_slices(rows, keys, order_by, boundaries, scans).select(
            *rows.columns, *scans
        )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns({name: scan.within(window) for name, scan in scans.items()})


def with_tie_breaker(rows: DataFrame, column_name: str) -> DataFrame:
    """Add a unique ID and materialize the rows so that it is stable across passes and retries."""
    return materialize(rows.withColumn(column_name, monotonically_increasing_id()))


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(key_struct(keys).alias("_key"), *order_by)


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SortedValues | None:
    """Return evenly spaced boundaries from a bounded sample, or None if no key has more than one."""
    row_count = rows.count()
    num_slices = min(
        MAX_SLICES, math.ceil(row_count / get_rows_per_slice(rows.sparkSession))
    )
    if num_slices < 2:
        return None
    stride = min(SAMPLES_PER_SLICE, row_count // num_slices)
    sample = rows.sample(stride * num_slices / row_count, seed=0)
    sorted_keys = sort_array(collect_list(_position(keys, order_by)))
    boundaries_df = sample.agg(
        F.filter(sorted_keys, lambda _, index: index % stride == 0).alias("cuts")
    )
    same_key_boundaries = F.filter(
        "cuts",
        lambda boundary, index: boundary["_key"] == get("cuts", index - 1)["_key"],
    )
    boundaries, has_skew = collect_sorted_values(
        boundaries_df.withColumn("heavy", F.slice(same_key_boundaries, 1, 1))
    )
    return boundaries if has_skew else None


def _scan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: SortedValues,
    scans: Mapping[str, Scan],
) -> DataFrame:
    sliced = rows_to_summarize = boundaries.with_count_up_to(
        rows, _position(keys, order_by), "_slice"
    )
    if keys:
        boundary_keys = rows.sparkSession.tvf.explode(
            boundaries.as_array()["_key"]
        ).toDF("_key")
        rows_to_summarize = sliced.join(
            broadcast(boundary_keys), key_struct(keys) == col("_key"), "semi"
        )

    slice_id = struct(*keys, "_slice")
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    # At most about two rows per boundary, so `MAX_SLICES` bounds this window and its broadcast.
    carry_values = (
        rows_to_summarize.groupBy(*keys, "_slice")
        .agg(
            *[
                scan.summary(struct(*order_by)).alias(name)
                for name, scan in scans.items()
            ]
        )
        .withColumns(
            {name: scan.carry(col(name), carry_window) for name, scan in scans.items()}
        )
        .select(slice_id.alias("_slice_id"), struct(*scans).alias("_carry"))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        sliced.withColumns(
            {name: scan.within(slice_window) for name, scan in scans.items()}
        )
        .withColumn("_slice_id", slice_id)
        .join(broadcast(carry_values), "_slice_id", "left")
        .withColumns(
            {
                name: scan.combine(col(name), col("_carry")[name])
                for name, scan in scans.items()
            }
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
