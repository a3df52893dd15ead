"""Files and bytes scanned per dashboard request, to assess the benefit of table maintenance."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from salestrata.operators.blocks import Blocks
from salestrata.operators.joins import lookup, union_by_name
from salestrata.operators.ordering import running_sum, scan_in_order, with_tie_breaker
from salestrata.operators.skew import spread_over_cores
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import Table

_DAYS = Blocks("day")
_CUSTOMERS = Blocks("customer")
_OPENS, _ASKS, _CLOSES = range(3)
_RANGE_SCHEMA = (
    "sales_date date, bytes bigint, least_customer bigint, greatest_customer bigint, "
    "least_product bigint, greatest_product bigint"
)


def read_file_stats(fact_table: Table) -> DataFrame:
    """Return each fact file's date, size and the min/max ID statistics used for file skipping.

    Executors read the statistics from the Parquet footers without scanning any rows.
    """

    def read_id_bounds(uri: str) -> Iterator[int | None]:
        filesystem, path = FileSystem.from_uri(uri)
        footer = pq.read_metadata(path, filesystem=filesystem)
        row_groups = [footer.row_group(index) for index in range(footer.num_row_groups)]
        for name in ("customer_id", "product_id"):
            column_stats = [
                group.column(footer.schema.names.index(name)).statistics
                for group in row_groups
            ]
            yield min(
                (stats.min for stats in column_stats if stats.has_min_max), default=None
            )
            yield max(
                (stats.max for stats in column_stats if stats.has_min_max), default=None
            )

    def read_footer_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = [column.split()[0] for column in _RANGE_SCHEMA.split(",")]
        for batch in batches:
            bounds_by_column = zip(*map(read_id_bounds, batch["uri"].to_pylist()))
            bound_arrays = [pa.array(bounds, pa.int64()) for bounds in bounds_by_column]
            yield pa.record_batch(
                [batch["sales_date"], batch["length"], *bound_arrays], column_names
            )

    files_df = fact_table.files().select(
        col("_metadata.file_path").alias("uri"), "sales_date", "length"
    )
    return files_df.mapInArrow(read_footer_stats, _RANGE_SCHEMA)


def estimate_scan_costs(
    layouts: Mapping[str, DataFrame], requests_df: DataFrame
) -> DataFrame:
    """Estimate the `files_<layout>` and `bytes_<layout>` each request must scan in each layout.

    Each layout is described by its `read_file_stats` output. Requests and files both grow with the
    data, so they are never joined directly. Instead, both are assigned to grid cells, each spanning
    a block of days and a block of customers. Within a cell, a sweep line over product IDs keeps a
    running total of the files whose product range contains the current ID.
    """
    cost_cols = [
        f"{measure}_{name}" for name in layouts for measure in ("files", "bytes")
    ]
    all_files_df = union_by_name(
        stats_df.withColumns({f"files_{name}": lit(1), f"bytes_{name}": col("bytes")})
        for name, stats_df in layouts.items()
    )
    files_df, queries_df = _assign_grid_cells(
        materialize(all_files_df), spread_over_cores(requests_df, "filter_id")
    )
    shared_cells_df = materialize(_find_shared_cells(files_df, queries_df))
    files_df, queries_df = (
        lookup(df, shared_cells_df, ["cell"], "inner") for df in (files_df, queries_df)
    )

    endpoints_df = files_df.select(
        "cell", inline(_product_range_endpoints()), *cost_cols
    )
    query_events_df = queries_df.select(
        "cell", "product_id", "filter_id", lit(_ASKS).alias("event")
    )
    events_df = with_tie_breaker(union_by_name([endpoints_df, query_events_df]), "tie")
    sign = when(col("event") == _OPENS, 1).otherwise(-1)
    running_totals = {
        f"open_{name}": running_sum(sign * zeroifnull(name)) for name in cost_cols
    }
    costs_df = (
        scan_in_order(
            events_df, ["cell"], ["product_id", "event", "tie"], **running_totals
        )
        .filter(col("event") == _ASKS)
        .groupBy("filter_id")
        .agg(*[F.sum(f"open_{name}").alias(name) for name in cost_cols])
    )
    return (
        requests_df.select("filter_id")
        .join(costs_df, "filter_id", "left")
        .fillna(0, cost_cols)
    )


def _assign_grid_cells(
    files_df: DataFrame, requests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Expand files and requests to one row per grid `cell`.

    A file and a request share exactly one cell if the file passes the date and customer filters.
    On each axis, unfiltered requests and one copy of every file get a null block as a wildcard.
    """
    day = unix_date("sales_date")
    bounds_df = files_df.agg(
        F.min(day), F.max(day), F.min("least_customer"), F.max("greatest_customer")
    )
    min_day, max_day, min_id, max_id = (bound or 0 for bound in bounds_df.first())
    day_levels = lit((max_day - min_day + 1).bit_length())
    id_levels = lit(min(64, (max_id - min_id + 1).bit_length()))

    min_customer = col("least_customer")
    max_customer = col("greatest_customer")
    files_df = union_by_name(
        [files_df, _DAYS.containing(files_df.filter(day.isNotNull()), day, day_levels)]
    )
    files_df = union_by_name(
        [files_df, _CUSTOMERS.covering(files_df, min_customer, max_customer, id_levels)]
    )

    no_date_filter = coalesce("date_from", "date_to").isNull()
    customer_id = col("customer_id")
    start = greatest(unix_date("date_from"), lit(min_day))
    end = least(unix_date("date_to"), lit(max_day))
    by_day_df = _DAYS.covering(
        requests_df.filter(~no_date_filter), start, end, day_levels
    )
    requests_df = union_by_name([requests_df.filter(no_date_filter), by_day_df])
    by_customer_df = _CUSTOMERS.containing(
        requests_df.filter(customer_id.isNotNull()), customer_id, id_levels
    )
    requests_df = union_by_name(
        [requests_df.filter(customer_id.isNull()), by_customer_df]
    )

    cell = struct(*_DAYS.keys, *_CUSTOMERS.keys)
    return files_df.withColumn("cell", cell), requests_df.withColumn("cell", cell)


def _find_shared_cells(files_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    combined_df = union_by_name(
        [files_df.select("cell", "bytes"), queries_df.select("cell", "filter_id")]
    )
    has_both = (count("bytes") > 0) & (count("filter_id") > 0)
    return (
        combined_df.groupBy("cell")
        .agg(has_both.alias("has_both"))
        .filter("has_both")
        .select("cell")
    )


def _product_range_endpoints() -> Column:
    """Build open and close events for a file's product range, plus a null pair for any product."""

    def build_endpoints(lower: Column, upper: Column) -> Column:
        return array(
            struct(lower.alias("product_id"), lit(_OPENS).alias("event")),
            struct(upper.alias("product_id"), lit(_CLOSES).alias("event")),
        )

    null_id = lit(None).cast("bigint")
    min_product = col("least_product")
    wildcard_events = build_endpoints(null_id, null_id)
    range_events = build_endpoints(min_product, col("greatest_product"))
    return when(min_product.isNull(), wildcard_events).otherwise(
        concat(wildcard_events, range_events)
    )
