"""Remove byte ranges from texts using built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

ROW_KEYS = ("doc_key", "text_key")


def row_keys() -> list[Column]:
    """Return two integer join keys matching a span to its text, even for null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint")
    text_key = xxhash64(doc_id, col("text").cast("string"))
    return [coalesce(doc_id, lit(0)).alias("doc_key"), text_key.alias("text_key")]


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent `start`/`end` spans per key into sorted `starts` and `ends`."""
    grouped = spans.groupBy(*keys).agg(
        sort_array(collect_list("start")).alias("opening"),
        sort_array(collect_list("end")).alias("closing"),
        *extra_aggs,
    )
    at_edge = lit(True)
    starts = F.filter(
        "opening", lambda pos, i: nvl(pos > get("closing", i - 1), at_edge)
    )
    ends = F.filter("closing", lambda pos, i: nvl(pos < get("opening", i + 1), at_edge))
    return grouped.withColumns({"starts": starts, "ends": ends}).drop(
        "opening", "closing"
    )


def with_removal_spans(docs: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """Left join `spans` to the documents on `row_keys`, as the nullable struct column `name`."""
    doc_key, text_key = row_keys()
    span_struct = col(name)
    join_on = (doc_key == span_struct["doc_key"]) & (
        text_key == span_struct["text_key"]
    )
    # A shuffle hash join built on the small side avoids sorting the texts.
    return docs.join(
        spans.select(struct("*").alias(name)).hint("shuffle_hash"), join_on, "left"
    )


def spans_to_array(span_struct: Column) -> Column:
    """Convert a `with_removal_spans` struct to an array of `start`/`end` structs; empty if null."""
    spans = arrays_zip(
        span_struct["starts"].alias("start"), span_struct["ends"].alias("end")
    )
    return coalesce(spans, array())


def remove_spans(text: Column, span_struct: Column) -> Column:
    """Return the text's UTF-8 bytes without the spans in a `with_removal_spans` struct."""

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(span_struct["ends"], 0)
        ends = array_append(span_struct["starts"], length(data))
        segments = zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return array_join(segments, "")

    # Wrapping the text in a one-element array casts it once instead of once per span.
    remaining = transform(array(text.cast("binary")), concat_remaining)[0]
    return when(span_struct.isNull(), text).otherwise(remaining).cast("binary")
