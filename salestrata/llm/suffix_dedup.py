"""Exact deduplication of long byte substrings, using one suffix array per shard.

A window is a substring of `min_bytes` bytes. Comparing all pairs of shards would be quadratic, so
the data is partitioned by content:

1. A window's anchor is the minimum hash of its short substrings (a minimiser), so equal windows
   have equal anchors. Adjacent windows with the same anchor form a segment. Segments whose anchor
   occurs only once contain no duplicates and are pruned; the rest are deduplicated and counted.
2. Segments are sharded by anchor. Each shard builds its suffix and LCP arrays, in which equal
   windows are adjacent.
3. Skewed anchors are split across several shards. Each shard emits a sorted run of its distinct
   windows, as 128-bit digests, and the runs are merged by binary search.
4. Duplicate ranges are joined back to every occurrence of their segment and removed from the texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from salestrata.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from salestrata.llm.support import arrays, jobs, packed, spans
from salestrata.llm.support.packed import Records, ShardingSpec
from salestrata.llm.support.spans import ROW_KEYS
from salestrata.llm.support.texts import Texts, iter_chunks
from salestrata.operators.joins import lookup

_MAX_ANCHOR_BYTES = 64
_WINDOWS_PER_STEP = 1 << 15
_ANCHOR_PARTS_PER_SHARD = 8
_BYTE_HASHES = arrays.mix64(np.arange(256))
_DIGEST_FIELDS = ("digest_high", "digest_low")
_SEGMENT_FIELDS = ("anchor", *ROW_KEYS, "position", "length", *_DIGEST_FIELDS)
_RANGE_FIELDS = (*_DIGEST_FIELDS, "start", "end")
_RANGE_SCHEMA = ", ".join(f"{name} bigint" for name in _RANGE_FIELDS)
# Window digest (2 fields), segment digest (2 fields) and the window's offset in the segment.
_WINDOW_FIELDS = 5


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that occurs more than once.

    Returns each row's `doc_id`, UTF-8 size `n_bytes`, `removed` spans and `kept` bytes. `kept` is
    binary because a span boundary may split a character. All occurrences are removed, including
    overlapping ones and those within one document, and matches never cross document boundaries.
    Null text is treated as empty. Each row is a separate document, so duplicate rows match each
    other in full, and null ids get no special handling. `shard_bytes` bounds memory per task and
    does not affect the result.
    """
    docs = jobs.select_id_and_text(docs)
    with_spans = spans.with_removal_spans(
        docs, repeated_spans(docs, min_bytes, shard_bytes), "cut"
    )
    text = coalesce("text", lit(""))
    removal_spans = col("cut")
    return with_spans.select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        spans.spans_to_array(removal_spans).alias("removed"),
        spans.remove_spans(text, removal_spans).alias("kept"),
    )


@jobs.stored_result
def repeated_spans(docs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return the merged byte spans of duplicate substrings for each row key that has any."""
    if min_bytes < 1:
        raise ValueError("a repeated string needs at least one byte")
    spark = docs.sparkSession
    keyed_docs = docs.select(*spans.row_keys(), "text")
    segments = jobs.store(_find_candidate_segments(keyed_docs, min_bytes))
    distinct_segments = jobs.store(
        _deduplicate_segments(segments, shard_bytes / _ANCHOR_PARTS_PER_SHARD)
    )
    n_skewed_windows = when(col("parts") > 1, col("length") - (min_bytes - 1))
    totals = distinct_segments.agg(F.sum("length"), F.sum(n_skewed_windows)).first()
    text_bytes, window_count = (total or 0 for total in totals)

    run_bytes = 8 * _WINDOW_FIELDS * window_count
    merge_spec = ShardingSpec(
        _WINDOW_FIELDS,
        jobs.compute_shard_count(spark, run_bytes, packed.SHARD_BYTES),
        lambda windows: (windows[0].view(np.uint64), windows),
    )
    sharded = _fetch_segment_content(
        distinct_segments,
        keyed_docs,
        jobs.compute_shard_count(spark, text_bytes, shard_bytes),
    )
    search = partial(_search_shards, min_bytes=min_bytes, merging=merge_spec)
    results = jobs.store(
        jobs.map_batches(sharded, search, f"{_RANGE_SCHEMA}, {packed.BLOCK_SCHEMA}")
    )
    local_ranges = results.filter(col("shard").isNull()).select(*_RANGE_FIELDS)
    runs = results.filter(col("shard").isNotNull()).select("shard", "block")
    cross_shard_ranges = merge_spec.receive(
        runs, partial(_merge_shards, min_bytes=min_bytes), _RANGE_SCHEMA
    )

    ranges = jobs.store(
        spans.merge_spans(local_ranges.union(cross_shard_ranges), _DIGEST_FIELDS)
    )
    occurrences = segments.join(ranges, list(_DIGEST_FIELDS))
    exploded = occurrences.select(
        *ROW_KEYS, "position", inline(arrays_zip("starts", "ends"))
    )
    start, end = (col("position") + col(name) for name in ("starts", "ends"))
    return spans.merge_spans(
        exploded.withColumns({"start": start, "end": end}), ROW_KEYS
    )


def _find_candidate_segments(keyed_docs: DataFrame, min_bytes: int) -> DataFrame:
    def iter_segments(batches: jobs.Batches) -> Iterator[Records]:
        for chunk in iter_chunks(batches):
            texts = Texts.of(chunk["text"])
            keys = [chunk[name].to_numpy() for name in ROW_KEYS]
            in_bounds = arrays.window_fits_in_segment(texts.offsets, min_bytes)
            for offset in range(0, len(in_bounds), _WINDOWS_PER_STEP):
                yield _extract_segments(
                    texts,
                    keys,
                    in_bounds[offset:][:_WINDOWS_PER_STEP],
                    offset,
                    min_bytes,
                )

    estimated_count = 2.5 * jobs.total_text_bytes(keyed_docs) / min_bytes
    return packed.find_duplicate_key_records(
        keyed_docs, iter_segments, _SEGMENT_FIELDS, estimated_count
    )


def _extract_segments(
    texts: Texts,
    keys: list[np.ndarray],
    in_bounds: np.ndarray,
    offset: int,
    min_bytes: int,
) -> Records:
    """Extract segments starting at byte `offset`. `in_bounds` marks windows within one text."""
    data = texts.data[offset : offset + len(in_bounds) + min_bytes - 1]
    anchor_bytes = min(_MAX_ANCHOR_BYTES, (min_bytes + 1) // 2)
    hashes = arrays.rolling_hash(_BYTE_HASHES.take(data), anchor_bytes)
    anchors = arrays.rolling_min(hashes, min_bytes - anchor_bytes + 1)
    boundaries = np.append(
        arrays.run_offsets(anchors), np.clip(texts.offsets - offset, 0, len(in_bounds))
    )
    starts, ends = arrays.find_true_runs(in_bounds, boundaries)

    # Split long runs of one anchor, which only occur in periodic text, to bound the segment size.
    n_splits = -((starts - ends) // min_bytes)
    starts = (
        np.repeat(starts, n_splits)
        + arrays.concat_ranges(np.zeros_like(n_splits), n_splits) * min_bytes
    )
    ends = np.minimum(starts + min_bytes, np.repeat(ends, n_splits))
    # If an anchor persists after its substring leaves the window, it occurs twice in the segment.
    anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
    has_repeated_anchor = np.searchsorted(anchor_starts, ends - 1) > np.searchsorted(
        anchor_starts, starts
    )

    lengths = ends - starts + min_bytes - 1
    row_ids = np.searchsorted(texts.offsets, offset + starts, "right") - 1
    locations = [
        *(key[row_ids] for key in keys),
        offset + starts - texts.offsets[row_ids],
        lengths,
    ]
    return packed.stack_records(
        anchors[starts],
        *locations,
        *_compute_digests(data, starts, lengths),
        has_repeated_anchor,
    )


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    view = data.data
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    digests = b"".join([xxh3_128_digest(view[start:end]) for start, end in bounds])
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _deduplicate_segments(segments: DataFrame, part_bytes: float) -> DataFrame:
    """Return one location per distinct segment, its `copies` count and its anchor's `parts` count."""
    first_location = F.min(struct(*ROW_KEYS, "position")).alias("place")
    copies = count("*").alias("copies")
    segment_counts = segments.groupBy("anchor", *_DIGEST_FIELDS, "length").agg(
        copies, first_location
    )
    distinct = jobs.store(segment_counts.select("*", "place.*").drop("place"))
    part_counts = distinct.groupBy("anchor").agg(
        ceil(F.sum("length") / part_bytes).alias("parts")
    )
    return lookup(distinct, part_counts.filter(col("parts") > 1), ["anchor"]).fillna(
        {"parts": 1}
    )


def _fetch_segment_content(
    segments: DataFrame, keyed_docs: DataFrame, n_shards: int
) -> DataFrame:
    """Extract each segment's `content` from its document and repartition by shard."""
    segment_struct = struct(
        "anchor", *_DIGEST_FIELDS, "position", "length", "copies", "parts"
    )
    segments_by_doc = segments.groupBy(*ROW_KEYS).agg(
        collect_list(segment_struct).alias("wanted")
    )
    texts = keyed_docs.withColumn("text", col("text").cast("binary"))
    content = col("text").substr(col("position") + 1, col("length"))
    shard = pmod(xxhash64("anchor", pmod("digest_low", "parts")), lit(n_shards))
    return (
        texts.join(segments_by_doc.hint("shuffle_hash"), list(ROW_KEYS))
        .select("text", inline("wanted"))
        .select(
            shard.alias("shard"),
            *_DIGEST_FIELDS,
            "copies",
            "parts",
            content.alias("content"),
        )
        .repartition(n_shards, "shard")
        .sortWithinPartitions("shard", *_DIGEST_FIELDS)
    )


def _search_shards(
    batches: jobs.Batches, min_bytes: int, merging: ShardingSpec
) -> jobs.Batches:
    """Yield each shard's duplicate ranges, then its run for the merge, using a shared schema."""
    for segments in jobs.group_sorted_batches(batches, "shard"):
        ranges, run = _search_shard(segments, min_bytes)
        for batch in (ranges, *merging.send([run])):
            columns = {
                name: pa.nulls(len(batch), pa.int64())
                for name in (*_RANGE_FIELDS, "shard")
            }
            columns["block"] = pa.nulls(len(batch), pa.binary())
            yield pa.record_batch(
                columns | dict(zip(batch.column_names, batch.columns))
            )


def _search_shard(
    segments: pa.RecordBatch, min_bytes: int
) -> tuple[pa.RecordBatch, Records]:
    texts = Texts.of(segments["content"])
    digests = np.stack([segments[name].to_numpy() for name in _DIGEST_FIELDS])
    suffix_array = build_suffix_array(texts.data)
    group_ids = np.cumsum(build_lcp_array(texts.data, suffix_array) < min_bytes)

    is_window = np.zeros(len(suffix_array), bool)
    is_window[: len(suffix_array) - min_bytes + 1] = arrays.window_fits_in_segment(
        texts.offsets, min_bytes
    )
    ranks = np.flatnonzero(is_window[suffix_array])
    window_starts = suffix_array[ranks]
    group_ids = group_ids[ranks]
    segment_ids = arrays.offsets_to_segment_ids(texts.offsets)
    window_segment_ids = segment_ids[window_starts]
    group_counts = np.bincount(
        group_ids, segments["copies"].to_numpy()[window_segment_ids]
    )

    def locate_in_segments(starts: np.ndarray) -> list[np.ndarray]:
        return [
            *digests[:, segment_ids[starts]],
            starts - texts.offsets[segment_ids[starts]],
        ]

    is_duplicate = np.zeros(len(suffix_array), bool)
    is_duplicate[window_starts] = group_counts[group_ids] > 1
    starts, ends = arrays.find_true_runs(is_duplicate, texts.offsets)
    ranges = _build_range_batch(
        *locate_in_segments(starts), ends - starts + min_bytes - 1
    )

    is_skewed = segments["parts"].to_numpy()[window_segment_ids] > 1
    distinct_starts = window_starts[arrays.is_run_start(group_ids) & is_skewed]
    run = packed.stack_records(
        *_compute_digests(texts.data, distinct_starts, min_bytes),
        *locate_in_segments(distinct_starts),
    )
    return ranges, run


def _merge_shards(_: int, runs: list[Records], min_bytes: int) -> jobs.Batches:
    """Merge sorted runs and yield the ranges of windows that occur in more than one shard."""
    merged = merge_sorted_runs(runs)
    matches_previous = ~arrays.is_run_start(merged[0])
    candidates = merged.compress(
        matches_previous | np.roll(matches_previous, -1), axis=1
    )
    yield _build_range_batch(
        *candidates[2:].compress(arrays.is_duplicated(candidates[1]), axis=1), min_bytes
    )


def _build_range_batch(
    digest_high: np.ndarray,
    digest_low: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> pa.RecordBatch:
    return pa.record_batch(
        [digest_high, digest_low, starts, starts + lengths], list(_RANGE_FIELDS)
    )
