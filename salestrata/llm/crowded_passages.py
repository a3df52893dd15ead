"""Detect duplicate passages whose min-hashes are hot keys, too frequent to identify a source.

Boilerplate and common phrases give many documents the same min-hashes, and pairing all those
documents would be quadratic. The text segments around hot keys are therefore extracted and searched
separately: first by exact match, then by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006),
which joins similar passages on their rarest shared shingle (the probe).

Near-duplicates share even their rarest shingles. They cluster into a few families, whose `outlines`
record every member's shingles and their positions. A segment that cannot match any outline cannot
match any member, so a few comparisons can prune a whole family.

A segment is a row of `SEGMENT_SCHEMA`: a `text` of `n_words` words that begins at word offset
`first_word` and byte offset `start` in its document. `seekers` are the query segments, and
`holders` are the candidate source segments that contain a probe.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    log2,
    struct,
    when,
)

from salestrata.llm import compact_windows as windows
from salestrata.llm.outlines import OUTLINE_SCHEMA, merge_outlines
from salestrata.llm.passages import (
    PASSAGE_SCHEMA,
    PassageSettings,
    hash_shingles,
    verify,
)
from salestrata.llm.support import arrays, jobs, packed
from salestrata.llm.support.gathered import (
    collect_flat_array,
    pack_matrices,
    unpack_matrices,
)
from salestrata.llm.support.texts import Texts, iter_chunks
from salestrata.operators.joins import lookup
from salestrata.operators.picking import top_k_per_key
from salestrata.operators.skew import spread_over_cores

SEGMENT_SCHEMA = "doc_id bigint, text_key bigint, first_word bigint, n_words bigint, start bigint, text string"

_SEGMENT_KEYS = ["doc_id", "first_word"]
_SOURCE_KEYS = ["source_doc_id", "begin"]
_PROBE_FIELDS = ["key", "shape", "family", *_SEGMENT_KEYS]
_SOURCE_GROWTH_FACTOR = 8
# If a probe has more families than this, its source segments are compared individually.
_MOST_FAMILIES = 200

Intervals = tuple[np.ndarray, np.ndarray]


def find_hot_key_segments(
    texts: DataFrame, hot_windows: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return segments of full texts whose passages have more hot-key windows than `spare_hashes`."""
    min_hot_windows = settings.spare_hashes + 1

    def to_word_intervals(
        hash_functions: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> Intervals:
        start_limits = last - settings.min_shingles + 2
        starts, ends = windows.find_consensus_intervals(
            hash_functions, first, start_limits, min_hot_windows
        )
        return arrays.merge_intervals(starts, ends + settings.min_words - 1)

    def extract_hot_segments(batches: jobs.Batches) -> jobs.Batches:
        for chunk in iter_chunks(batches):
            intervals = (
                to_word_intervals(*matrix)
                for matrix in unpack_matrices(chunk["windows"], 3)
            )
            yield from _extract_segments(chunk, intervals, settings.min_words)

    extent = col("centre") - col("before"), col("centre") + col("after")
    windows_by_doc = hot_windows.groupBy("doc_id").agg(
        collect_flat_array("function", *extent).alias("windows"),
        count("*").alias("count"),
    )
    hot_docs = windows_by_doc.filter(col("count") >= min_hot_windows).hint(
        "shuffle_hash"
    )
    return jobs.map_batches(
        texts.join(hot_docs, "doc_id"), extract_hot_segments, SEGMENT_SCHEMA
    )


def find_shared_phrases(segments: DataFrame, n_words: int) -> DataFrame:
    """Return the `key` and word `position` of each `n_words`-word phrase shared across documents."""

    def hash_phrases(batches: jobs.Batches) -> Iterator[packed.Records]:
        for chunk in iter_chunks(batches):
            keys, offsets = hash_shingles(chunk["text"], n_words)
            rows = arrays.offsets_to_segment_ids(offsets)
            doc_ids, first_words = (
                chunk[name].to_numpy()[rows] for name in _SEGMENT_KEYS
            )
            positions = first_words + np.arange(len(keys)) - offsets[rows]
            yield packed.stack_records(
                keys, doc_ids, first_words, positions, np.zeros_like(rows)
            )

    columns = ["key", *_SEGMENT_KEYS, "position"]
    estimated_count = jobs.total_text_bytes(segments) / 6
    return packed.find_duplicate_key_records(
        segments, hash_phrases, columns, estimated_count, across="doc_id"
    )


def find_remaining_passages(
    segments: DataFrame, matches: DataFrame, settings: PassageSettings
) -> Iterator[DataFrame]:
    """Yield verified duplicate passages from the parts of `segments` not covered by `matches`.

    Each iteration compares the segments containing a probe with its earliest sources and removes
    the matching text. The remainder is compared with more sources in the next iteration, until all
    earlier sources have been checked or pruned by their family's outlines. Text is removed only on
    the query side: a passage that is itself a duplicate can still be a source.
    """
    if segments.isEmpty():
        return
    shingles = jobs.store(_with_shingle_frequencies(segments, settings))
    source_probes = jobs.store(_build_probes(shingles, settings))
    seekers = holders = jobs.store(
        segments.join(source_probes, _SEGMENT_KEYS, "left_semi")
    )
    max_sources = settings.sources_per_hash
    families = None
    outlines = None
    while not seekers.isEmpty():
        max_sources *= _SOURCE_GROWTH_FACTOR
        seekers = jobs.store(_subtract_passages(seekers, matches, settings))
        probes = jobs.store(
            _build_probes(_restrict_shingles(shingles, seekers, settings), settings)
        )
        if probes.isEmpty():
            return
        earliest = jobs.store(
            _get_earliest_per_shape(
                source_probes.join(probes, "key", "left_semi"), max_sources + 1
            )
        )
        matches = jobs.store(
            _verified(
                seekers, holders, _get_candidate_pairs(probes, earliest), settings
            )
        )
        yield matches
        overflow_pairs = _join_earlier_sources(
            probes, earliest.filter(col("rank") > max_sources)
        )
        pending_probes = jobs.store(overflow_pairs.select(*_SEGMENT_KEYS, "key"))
        if pending_probes.isEmpty():
            return
        if families is None:
            families, outlines = _build_family_outlines(
                shingles, source_probes, pending_probes, settings
            )
        seekers = jobs.store(
            _filter_by_outlines(seekers, pending_probes, families, outlines, settings)
        )


def _extract_segments(
    chunk: pa.RecordBatch, intervals: Iterable[Intervals], min_words: int
) -> jobs.Batches:
    """Extract each row's word intervals as segments, skipping those shorter than `min_words`."""
    words = Texts.of(chunk["text"]).words()
    rows, texts = [], []
    for row, (starts, ends) in enumerate(intervals):
        row_start, row_end = words.offsets[row : row + 2]
        for first, end in zip(
            starts + row_start, np.minimum(ends + row_start, row_end)
        ):
            if end - first >= min_words:
                first_byte = words.starts[first] - words.texts.offsets[row]
                rows.append((row, first - row_start, end - first, first_byte))
                texts.append(
                    words.texts.data[
                        words.starts[first] : words.ends[end - 1]
                    ].tobytes()
                )
    if rows:
        row_indices, word_offsets, n_words, byte_offsets = np.array(rows, np.int64).T
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_key": chunk["text_key"].take(row_indices),
                "first_word": chunk["first_word"].to_numpy()[row_indices]
                + word_offsets,
                "n_words": n_words,
                "start": chunk["start"].to_numpy()[row_indices] + byte_offsets,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _subtract_passages(
    segments: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    def find_gaps(cuts: np.ndarray, first_word: int) -> Intervals:
        starts, ends = arrays.merge_intervals(*np.maximum(cuts - first_word, 0))
        return np.append(0, ends), np.append(starts, np.iinfo(np.int32).max)

    def extract_unmatched(batches: jobs.Batches) -> jobs.Batches:
        for chunk in iter_chunks(batches):
            gaps = map(
                find_gaps,
                unpack_matrices(chunk["cuts"], 2),
                chunk["first_word"].to_pylist(),
            )
            yield from _extract_segments(chunk, gaps, settings.min_words)

    word_intervals = collect_flat_array(
        "first_word", col("first_word") + col("n_words")
    )
    cuts = passages.groupBy("text_key").agg(word_intervals.alias("cuts"))
    with_cuts = segments.join(cuts.hint("shuffle_hash"), "text_key", "left")
    with_cuts = with_cuts.withColumn("cuts", coalesce("cuts", array()))
    return jobs.map_batches(with_cuts, extract_unmatched, SEGMENT_SCHEMA).distinct()


def _with_shingle_frequencies(
    segments: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Collect each segment's shared `shingles`, their log2 frequency levels and `last` position."""
    shared = jobs.store(find_shared_phrases(segments, settings.shingle_words))
    levels = shared.groupBy("key").agg(floor(log2(count("*"))).alias("level"))
    by_segment = (
        lookup(shared, levels, ["key"], "inner")
        .repartition(*_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS)
    )
    segment_shingles = by_segment.agg(
        collect_flat_array("position", "key", "level", of="bigint").alias("shingles"),
        F.max("position").alias("last"),
        count("*").alias("count"),
    )
    return segment_shingles.filter(
        col("count") >= int(settings.similarity * settings.min_shingles)
    )


def _restrict_shingles(
    shingles: DataFrame, parts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the bounds of each sub-segment in `parts` with its parent segment's shingles."""
    joined = parts.join(shingles.withColumnRenamed("first_word", "first"), "doc_id")
    contained = joined.filter(col("first_word").between(col("first"), col("last")))
    last = col("first_word") + col("n_words") - settings.shingle_words
    return contained.select(*_SEGMENT_KEYS, "shingles", last.alias("last"))


def _build_probes(shingles: DataFrame, settings: PassageSettings) -> DataFrame:
    def select_in_range(matrix: np.ndarray, first: int, last: int) -> np.ndarray:
        return _select_probes(
            *matrix[:, (first <= matrix[0]) & (matrix[0] <= last)], settings
        )

    def generate_probes(batches: jobs.Batches) -> jobs.Batches:
        for batch in batches:
            bounds = (batch[name].to_pylist() for name in ("first_word", "last"))
            probes_per_row = list(
                map(select_in_range, unpack_matrices(batch["shingles"], 3), *bounds)
            )
            segment_keys = batch.select(_SEGMENT_KEYS).take(
                np.repeat(
                    np.arange(len(batch)),
                    [probes.shape[1] for probes in probes_per_row],
                )
            )
            yield pa.record_batch(
                [*np.concatenate(probes_per_row, axis=1), *segment_keys.columns],
                _PROBE_FIELDS,
            )

    schema = ", ".join(f"{name} bigint" for name in _PROBE_FIELDS)
    return jobs.map_batches(shingles, generate_probes, schema)


def _select_probes(
    positions: np.ndarray,
    keys: np.ndarray,
    levels: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Return the keys that could be the rarest shingle of a match, with their shape and family.

    A probe must lie in a passage that could match using only shingles at least as frequent as the
    probe, so a common line shorter than a passage yields none. The shape is a hash of those
    shingles and their relative positions: segments with equal shapes are interchangeable sources.
    """
    probe_matrices = [np.zeros((3, 0), np.int64)]
    for level, family, group in _group_by_frequency_level(
        positions, keys, levels, settings
    ):
        shape = arrays.hash_columns(
            [keys[group], positions[group] - positions[group[0]]]
        )
        probes = np.unique(keys[group[levels[group] == level]])
        labels = (
            np.full_like(probes, label)
            for label in (shape.view(np.int64).sum(), family)
        )
        probe_matrices.append(np.stack([probes, *labels]))
    return np.concatenate(probe_matrices, axis=1)


def _group_by_frequency_level(
    positions: np.ndarray,
    keys: np.ndarray,
    levels: np.ndarray,
    settings: PassageSettings,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (level, family ID, indices) for the dense groups of shingles at or above each level.

    The family ID is derived from the level and the minimum key, which near-duplicates usually share.
    """
    order = np.lexsort((keys, positions))
    for level in np.unique(levels):
        eligible = order[levels[order] >= level]
        dense_groups = windows.find_dense_groups(
            positions[eligible], settings.min_shingles, settings.similarity
        )
        for start, end in zip(*dense_groups):
            yield level, keys[eligible[start:end]].min() ^ level, eligible[start:end]


def _build_family_outlines(
    shingles: DataFrame,
    source_probes: DataFrame,
    probes: DataFrame,
    settings: PassageSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the families for each probe `key`, and the outlines of those families.

    A null family marks a key that has more than `_MOST_FAMILIES` families.
    """

    def build_member_outlines(batches: jobs.Batches) -> jobs.Batches:
        for batch in batches:
            member_outlines = []
            for matrix, target_families in zip(
                unpack_matrices(batch["shingles"], 3), batch["families"].to_pylist()
            ):
                for _, family, group in _group_by_frequency_level(*matrix, settings):
                    if family in target_families:
                        positions, keys, _ = matrix[:, group]
                        member_outlines.append(
                            (
                                family,
                                np.stack([keys, positions - positions[keys.argmin()]]),
                            )
                        )
            if member_outlines:
                family_ids, matrices = zip(*sorted(member_outlines, key=itemgetter(0)))
                yield pa.record_batch(
                    {"family": np.array(family_ids), "outline": pack_matrices(matrices)}
                )

    members = source_probes.join(
        jobs.store(probes.select("key").distinct()), "key", "left_semi"
    )
    key_families = members.select("key", "family").distinct()
    ranked = top_k_per_key(
        key_families, ["key"], ["family"], _MOST_FAMILIES + 1, "rank"
    )
    family_or_null = when(col("rank") <= _MOST_FAMILIES, col("family")).alias("family")

    by_segment = members.groupBy(*_SEGMENT_KEYS).agg(
        collect_set("family").alias("families")
    )
    member_shingles = shingles.join(by_segment, _SEGMENT_KEYS)
    partial_outlines = jobs.map_batches(
        member_shingles,
        lambda batches: merge_outlines(build_member_outlines(batches)),
        OUTLINE_SCHEMA,
    )
    by_family = partial_outlines.repartition("family").sortWithinPartitions("family")
    outlines = jobs.map_batches(by_family, merge_outlines, OUTLINE_SCHEMA)
    return jobs.store(ranked.select("key", family_or_null)), jobs.store(outlines)


def _filter_by_outlines(
    seekers: DataFrame,
    probes: DataFrame,
    families: DataFrame,
    outlines: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Keep query segments with a probe in `probes` whose sources are not all pruned by outlines."""
    thresholds = settings.min_shingles, settings.similarity

    def could_match_outline(shingles: np.ndarray, outline: np.ndarray) -> bool:
        return not outline.size or windows.could_match(shingles, *outline, *thresholds)

    def filter_batches(batches: jobs.Batches) -> jobs.Batches:
        for chunk in iter_chunks(batches):
            mask = map(
                could_match_outline,
                _split(chunk["text"], settings),
                unpack_matrices(chunk["outline"], 2),
            )
            yield chunk.select(_SEGMENT_KEYS).filter(list(mask))

    segment_families = (
        probes.join(families, "key", "left").select(*_SEGMENT_KEYS, "family").distinct()
    )
    joined = segment_families.join(seekers, _SEGMENT_KEYS).join(
        outlines, "family", "left"
    )
    joined = joined.select(
        *_SEGMENT_KEYS, "text", coalesce("outline", array()).alias("outline")
    )
    candidate_keys = jobs.map_batches(
        joined, filter_batches, "doc_id bigint, first_word bigint"
    )
    return seekers.join(candidate_keys, _SEGMENT_KEYS, "left_semi")


def _get_earliest_per_shape(probes: DataFrame, limit: int) -> DataFrame:
    earliest = probes.groupBy("key", "shape").agg(
        F.min(struct(*_SEGMENT_KEYS)).alias("first")
    )
    return top_k_per_key(
        earliest.select("key", "first.*"), ["key"], _SEGMENT_KEYS, limit, "rank"
    )


def _join_earlier_sources(probes: DataFrame, sources: DataFrame) -> DataFrame:
    joined = probes.join(
        sources.select("key", *_SEGMENT_KEYS).toDF("key", *_SOURCE_KEYS), "key"
    )
    return joined.filter(col("source_doc_id") < col("doc_id"))


def _get_candidate_pairs(probes: DataFrame, sources: DataFrame) -> DataFrame:
    return (
        _join_earlier_sources(probes, sources)
        .select(*_SEGMENT_KEYS, *_SOURCE_KEYS)
        .distinct()
    )


def _verified(
    seekers: DataFrame, holders: DataFrame, pairs: DataFrame, settings: PassageSettings
) -> DataFrame:
    sources = holders.select(*_SEGMENT_KEYS, "text").toDF(*_SOURCE_KEYS, "source_text")
    text_pairs = lookup(pairs, sources, _SOURCE_KEYS, "inner").join(
        seekers, _SEGMENT_KEYS
    )
    text_pairs = spread_over_cores(text_pairs, *_SEGMENT_KEYS, *_SOURCE_KEYS)
    align = partial(_align, settings=settings)
    matches = jobs.map_batches(
        text_pairs, lambda batches: verify(align(batches), settings), PASSAGE_SCHEMA
    )
    return matches.distinct()


def _align(batches: jobs.Batches, settings: PassageSettings) -> jobs.Batches:
    """Append the source's shingles and align every occurrence of those shared with the segment."""
    thresholds = settings.min_shingles, settings.similarity
    for chunk in iter_chunks(batches):
        queries, sources = (
            _split(chunk[name], settings) for name in ("text", "source_text")
        )
        alignments = []
        for query, source, source_offset in zip(
            queries, sources, chunk["begin"].to_pylist()
        ):
            positions = np.argsort(source, kind="stable")
            is_candidate = windows.could_match(
                query, source[positions], positions, *thresholds
            )
            if (
                not is_candidate
                or not (
                    shared := windows.find_candidate_positions(
                        query, source, *thresholds
                    )
                ).size
            ):
                alignments.append(np.zeros((3, 0), np.int64))
                continue
            shifts, starts, ends = windows.align_shared_shingles(query, source, shared)
            alignments.append(np.stack([source_offset + shifts, starts, ends]))
        chunk = chunk.append_column("source", pack_matrices(sources))
        chunk = chunk.append_column("alignments", pack_matrices(alignments))
        yield chunk.filter([matrix.size > 0 for matrix in alignments])


def _split(column: pa.Array, settings: PassageSettings) -> list[np.ndarray]:
    """Return an array of shingle hashes for each text."""
    texts = column.dictionary_encode()
    shingles, offsets = hash_shingles(texts.dictionary, settings.shingle_words)
    shingles_by_code = np.split(shingles.view(np.int64), offsets[1:-1])
    return [shingles_by_code[code] for code in texts.indices.to_pylist()]
