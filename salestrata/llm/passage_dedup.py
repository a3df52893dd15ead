"""Remove passages that are near-duplicates of a passage in an earlier document.

1. For each of a few hash functions, every text is reduced to its compact windows, and the windows
   whose min-hash occurs in no other document are dropped.
2. Windows are joined on their min-hash. For each document pair, an interval join keeps the
   positions where enough hash functions agree.
3. Those candidates are verified against the texts by the Jaccard similarity of their word shingles.

No group is expanded into all its pairs. An exact duplicate of a whole text is paired with its first
occurrence and produces no windows. Windows of a hot min-hash key are paired with its earliest few,
which resolves most of them, and `crowded_passages` searches the text where that could miss a match.
A verbatim duplicate is therefore always found, and a near-duplicate of any earlier passage is found
with probability at least `PassageSettings.recall`, however many documents share its min-hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    md5,
    sort_array,
    unhex,
)

from salestrata.llm import compact_windows as windows
from salestrata.llm import crowded_passages
from salestrata.llm.passages import (
    PAIR_KEYS,
    PASSAGE_SCHEMA,
    PassageSettings,
    hash_shingles,
    verify,
)
from salestrata.llm.support import arrays, jobs, packed, spans
from salestrata.llm.support.gathered import (
    collect_flat_array,
    pack_matrices,
    unpack_matrices,
)
from salestrata.llm.support.texts import iter_chunks
from salestrata.operators.joins import lookup, union_by_name
from salestrata.operators.picking import top_k_per_key
from salestrata.operators.skew import is_broadcastable

_WINDOW_FIELDS = ("key", "doc_id", "function", "centre", "before", "after")
_ALIGNED_SCHEMA = "doc_id bigint, source_doc_id bigint, alignments array<bigint>"
# Sentinel hash function id for verbatim matches, which need no agreement from other functions.
_VERBATIM = -1
_WHOLE_TEXT = 2**31 - 1


@jobs.stored_result
def repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per verified passage of `doc_id` duplicated from a lower `source_doc_id`.

    The passage is `n_words` words from `first_word`, or the UTF-8 bytes from `start` to `end`.
    `similarity` compares it to `source_n_words` words from `source_first_word`. Passages may
    overlap. Duplicates within a document are not detected, and rows that share an id count as one
    document. Rows with a null id are ignored, and null, empty and short texts have no passages.
    """
    docs = jobs.select_id_and_text(docs).dropna()
    duplicates = jobs.store(_find_exact_duplicates(docs))
    join_hint = "broadcast" if is_broadcastable(duplicates) else "shuffle_hash"
    unique_docs = docs.join(duplicates.hint(join_hint), "doc_id", "left_anti")
    shared = jobs.store(
        _find_shared_windows(unique_docs, jobs.total_text_bytes(docs), settings)
    )
    earliest = _get_earliest_per_key(shared, settings.sources_per_hash + 1)
    is_source = col("rank") <= settings.sources_per_hash
    hot_key_windows = shared.join(earliest.filter(~is_source), "key", "left_semi")
    segments = jobs.store(
        crowded_passages.find_hot_key_segments(
            _to_segments(docs), hot_key_windows, settings
        )
    )
    verbatim = jobs.store(_find_verbatim_windows(segments, settings))
    matches = union_by_name(
        [
            _join_earlier_sources(shared, earliest.filter(is_source)),
            _join_earlier_sources(verbatim, _get_earliest_per_key(verbatim, 1)),
        ]
    )
    full_alignment = lit([0, 0, _WHOLE_TEXT]).cast("array<bigint>")
    aligned = union_by_name(
        [
            _align_document_pairs(matches, settings),
            duplicates.withColumn("alignments", full_alignment),
        ]
    )
    candidates = jobs.store(_with_source_shingles(docs, jobs.store(aligned), settings))
    verified = jobs.store(_verified(docs, candidates, settings))
    return union_by_name(
        [
            verified,
            *crowded_passages.find_remaining_passages(segments, verified, settings),
        ]
    )


def passage_report(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `removed` byte spans, `source_doc_ids` and remaining `text`."""
    docs_with_spans = _with_removal_spans(
        jobs.select_id_and_text(docs), settings, "cut"
    )
    removal_spans = col("cut")
    return docs_with_spans.select(
        "doc_id",
        spans.spans_to_array(removal_spans).alias("removed"),
        coalesce(removal_spans["source_doc_ids"], array()).alias("source_doc_ids"),
        spans.remove_spans(col("text"), removal_spans).cast("string").alias("text"),
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the passages found by `repeated_passages` from `text`, preserving all columns.

    The earliest document containing a passage keeps it. A document that loses all its words is
    dropped; one that had no words to begin with is kept.
    """
    spans_column = jobs.unique_column_name(docs, "cut")
    remaining_text = spans.remove_spans(col("text"), col(spans_column)).cast("string")
    deduplicated = _with_removal_spans(docs, settings, spans_column).withColumn(
        "text", remaining_text
    )
    return deduplicated.filter(
        col(spans_column).isNull() | col("text").rlike(r"\S")
    ).drop(spans_column)


def _with_removal_spans(
    docs: DataFrame, settings: PassageSettings, spans_column: str
) -> DataFrame:
    passages = repeated_passages(docs, settings).withColumnRenamed("doc_id", "doc_key")
    source_ids = sort_array(collect_set("source_doc_id")).alias("source_doc_ids")
    return spans.with_removal_spans(
        docs, spans.merge_spans(passages, spans.ROW_KEYS, source_ids), spans_column
    )


def _to_segments(docs: DataFrame) -> DataFrame:
    """Represent each document as a single segment."""
    zero = lit(0).cast("bigint")
    return docs.select(
        "*", spans.row_keys()[1], zero.alias("first_word"), zero.alias("start")
    )


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Pair each exact duplicate with the earliest document that has the same text."""
    digests = jobs.store(docs.select("doc_id", unhex(md5("text")).alias("digest")))
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source_doc_id"), F.max("doc_id")
    )
    duplicate_groups = id_ranges.filter(col("max(doc_id)") > col("source_doc_id"))
    pairs = lookup(digests, duplicate_groups, ["digest"], "inner").select(*PAIR_KEYS)
    return pairs.filter(col("doc_id") > col("source_doc_id")).distinct()


def _find_shared_windows(
    docs: DataFrame, text_bytes: int, settings: PassageSettings
) -> DataFrame:
    def generate_windows(batches: jobs.Batches) -> Iterator[packed.Records]:
        for chunk in iter_chunks(batches):
            shingles, offsets = hash_shingles(chunk["text"], settings.shingle_words)
            for function_id in range(settings.hash_functions):
                hashes = arrays.mix64(shingles, function_id)
                yield _build_window_records(
                    chunk["doc_id"].to_numpy(), hashes, offsets, function_id, settings
                )

    # Estimate two windows per passage length and hash function, at about six bytes per word.
    estimated_windows = text_bytes / 3 * settings.hash_functions / settings.min_shingles
    return packed.find_duplicate_key_records(
        docs, generate_windows, _WINDOW_FIELDS, estimated_windows, across="doc_id"
    )


def _build_window_records(
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    function_id: int,
    settings: PassageSettings,
) -> packed.Records:
    first, centre, last = windows.compact_windows(
        hashes, offsets, settings.min_shingles
    )
    rows = np.searchsorted(offsets, centre, "right") - 1
    records = packed.stack_records(
        hashes[centre],
        doc_ids[rows],
        np.full(len(rows), function_id),
        centre - offsets[rows],
        centre - first,
        last - centre,
        np.zeros(len(rows), bool),
    )
    # Repetitive text produces runs of nested windows with the same min-hash. Truncate each run once
    # it is long enough to make that min-hash a hot key; the verbatim lookup covers the rest.
    run_offsets = arrays.run_offsets(records[0] ^ last)
    index_in_run = np.arange(len(rows)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    return records.compress(index_in_run <= settings.sources_per_hash, axis=1)


def _find_verbatim_windows(segments: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return a window for each minimum-length passage in the segments that recurs verbatim."""
    shared = crowded_passages.find_shared_phrases(segments, settings.min_words)
    constants = {"function": _VERBATIM, "before": 0, "after": settings.min_shingles - 1}
    literal_columns = [lit(value).alias(name) for name, value in constants.items()]
    return shared.select(
        "key", "doc_id", col("position").alias("centre"), *literal_columns
    )


def _get_earliest_per_key(window_records: DataFrame, k: int) -> DataFrame:
    return jobs.store(
        top_k_per_key(window_records, ["key"], ["doc_id", "centre"], k, "rank")
    )


def _join_earlier_sources(window_records: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each window to the source windows with the same key in earlier documents."""
    source_columns = [
        col(name).alias(f"source_{name}") for name in ("doc_id", *_WINDOW_FIELDS[3:])
    ]
    joined = window_records.join(sources.select("key", *source_columns), "key")
    return joined.filter(col("source_doc_id") < col("doc_id"))


def _align_document_pairs(matches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Compute the alignments (shift, start, end) at which to compare each document pair."""

    def align(batches: jobs.Batches) -> jobs.Batches:
        for batch in batches:
            alignments = [
                _compute_alignments(pair, settings)
                for pair in unpack_matrices(batch["matches"], 7)
            ]
            rows = batch.select(PAIR_KEYS).append_column(
                "alignments", pack_matrices(alignments)
            )
            yield rows.filter([pair.size > 0 for pair in alignments])

    window_columns = [
        col(f"{prefix}{name}")
        for prefix in ("", "source_")
        for name in _WINDOW_FIELDS[3:]
    ]
    is_candidate = (F.min("function") == _VERBATIM) | (
        _count_hash_functions() >= settings.min_agreeing
    )
    by_pair = matches.repartition(*PAIR_KEYS).groupBy(*PAIR_KEYS)
    pairs = by_pair.agg(
        collect_flat_array(col("function"), *window_columns).alias("matches"),
        is_candidate.alias("possible"),
    )
    return jobs.map_batches(pairs.filter("possible"), align, _ALIGNED_SCHEMA)


def _compute_alignments(matches: np.ndarray, settings: PassageSettings) -> np.ndarray:
    length = settings.min_shingles
    function_ids = matches[0]
    centres = matches[1]
    source_centres = matches[4]
    is_minhash = function_ids != _VERBATIM
    has_consensus = is_minhash.copy()
    for centre, before, after in (matches[1:4], matches[4:7]):
        starts = centre - before
        ends = centre + after - length + 2
        consensus_args = (
            function_ids[is_minhash],
            starts[is_minhash],
            ends[is_minhash],
            settings.min_agreeing,
        )
        has_consensus &= windows.overlap_mask(
            starts, ends, windows.find_consensus_intervals(*consensus_args)
        )
    is_candidate = has_consensus | ~is_minhash
    shifts = (source_centres - centres)[is_candidate]
    centres = centres[is_candidate]
    return windows.merge_alignments(shifts, centres - length + 1, centres + length)


def _with_source_shingles(
    docs: DataFrame, aligned: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Add the slice of source shingles covered by the alignments, and its start offset.

    The slice extends one passage length on each side, in case a sentence was moved.
    """
    margin = settings.min_shingles

    def extract_excerpts(batches: jobs.Batches) -> jobs.Batches:
        for chunk in iter_chunks(batches):
            texts = chunk["text"].dictionary_encode()
            shingles, offsets = hash_shingles(texts.dictionary, settings.shingle_words)
            excerpt_starts, excerpts = [], []
            rows = zip(
                texts.indices.to_pylist(), unpack_matrices(chunk["alignments"], 3)
            )
            for text_index, (shifts, starts, ends) in rows:
                source_shingles = shingles[
                    offsets[text_index] : offsets[text_index + 1]
                ].view(np.int64)
                excerpt_starts.append(max((starts + shifts).min() - margin, 0))
                excerpts.append(
                    source_shingles[
                        None, excerpt_starts[-1] : (ends + shifts).max() + margin
                    ]
                )
            output_batch = chunk.drop_columns("text").append_column(
                "begin", np.array(excerpt_starts)
            )
            yield output_batch.append_column("source", pack_matrices(excerpts))

    sources = docs.withColumnRenamed("doc_id", "source_doc_id")
    joined = sources.join(aligned.hint("shuffle_hash"), "source_doc_id")
    schema = f"{_ALIGNED_SCHEMA}, begin bigint, source array<bigint>"
    return jobs.map_batches(
        joined.select(*aligned.columns, "text"), extract_excerpts, schema
    )


def _verified(
    docs: DataFrame, candidates: DataFrame, settings: PassageSettings
) -> DataFrame:
    joined = _to_segments(docs).join(candidates, "doc_id")
    return jobs.map_batches(
        joined, partial(verify, settings=settings), PASSAGE_SCHEMA
    ).distinct()


def _count_hash_functions() -> Column:
    return bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), "function"))
    )
