"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Both sides are normalised to templates, and short windows of template tokens are joined on their
hash. Aligned windows must fill their slots consistently: each value in the item must map to a
single value in the document, and distinct names must stay distinct. Windows are also joined on
their literal tokens, because names cannot be detected in a copy whose letter case was changed.

The corpus is read once and its texts are not shuffled. A Bloom filter of the benchmark's windows
(at most 16 MB) drops nearly all windows in the task that generates them, with no false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from salestrata.llm import templates
from salestrata.llm.support import arrays, jobs
from salestrata.llm.support.texts import Texts, iter_chunks

_CHUNK_BYTES = 2 << 20
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 27
_FILTER_SHIFTS = (0, 18, 36)
_TOKENS_PER_PLAIN_WORD = 3
_WINDOW_SCHEMA = (
    "id bigint, n_tokens bigint, position bigint, key bigint, "
    "kinds array<tinyint>, tokens array<bigint>"
)

# (width, hashes, start token indices) for a selection of windows of the same width.
_WindowSelection = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for benchmark leak detection.

    A document leaks an item if consistent windows cover at least `min_tokens` of its tokens, or
    the whole item. An item shorter than `window_tokens` is treated as a single window. Items
    shorter than `min_item_tokens` are ignored because they could match by chance.
    """

    window_tokens: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5

    def __post_init__(self):
        if not 1 <= self.min_item_tokens <= self.window_tokens:
            raise ValueError(
                "the shortest item must have from one token to a window's tokens"
            )


@jobs.stored_result
def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair where the document leaks the benchmark item.

    `matched_tokens` counts how many of the item's `item_tokens` were found, and `reparameterised`
    is true if any slot has a different value. Null and empty texts on either side never match.
    Rows with the same ID, including null, are reported together.
    """
    items = benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
    item_windows = jobs.store(
        _extract_windows(items, partial(_item_windows, settings=settings)).distinct()
    )
    counts_by_width = dict(item_windows.groupBy(size("tokens")).count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(counts_by_width.values()))
    )
    select_windows = partial(
        _candidate_windows, widths=sorted(counts_by_width), bloom=bloom
    )
    doc_windows = _extract_windows(
        jobs.select_id_and_text(docs), select_windows
    ).select("id", "position", "key", "tokens")
    matched_windows = doc_windows.toDF("doc_id", "at", "key", "seen").join(
        item_windows.withColumnsRenamed({"id": "item_id", "n_tokens": "item_tokens"}),
        "key",
    )
    by_item = _find_consistent_positions(matched_windows).groupBy(
        "doc_id", "item_id", "item_tokens"
    )
    leaks = by_item.agg(
        count_distinct("place").alias("matched_tokens"),
        bool_or("changed").alias("reparameterised"),
    )
    required_tokens = least("item_tokens", lit(settings.min_tokens))
    return leaks.filter(col("matched_tokens") >= required_tokens)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and a summary of its `benchmark_leaks`."""
    leaks = benchmark_leaks(docs, benchmark, settings)
    summary = leaks.groupBy(col("doc_id").alias("leaking_id")).agg(
        F.sum("matched_tokens").alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    join_condition = col("doc_id").eqNullSafe(col("leaking_id"))
    return (
        docs.select("doc_id")
        .join(summary, join_condition, "left")
        .select(
            "doc_id",
            col("matched_tokens").isNotNull().alias("contaminated"),
            coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows whose own text leaks an item, keeping all columns. IDs may be null or duplicated."""
    row_key = xxhash64("doc_id", "text")
    leaks = benchmark_leaks(
        docs.select(row_key.alias("doc_id"), "text"), benchmark, settings
    )
    key_column = jobs.unique_column_name(docs, "leaking")
    contaminated_keys = (
        leaks.select(col("doc_id").alias(key_column)).distinct().hint("shuffle_hash")
    )
    return docs.join(contaminated_keys, row_key == col(key_column), "left_anti")


def _extract_windows(
    df: DataFrame,
    select_windows: Callable[[templates.Tokens], Iterator[_WindowSelection]],
) -> DataFrame:
    """Tokenize `text` and return the windows from `select_windows`. The ID column must come first."""

    def generate_windows(batches: jobs.Batches) -> jobs.Batches:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            tokens = templates.tokenize(Texts.of(chunk["text"]))
            values = tokens.values.view(np.int64)
            for width, keys, starts in select_windows(tokens):
                row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
                token_indices = (starts[:, None] + np.arange(width)).ravel()
                list_offsets = np.arange(
                    0, len(token_indices) + 1, width, dtype=np.int32
                )
                yield pa.record_batch(
                    {
                        "id": chunk.column(0).take(row_indices),
                        "n_tokens": np.diff(tokens.offsets)[row_indices],
                        "position": starts - tokens.offsets[row_indices],
                        "key": keys.view(np.int64),
                        "kinds": pa.ListArray.from_arrays(
                            list_offsets, tokens.kinds[token_indices]
                        ),
                        "tokens": pa.ListArray.from_arrays(
                            list_offsets, values[token_indices]
                        ),
                    }
                )

    utf8_df = df.withColumn("text", make_valid_utf8("text"))
    return jobs.map_batches(utf8_df, generate_windows, _WINDOW_SCHEMA)


def _item_windows(
    tokens: templates.Tokens, settings: LeakSettings
) -> Iterator[_WindowSelection]:
    """Yield all literal windows, plus template windows for items with enough plain words."""
    lengths = np.diff(tokens.offsets)
    widths = np.minimum(lengths, settings.window_tokens)
    plain_word_counts = arrays.segment_sums(
        tokens.kinds == templates.WORD, tokens.offsets
    )
    for width in np.unique(widths[widths >= settings.min_item_tokens]).tolist():
        items = np.flatnonzero(widths == width)
        window_counts = lengths[items] - width + 1
        starts = arrays.concat_ranges(tokens.offsets[items], window_counts)
        yield width, arrays.rolling_hash(tokens.values, width)[starts], starts
        template_starts = starts[
            np.repeat(
                _TOKENS_PER_PLAIN_WORD * plain_word_counts[items] >= width,
                window_counts,
            )
        ]
        yield width, arrays.rolling_hash(tokens.template(), width)[
            template_starts
        ], template_starts


def _candidate_windows(
    tokens: templates.Tokens, widths: list[int], bloom: Broadcast
) -> Iterator[_WindowSelection]:
    bits = bloom.value
    token_views = (tokens.values, tokens.template())

    def is_bit_set(keys: np.ndarray) -> np.ndarray:
        words = bits.take((keys >> 6).view(np.int64) & len(bits) - 1)
        return words >> (keys & 63) & 1 > 0

    for width in widths:
        in_bounds = arrays.window_fits_in_segment(tokens.offsets, width)
        for view in token_views:
            keys = arrays.rolling_hash(view, width)
            starts = np.flatnonzero(in_bounds & is_bit_set(keys))
            for shift in _FILTER_SHIFTS[1:]:
                starts = starts[is_bit_set(keys[starts] >> shift)]
            yield width, keys[starts], starts


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(
        1 << (max(n_windows, 1) * _FILTER_BITS_PER_WINDOW).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_positions = [
        shiftrightunsigned("key", shift).bitwiseAND(n_bits - 1)
        for shift in _FILTER_SHIFTS
    ]
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("bit") % 64).cast("int")
    )
    words = (
        item_windows.select(explode(array(*bit_positions)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(bit_or(bit_mask).alias("word"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[words["index"].to_numpy()] = words["word"].to_numpy()
    return bits.view(np.uint64)


def _find_consistent_positions(matched_windows: DataFrame) -> DataFrame:
    """Return the item tokens matched by each document, with a `changed` flag for altered values.

    Windows with the same offset between item and document form one alignment, whose slots are
    validated together. Slots alone are not evidence of a leak, so an alignment needs enough plain
    words to fill a third of a window. If an alignment is inconsistent, its verbatim windows still
    count, as do windows that individually have enough plain words, provided those are mutually
    consistent.
    """
    plain_word_count = size(F.filter("kinds", lambda kind: kind == templates.WORD))
    token_pairs = transform(
        "tokens",
        lambda token, index: struct(
            (col("position") + index).alias("place"),
            get("kinds", index).alias("kind"),
            token.alias("was"),
            get("seen", index).alias("now"),
            (col("tokens") == col("seen")).alias("verbatim"),
            (_TOKENS_PER_PLAIN_WORD * plain_word_count >= size("tokens")).alias(
                "telling"
            ),
        ),
    )
    offset = col("at") - col("position")
    alignments = matched_windows.groupBy(
        "doc_id", "item_id", "item_tokens", offset
    ).agg(
        flatten(collect_list(token_pairs)).alias("cells"),
        F.max(size("tokens")).alias("width"),
    )

    def has_unique_mapping(pairs: Column, key_field: str, kinds: list[int]) -> Column:
        slots = F.filter(pairs, lambda pair: pair["kind"].isin(kinds))
        substitutions = transform(
            slots, lambda slot: xxhash64(slot["was"], slot["now"])
        )
        return size(array_distinct(substitutions)) == size(
            array_distinct(slots[key_field])
        )

    def is_consistent(pairs: Column) -> Column:
        slot_kinds = [templates.NUMBER, templates.UNIT, templates.NAME]
        return has_unique_mapping(pairs, "was", slot_kinds) & has_unique_mapping(
            pairs, "now", [templates.NAME]
        )

    plain_words = F.filter("cells", lambda pair: pair["kind"] == templates.WORD)
    has_enough_words = _TOKENS_PER_PLAIN_WORD * size(
        array_distinct(plain_words["place"])
    ) >= col("width")
    consistency_flags = {
        "whole": has_enough_words & is_consistent(col("cells")),
        "in_part": is_consistent(F.filter("cells", lambda pair: pair["telling"])),
    }
    positions = alignments.withColumns(consistency_flags).select("*", inline("cells"))
    is_partial_match = col("in_part") & col("telling")
    valid_positions = positions.filter(
        col("whole") | is_partial_match | col("verbatim")
    )
    return valid_positions.withColumn("changed", col("was") != col("now"))
