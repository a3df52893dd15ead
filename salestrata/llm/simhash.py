"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, some segment
differs in at most one bit. Masking that bit with a wildcard makes the two segments equal. Each
single-wildcard variant of each segment therefore serves as a signature: an equi-join on signatures
generates candidates that include every near-duplicate pair, and Hamming distance verifies them.

Exact duplicates share a fingerprint, so their signatures are generated once. Skewed signatures are
not joined directly: the same scheme is applied to the remaining bits, which splits the bucket
without losing any pairs.
"""

import math
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from salestrata.llm.support import arrays, jobs
from salestrata.llm.support.components import connected_components
from salestrata.llm.support.texts import Texts
from salestrata.operators.joins import lookup, union_by_name

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@jobs.stored_result
def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and cluster `component_id`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Each cluster
    is a connected component, identified by its minimum `doc_id`. Null, empty and blank texts have
    fingerprint zero and are linked as usual. Duplicate rows are preserved. Rows with a null id can
    link other rows but never supply the cluster id, so a cluster of only such rows has a null id.
    """
    doc_fingerprints = jobs.store(fingerprints(docs, shingle_words))
    distinct = jobs.store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_near_duplicate_pairs(distinct, max_distance))
    with_roots = jobs.store(
        distinct.join(roots, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = lookup(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup(doc_fingerprints, clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Ties on id are broken by ascending text. Rows with a null id are always kept.
    """
    clusters = near_duplicate_classes(docs, shingle_words, max_distance)
    canonical_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    rank_col = jobs.unique_column_name(docs, "copy")
    # Most ids are canonical, too many to broadcast, and the window needs this shuffle anyway.
    ranked = docs.join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    ).withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    deduped = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return docs.filter(col("doc_id").isNull()).unionByName(deduped)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and the SimHash `fingerprint` of its full text.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    Words are split on ASCII whitespace, lowercased (A to Z only) and joined with a single space. A
    text with fewer than `shingle_words` words is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    docs = jobs.select_id_and_text(docs)
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    metrics = jobs.compute_text_metrics(docs, fingerprint_batch, "fingerprint bigint")
    return docs.select("doc_id", metrics["fingerprint"].alias("fingerprint"))


def find_near_duplicate_pairs(
    distinct: DataFrame, max_distance: int, bucket_limit: int = 512
) -> DataFrame:
    """Find all pairs `a` < `b` of distinct `fingerprint` values within `max_distance` bits.

    `bucket_limit` is the number of fingerprints per signature above which a bucket is split. It
    affects performance only, not the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS - 1} bits")
    n_segments = max_distance // 2 + 1
    entries = distinct.select(
        "fingerprint",
        col("fingerprint").alias("rest"),
        lit(0).cast("bigint").alias("signature"),
        lit(0).alias("wildcards"),
        lit(0).cast("bigint").alias("hidden"),
    )
    pair_dfs, remaining_bits = [], _FINGERPRINT_BITS
    while True:
        width = math.ceil(remaining_bits / n_segments)
        remaining_bits -= width
        entries = _expand_signatures(entries, n_segments, width).filter(
            col("wildcards") <= max_distance
        )
        bucket_sizes = entries.groupBy("signature").count()
        skewed_keys = jobs.store(
            bucket_sizes.filter(col("count") > bucket_limit).select("signature")
        )
        if not remaining_bits or skewed_keys.isEmpty():
            return union_by_name(
                [*pair_dfs, _verify_candidate_pairs(entries, max_distance)]
            ).distinct()
        pair_dfs.append(
            _verify_candidate_pairs(
                entries.join(skewed_keys, "signature", "left_anti"), max_distance
            )
        )
        entries = jobs.store(entries.join(skewed_keys, "signature", "left_semi"))


def _compute_fingerprints(texts: Texts, shingle_words: int) -> dict[str, np.ndarray]:
    hashes, offsets = _hash_shingles(texts.lower(), shingle_words)
    bin_offsets = arrays.offsets_to_segment_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return {"fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")}


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    padded_lengths = words.ends - words.starts + 1
    word_starts = arrays.lengths_to_offsets(padded_lengths)
    normalised = texts.data.take(
        arrays.concat_ranges(words.starts, padded_lengths), mode="clip"
    )
    normalised[word_starts[1:] - 1] = ord(" ")

    word_counts = np.diff(words.offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    first_words = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    ends = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    buffer = normalised.tobytes()
    shingles = (
        buffer[start:end]
        for start, end in zip(word_starts[first_words].data, ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(first_words)
    )
    return hashes, arrays.lengths_to_offsets(shingle_counts)


def _expand_signatures(entries: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Extend each signature with every single-wildcard variant of each segment of `rest`.

    Identical segments match at every wildcard position. To avoid duplicate pairs, only a segment's
    first position may mask equal bits. `wildcards` counts the wildcards at other positions, and
    `hidden` stores the bits they mask.
    """
    bit = col("bit")
    wildcard = bit % width
    start = bit - wildcard
    low_bits = col("rest").bitwiseAND(bitwise_not(_shift_left(lit(-1), start)))
    high_bits = _shift_right_unsigned(col("rest"), start)
    segment = high_bits.bitwiseAND(
        _shift_right_unsigned(lit(-1), lit(_FINGERPRINT_BITS - width))
    )
    variant = segment.bitwiseOR(_shift_left(lit(1), wildcard))
    increment = (wildcard > 0).cast("int")
    return entries.withColumn(
        "bit", explode(lit(list(range(n_segments * width))))
    ).select(
        "fingerprint",
        low_bits.bitwiseOR(
            _shift_left(shiftrightunsigned(high_bits, width), start)
        ).alias("rest"),
        xxhash64("signature", bit, variant).alias("signature"),
        (col("wildcards") + increment).alias("wildcards"),
        (
            _shift_left(col("hidden"), increment)
            + getbit(segment, wildcard) * increment
        ).alias("hidden"),
    )


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    signatures = entries.select("signature", "fingerprint", "wildcards", "hidden")
    # Force a sort-merge join: the planner's size estimate ignores the explode, so it would broadcast.
    left = signatures.alias("one")
    right = signatures.hint("merge").alias("other")

    def hamming_distance(name: str) -> Column:
        return bit_count(col(f"one.{name}").bitwiseXOR(col(f"other.{name}")))

    join_condition = (
        (col("one.signature") == col("other.signature"))
        & (col("one.fingerprint") < col("other.fingerprint"))
        & (
            hamming_distance("hidden") * 2
            == col("one.wildcards") + col("other.wildcards")
        )
        & (hamming_distance("fingerprint") <= max_distance)
    )
    return (
        left.join(right, join_condition)
        .select("one.fingerprint", "other.fingerprint")
        .toDF("a", "b")
    )


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), bits)


def _shift_right_unsigned(value: Column, bits: Column) -> Column:
    return call_function("shiftrightunsigned", value.cast("bigint"), bits)
