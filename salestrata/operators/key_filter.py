"""Reduce shuffle volume by pre-filtering rows with a Bloom filter.

A key set too large to broadcast can still fit in a Bloom filter at a few bits per key. The filter
has false positives but no false negatives, so matches always go on to an exact join or aggregation.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from salestrata.operators.skew import (
    get_broadcast_threshold,
    is_broadcastable,
    materialize_if_large,
)
from salestrata.sources.scratch import materialize

# A key sets one bit in each 64-bit word of its block.
_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")
# These loads give false positive rates of about 0.3% and 40%, respectively.
_TARGET_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 100


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` blocks, materialized as one row per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter | None:
        """Build a filter from one materialized column, or return None if too large to broadcast.

        The filter can only be probed with columns of the same data type.
        """
        return cls.of_hashes(keys_df.select(xxhash64(*keys_df.columns).alias("hash")))

    @classmethod
    def of_hashes(cls, hashes_df: DataFrame) -> BloomFilter | None:
        """Build a filter as in `of`, from precomputed `xxhash64` values in the `hash` column."""
        max_blocks = _max_broadcast_blocks(hashes_df)
        if (
            max_blocks < 1
            or (num_keys := hashes_df.count()) > max_blocks * _MAX_KEYS_PER_BLOCK
        ):
            return None
        num_blocks = min(max_blocks, num_keys // _TARGET_KEYS_PER_BLOCK + 1)
        block, masks = _bit_positions(col("hash"), num_blocks)
        words = [bit_or(mask).alias(word) for word, mask in masks.items()]
        return cls(
            materialize(hashes_df.groupBy(block.alias("_block")).agg(*words)),
            num_blocks,
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and possible matches, without a shuffle."""
        block, masks = _bit_positions(xxhash64(key), self.size)
        bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        might_contain = reduce(operator.and_, bit_checks, col("_block") == block)
        blocks_df = broadcast(self.blocks)
        return df.join(blocks_df, might_contain, "left_anti"), df.join(
            blocks_df, might_contain, "left_semi"
        )


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into rows with known unique keys and possible duplicates.

    Only key hashes are shuffled. The first result is empty if the input is too small to benefit, or
    if there are too many duplicate keys for a Bloom filter. Null is treated as a regular key.
    """
    if not is_broadcastable(df) and _max_broadcast_blocks(df) > 0:
        counts_df = df.groupBy(xxhash64(key).alias("hash")).count()
        duplicate_hashes_df = materialize(
            counts_df.filter(col("count") > 1).select("hash")
        )
        if bloom_filter := BloomFilter.of_hashes(duplicate_hashes_df):
            return bloom_filter.split(df, key)
    return df.limit(0), df


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join materialized rows against one key column. Most unmatched rows skip the shuffle."""
    (key,) = keys_df.columns
    unmatched_df, candidates_df = df.limit(0), df
    if (
        not is_broadcastable(df)
        and _max_broadcast_blocks(df) > 0
        and keys_df.dtypes == df.select(key).dtypes
    ):
        keys_df = materialize_if_large(keys_df)
        if not is_broadcastable(keys_df) and (bloom_filter := BloomFilter.of(keys_df)):
            unmatched_df, candidates_df = bloom_filter.split(df, key)
    return unmatched_df.unionByName(candidates_df.join(keys_df, key, "left_anti"))


def _max_broadcast_blocks(df: DataFrame) -> int:
    return get_broadcast_threshold(df.sparkSession) // (8 * len(_WORD_COLUMNS))


def _bit_positions(
    key_hash: Column, num_blocks: int
) -> tuple[Column, dict[str, Column]]:
    """Return the block index and one bit mask per word, derived from disjoint bits of the hash."""
    one, masks = lit(1).cast("bigint"), {}
    for index, word in enumerate(_WORD_COLUMNS):
        position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        masks[word] = call_function("shiftleft", one, position)
    return shiftrightunsigned(key_hash, 6 * len(_WORD_COLUMNS)) % num_blocks, masks
