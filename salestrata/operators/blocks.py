"""Convert range joins to equi-joins using segment tree decomposition.

A block is an aligned interval of 2^level integers. Any range is covered exactly by at most two
blocks per level, and a value is in the range if and only if one of those blocks contains it.
Ranges and values can therefore be joined on a block key instead of being compared pairwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    when,
)


@dataclass(frozen=True)
class Blocks:
    """Block decomposition of one axis. The two `keys` columns identify a row's block."""

    axis: str

    @property
    def keys(self) -> list[str]:
        return [f"{self.axis}_level", f"{self.axis}_index"]

    def covering(
        self, df: DataFrame, low: Column, high: Column, num_levels: Column
    ) -> DataFrame:
        """Explode each row into the minimal set of blocks covering `low` to `high`, inclusive.

        `num_levels` must be at least the `bit_length` of the range's size, and at most 64. Rows
        with an empty or null range produce no blocks and are dropped.
        """
        level_col, index_col = self.keys
        level = col(level_col)
        first = _shift_right(low, level) + _has_remainder(low, level)
        last = _shift_right(high, level) - _has_remainder(bitwise_not(high), level)
        # An edge block is needed only if its sibling, and thus its parent, extends past the range.
        edge_blocks = array(when(first % 2 != 0, first), when(last % 2 == 0, last))
        return (
            self._with_levels(df, num_levels)
            .filter(first <= last)
            .withColumn(index_col, explode(edge_blocks))
            .filter(col(index_col).isNotNull())
        )

    def containing(self, df: DataFrame, value: Column, num_levels: Column) -> DataFrame:
        """Explode each row into the blocks that contain `value`, one per level."""
        level_col, index_col = self.keys
        index = _shift_right(value, col(level_col))
        return self._with_levels(df, num_levels).withColumn(index_col, index)

    def _with_levels(self, df: DataFrame, num_levels: Column) -> DataFrame:
        return df.withColumn(
            self.keys[0], explode(sequence(lit(0), num_levels - 1, lit(1)))
        )


def bit_length(value: Column) -> Column:
    """Return the number of binary digits in a positive integer."""
    return length(F.bin(value))


def _shift_right(value: Column, level: Column) -> Column:
    return call_function("shiftright", value.cast("bigint"), level)


def _has_remainder(value: Column, level: Column) -> Column:
    return (
        call_function("shiftleft", _shift_right(value, level), level) != value
    ).cast("int")
