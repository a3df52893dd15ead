"""Space-filling curves over a square grid of buckets, 256 x 256 by default."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, shiftright, split

_TILE_BITS = 4
_TILE = 2**_TILE_BITS
BUCKETS = _TILE**2
HILBERT_GRIDS = (BUCKETS, _TILE**3, _TILE**4)

# The Hilbert curve as a state machine (Warren, Hacker's Delight, chapter 16). For a square in
# orientation s, index 4s + q holds the visit order and the orientation of quadrant q.
_VISIT_ORDER = (0, 1, 3, 2, 0, 3, 1, 2, 2, 3, 1, 0, 2, 1, 3, 0)
_NEXT_ORIENTATION = (1, 0, 3, 0, 0, 2, 1, 1, 2, 1, 2, 3, 3, 3, 0, 2)


def z_value(x_bucket: Column, y_bucket: Column) -> Column:
    """Compute the Z-order value: bit i of `x_bucket` maps to bit 2i + 1, of `y_bucket` to 2i."""
    spread_bits = _array_literal(int(f"{bucket:b}", 4) for bucket in range(BUCKETS))
    return get(spread_bits, x_bucket) * 2 + get(spread_bits, y_bucket)


def hilbert_value(
    x_bucket: Column, y_bucket: Column, num_buckets: int = BUCKETS
) -> Column:
    """Compute the Hilbert index of a bucket pair on one of the `HILBERT_GRIDS`.

    Unlike Z-order, the curve is continuous, so any segment covers a compact range in both
    dimensions regardless of file boundaries. The grid is recursively divided into 16 x 16 tiles,
    so one lookup table gives the position within the tile at every level.
    """
    tile_lookup = [
        _traverse_hilbert_tile(*cell)
        for cell in product(range(4), range(_TILE), range(_TILE))
    ]
    positions, orientations = map(_array_literal, zip(*tile_lookup))
    position = lit(0).cast("bigint")
    orientation = lit(0)
    for shift in reversed(range(0, num_buckets.bit_length() - 1, _TILE_BITS)):
        x, y = (shiftright(bucket, shift) % _TILE for bucket in (x_bucket, y_bucket))
        index = (orientation * _TILE + x) * _TILE + y
        position = position * _TILE**2 + get(positions, index)
        orientation = get(orientations, index)
    return position


def _traverse_hilbert_tile(orientation: int, x: int, y: int) -> tuple[int, int]:
    """Return the Hilbert index and curve orientation at (x, y) in a 16 x 16 tile."""
    position = 0
    for bit in reversed(range(_TILE_BITS)):
        index = orientation * 4 + (x >> bit & 1) * 2 + (y >> bit & 1)
        position = position * 4 + _VISIT_ORDER[index]
        orientation = _NEXT_ORIENTATION[index]
    return position, orientation


def _array_literal(numbers: Iterable[int]) -> Column:
    return split(lit(",".join(map(str, numbers))), ",").cast("array<int>")
