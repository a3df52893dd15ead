"""Small numpy building blocks for the work inside a task."""

from collections.abc import Iterable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers, one to one. Each seed gives another permutation."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * GOLDEN_RATIO_64 % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per position of some equally long columns of 64-bit integers."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column.view(np.uint64))
    return hashes


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, built by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return mix64(hashes, width)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values, built by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each piece begins when pieces of these lengths are joined, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)` for each pair, joined."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece, which is zero for an empty one. The pieces cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal ones."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last ends."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of true flags that stay within one piece."""
    joined = np.zeros(len(flags) + 1, bool)
    np.logical_and(flags[1:], flags[:-1], out=joined[1:-1])
    joined[offsets] = False
    return np.flatnonzero(flags > joined[:-1]), np.flatnonzero(flags > joined[1:]) + 1


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, as sorted intervals that do not touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs at another position too."""
    order = np.argsort(values)
    same = np.flatnonzero(~is_run_start(values[order]))
    repeated = np.zeros(len(values), bool)
    repeated[order[same]] = repeated[order[same - 1]] = True
    return repeated


def window_fits_in_segment(offsets: np.ndarray, width: int) -> np.ndarray:
    """For every window of `width` elements, whether it lies within one piece."""
    spoilt = np.minimum(np.diff(offsets), width - 1)
    fits = np.ones(offsets[-1], bool)
    fits[concat_ranges(offsets[1:] - spoilt, spoilt)] = False
    return fits[: max(offsets[-1] - width + 1, 0)]


def window_offsets(offsets: np.ndarray, width: int) -> np.ndarray:
    """The offsets of the pieces' windows, once those that cross a border are left out."""
    return lengths_to_offsets(np.maximum(np.diff(offsets) - width + 1, 0))
