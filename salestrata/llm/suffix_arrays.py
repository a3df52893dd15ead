"""Suffix array and longest common prefix (LCP) array construction for one text shard, in numpy."""

import numpy as np

from salestrata.llm.support import arrays
from salestrata.llm.support.texts import read_uint64_windows

_INITIAL_SORT_DEPTH = 7
_LANE_LENGTH = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. `data` must be under 2**31 bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same prefix form a group,
    ranked by its position in the array. Each pass sorts only the groups that still have ties, by
    the rank of the suffix `depth` bytes ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    prefix_lengths = np.minimum(np.arange(size, 0, -1), _INITIAL_SORT_DEPTH).view(
        np.uint64
    )
    keys = read_uint64_windows(data)[:-1].byteswap() >> 8 << 8 | prefix_lengths
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    positions = suffixes = np.arange(size)
    depth = _INITIAL_SORT_DEPTH
    while len(positions):
        order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[order]
        is_group_start = arrays.is_run_start(keys[order])
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(positions * is_group_start) + 1
        )
        ties = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[ties]
        suffixes = suffixes[ties]
        keys = group_ranks[ties] << 32 | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in `suffix_array`.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one from one
    suffix to the next, so comparison resumes from there. The text is split into lanes that are
    processed together, comparing eight bytes per step.
    """
    size = len(data)
    uint64_windows = read_uint64_windows(data).copy()
    predecessors = np.empty(size, np.int64)
    lcp = np.zeros(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    positions = np.arange(0, size, _LANE_LENGTH)
    lane_ends = np.minimum(positions + _LANE_LENGTH, size)
    n_matched = np.zeros(len(positions), np.int64)
    while len(positions):
        previous = predecessors[positions]
        diff_bits = (
            uint64_windows[positions + n_matched] ^ uint64_windows[previous + n_matched]
        )
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        prefix_lengths = np.minimum(
            n_matched + equal_bytes, size - np.maximum(positions, previous)
        )
        lcp[positions] = prefix_lengths
        is_finished = prefix_lengths < n_matched + 8
        positions = positions + is_finished
        n_matched = np.maximum(prefix_lengths - is_finished, 0)
        is_active = positions < lane_ends
        positions = positions[is_active]
        n_matched = n_matched[is_active]
        lane_ends = lane_ends[is_active]
    return lcp[suffix_array]


def merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs of records sorted by their first field, using binary search for insertion."""
    if len(runs) == 1:
        return runs[0]
    middle = len(runs) // 2
    left = merge_sorted_runs(runs[:middle])
    right = merge_sorted_runs(runs[middle:])
    return np.insert(left, np.searchsorted(left[0], right[0]), right, axis=1)
