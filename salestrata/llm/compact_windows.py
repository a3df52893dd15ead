"""Compact windows (Peng, Wang and Deng, 2023) and passage matching for texts that share them.

In the Cartesian tree of a text's shingle hashes, each node is the minimum hash in the range covered
by its subtree. Every subsequence within that range that contains the node has the node as its
min-hash, so a single (`first`, `centre`, `last`) window represents all of them. Only about
`2 / length` of the nodes are wide enough to hold a subsequence of a given length.

Positions are measured in shingles, and intervals are half-open.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from salestrata.llm.support import arrays

_COMPARISON_BATCH_SIZE = 1 << 20
_COUNTED_LENGTHS = 3
_ROUNDING_TOLERANCE = 1e-6


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `first`, `centre` and `last` for every tree node covering at least `length` hashes.

    `offsets` splits the hashes into texts, each with its own tree. When hashes tie, the leftmost
    is the ancestor.
    """
    centres = _find_window_minima(hashes, offsets, length)
    text_indices = np.searchsorted(offsets, centres, "right") - 1
    nodes = np.arange(len(centres))
    node_offsets = np.searchsorted(centres, offsets)
    first_node = node_offsets[text_indices]
    last_node = node_offsets[text_indices + 1] - 1

    # If a node covers `length` hashes, so do its ancestors, so its subtree is bounded by the
    # nearest centres with a smaller hash.
    values = hashes[centres]
    sparse_table = [values]
    while (step := 1 << len(sparse_table) - 1) * 2 < np.diff(node_offsets).max(
        initial=0
    ):
        sparse_table.append(
            np.minimum(sparse_table[-1][:-step], sparse_table[-1][step:])
        )
    left = right = nodes
    for level in reversed(range(len(sparse_table))):
        step, minima = 1 << level, sparse_table[level]
        can_extend = (left - step >= first_node) & (
            minima.take(left - step, mode="clip") > values
        )
        left = left - step * can_extend
        can_extend = (right + step <= last_node) & (
            minima.take(right + 1, mode="clip") >= values
        )
        right = right + step * can_extend
    first = np.where(
        left > first_node,
        centres.take(left - 1, mode="clip") + 1,
        offsets[text_indices],
    )
    end = np.where(
        right < last_node,
        centres.take(right + 1, mode="clip"),
        offsets[text_indices + 1],
    )
    return first, centres, end - 1


def find_consensus_intervals(
    function_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_votes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interval join: find where intervals of at least `min_votes` distinct hash functions overlap."""
    key_prefix = function_ids.astype(np.int64) << 32
    starts, ends = (
        packed & 0xFFFFFFFF
        for packed in arrays.merge_intervals(starts + key_prefix, ends + key_prefix)
    )
    overlap_starts = np.sort(starts)[min_votes - 1 :]
    overlap_ends = np.sort(ends)[: len(overlap_starts)]
    return arrays.merge_intervals(
        overlap_starts[overlap_starts < overlap_ends],
        overlap_ends[overlap_starts < overlap_ends],
    )


def overlap_mask(
    starts: np.ndarray, ends: np.ndarray, others: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return a mask of intervals overlapping any of `others`, which must be sorted and disjoint."""
    return np.searchsorted(others[0], ends) > np.searchsorted(
        others[1], starts, "right"
    )


def merge_alignments(
    shifts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge text intervals that have the same shift relative to the source."""
    key_prefix = shifts.astype(np.int64) << 32
    starts, ends = arrays.merge_intervals(
        np.maximum(starts, 0) + key_prefix, ends + key_prefix
    )
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def find_dense_groups(
    positions: np.ndarray, length: int, min_density: float, slack: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return index ranges of sorted positions that span at least `length` and meet `min_density`.

    A range may fall short of that density by up to `slack` positions.
    """
    surplus = np.arange(len(positions)) - min_density * positions
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    last_indices = (
        np.searchsorted(
            -suffix_max,
            1 - min_density + slack + _ROUNDING_TOLERANCE - surplus,
            "right",
        )
        - 1
    )
    first_indices = np.flatnonzero(positions[last_indices] - positions + 1 >= length)
    return arrays.merge_intervals(first_indices, last_indices[first_indices] + 1)


def could_match(
    text: np.ndarray,
    source_keys: np.ndarray,
    source_positions: np.ndarray,
    length: int,
    threshold: float,
) -> bool:
    """Return False only if no source with these shingles and positions has a similar passage.

    Matching shingles must cover enough of a passage across the text and source combined. The source
    passage can be shorter by at most the spread of the shifts between the two. `source_keys` must
    be sorted, with ties ordered by position.
    """
    first_indices = source_keys.searchsorted(text)
    shared_positions = np.flatnonzero(
        source_keys.take(first_indices, mode="clip") == text
    )
    if len(shared_positions) < int(threshold * length):
        return False
    overlap_ratio = threshold / (1 + threshold)
    for low, high in zip(*find_dense_groups(shared_positions, length, threshold)):
        positions = shared_positions[low:high]
        last_indices = source_keys.searchsorted(text[positions], "right") - 1
        shift_range = (source_positions[last_indices] - positions).max() - (
            source_positions[first_indices[positions]] - positions
        ).min()
        if find_dense_groups(
            positions, length, 2 * overlap_ratio, overlap_ratio * shift_range
        )[0].size:
            return True
    return False


def find_candidate_positions(
    text: np.ndarray, source: np.ndarray, length: int, threshold: float
) -> np.ndarray:
    """Return positions of shared shingles, pruning those where no passage can reach `threshold`.

    Repetitive texts produce a very large number of alignments, even when they share few distinct
    shingles.
    """
    is_shared = np.isin(text, source)
    shared_positions = np.flatnonzero(is_shared)
    candidates = [shared_positions[:0]]
    for low, high in zip(*find_dense_groups(shared_positions, length, threshold)):
        span = slice(shared_positions[low], shared_positions[high - 1] + 1)
        slack = (
            1 / threshold
            - 1
            + _ROUNDING_TOLERANCE
            - _unshared_ratio_lower_bound(text[span], is_shared[span], length)
        )
        if slack >= 0 and slack >= _unshared_ratio_lower_bound(
            source, np.isin(source, text[span]), length
        ):
            candidates.append(shared_positions[low:high])
    return np.concatenate(candidates)


def align_shared_shingles(
    text: np.ndarray, source: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Align the text's shingles at `positions` with every matching shingle in the source."""
    order = np.argsort(source)
    sorted_source = source[order]
    query_shingles = text[positions]
    first_indices = np.searchsorted(sorted_source, query_shingles)
    counts = np.searchsorted(sorted_source, query_shingles, "right") - first_indices
    if not counts.any():
        return np.zeros((3, 0), np.int64)
    alignments = []
    for low, high in pairwise(
        arrays.run_offsets(np.cumsum(counts) // _COMPARISON_BATCH_SIZE)
    ):
        text_positions = np.repeat(positions[low:high], counts[low:high])
        source_positions = order[
            arrays.concat_ranges(first_indices[low:high], counts[low:high])
        ]
        alignments.append(
            merge_alignments(
                source_positions - text_positions, text_positions, text_positions + 1
            )
        )
    return merge_alignments(*np.concatenate(alignments, axis=1))


def find_similar_passages(
    text: np.ndarray,
    source: np.ndarray,
    alignments: np.ndarray,
    length: int,
    threshold: float,
) -> Iterator[Passage]:
    """Verify alignments and yield passages whose shingle sets meet the Jaccard `threshold`.

    A passage is a chain of runs of matching shingles, with at least `length` shingles in both the
    text and the source. The runs may appear in any order in the source. For each starting run, the
    longest passage is yielded if it covers new positions.
    """
    covered = np.zeros(len(text), bool)
    for runs in _candidate_run_sets(text, source, alignments, length, threshold):
        if all(covered[start:end].all() for _, start, end in runs.T):
            continue
        for passage in _chain_runs(
            text, source, _drop_nested_runs(runs), length, threshold
        ):
            if not covered[passage.start : passage.end].all():
                covered[passage.start : passage.end] = True
                yield passage


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of the distinct values in two arrays."""
    left_size, right_size, union_size = (
        np.count_nonzero(arrays.is_run_start(np.sort(values)))
        for values in (left, right, np.concatenate([left, right]))
    )
    return (left_size + right_size - union_size) / union_size


def _unshared_ratio_lower_bound(
    shingles: np.ndarray, is_shared: np.ndarray, length: int
) -> float:
    """Return a lower bound on any passage's ratio of distinct unshared to shared shingles.

    A long passage has at least the unshared shingles of its prefix, and at most all shared ones.
    """
    window_size = min(_COUNTED_LENGTHS * length, len(shingles))
    order = np.argsort(shingles, kind="stable")
    prev_occurrence = np.repeat([-1, len(shingles)], [len(shingles), window_size])
    duplicates = np.flatnonzero(~arrays.is_run_start(shingles[order]))
    prev_occurrence[order[duplicates]] = order[duplicates - 1]
    is_shared = np.append(is_shared, np.zeros(window_size, bool))
    total_shared = np.count_nonzero(is_shared & (prev_occurrence < 0))
    starts = np.flatnonzero(is_shared)
    batch_size = _COMPARISON_BATCH_SIZE // window_size + 1
    min_ratio = np.inf
    for batch_start in range(0, len(starts), batch_size):
        positions = starts[batch_start : batch_start + batch_size, None] + np.arange(
            window_size
        )
        is_new, is_end = (
            prev_occurrence[positions] < positions[:, :1],
            is_shared[positions],
        )
        shared_counts, unshared_counts = (
            (is_new & mask).cumsum(1, np.int32) for mask in (is_end, ~is_end)
        )
        is_end[:, : length - 1] = False
        min_ratio = (unshared_counts[is_end] / shared_counts[is_end]).min(
            initial=min_ratio
        )
        min_ratio = (
            unshared_counts[positions[:, -1] < starts[-1], -1] / total_shared
        ).min(initial=min_ratio)
    return min_ratio


def _find_window_minima(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return positions that are the leftmost minimum of `length` consecutive hashes in a text."""
    minima = hashes
    argmin = np.zeros(len(hashes), np.min_scalar_type(length))
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        right_is_smaller = minima[step:] < minima[:-step]
        argmin = argmin[:-step] + right_is_smaller * (
            argmin[step:] + step - argmin[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    is_new_minimum = np.ones(len(argmin), bool)
    is_new_minimum[1:] = argmin[1:] + 1 != argmin[:-1]
    is_new_minimum[offsets[offsets < len(is_new_minimum)]] = True
    starts = np.flatnonzero(
        is_new_minimum & arrays.window_fits_in_segment(offsets, length)
    )
    return starts + argmin[starts]


def _candidate_run_sets(
    text: np.ndarray,
    source: np.ndarray,
    alignments: np.ndarray,
    length: int,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield the aligned runs, then those plus runs moved to other shifts, then the runs per shift.

    A moved sentence has no alignment of its own unless it happens to contain a min-hash. When the
    source has repeated content, the runs of one occurrence can mask those of a better match.
    """
    runs = _find_matching_runs(text, source, alignments)
    yield runs
    starts, ends = arrays.merge_intervals(*np.minimum(alignments[1:], len(text)))
    positions = arrays.concat_ranges(starts, ends - starts)
    unmatched = positions[
        ~overlap_mask(positions, positions + 1, arrays.merge_intervals(*runs[1:]))
    ]
    if (
        unmatched.size
        and (moved_runs := align_shared_shingles(text, source, unmatched)).size
    ):
        runs = np.concatenate([runs, moved_runs], axis=1)
        yield runs
    runs = runs[:, np.argsort(runs[0])]
    group_offsets = arrays.run_offsets(runs[0])
    if len(group_offsets) > 2:
        matches_per_shift = arrays.segment_sums(runs[2] - runs[1], group_offsets)
        for group in np.flatnonzero(matches_per_shift >= int(threshold * length)):
            yield runs[:, group_offsets[group] : group_offsets[group + 1]]


def _chain_runs(
    text: np.ndarray,
    source: np.ndarray,
    runs: np.ndarray,
    length: int,
    threshold: float,
) -> Iterator[Passage]:
    """For each starting run, yield the longest passage that ends after the previous passage.

    A chain is a candidate if it would meet `threshold` assuming all its shingles were distinct. Its
    match count is compared with its span in the text and its min-to-max span in the source.
    """
    shifts, starts, ends = runs
    cumulative_matches = np.cumsum(ends - np.maximum(starts, np.append(0, ends)[:-1]))
    matches_before = cumulative_matches - (ends - starts)
    # A candidate chain cannot extend past the last run at which matches cover enough of its text.
    suffix_max = np.maximum.accumulate((cumulative_matches - threshold * ends)[::-1])[
        ::-1
    ]
    limits = np.searchsorted(
        -suffix_max, threshold * starts - matches_before + _ROUNDING_TOLERANCE, "right"
    )
    max_ends, covered_end = ends[limits - 1], 0
    for run in np.flatnonzero(max_ends - starts >= length).tolist():
        if max_ends[run] <= covered_end:
            continue
        start = int(starts[run])
        chain = slice(run, limits[run])
        source_starts = np.minimum.accumulate(starts[chain] + shifts[chain])
        source_ends = np.maximum.accumulate(ends[chain] + shifts[chain])
        sizes = ends[chain] - start
        match_counts = cumulative_matches[chain] - matches_before[run]
        is_candidate = (
            match_counts
            / (sizes + np.maximum(source_ends - source_starts - match_counts, 0))
            >= threshold
        )
        is_candidate &= (np.minimum(sizes, source_ends - source_starts) >= length) & (
            ends[chain] > covered_end
        )
        spans = np.stack([ends[chain], source_starts, source_ends])[:, is_candidate]
        if spans.size and (
            passage := _find_longest_similar_span(text, source, start, spans, threshold)
        ):
            yield passage
            covered_end = passage.end


def _find_longest_similar_span(
    text: np.ndarray,
    source: np.ndarray,
    start: int,
    spans: np.ndarray,
    threshold: float,
) -> Passage | None:
    """Return the longest nested (end, source start, source end) span that meets `threshold`."""
    end, source_start, source_end = spans[:, -1].tolist()
    text_shingles = text[start:end]
    source_shingles = source[source_start:source_end]
    if (
        similarity := (
            1.0
            if np.array_equal(text_shingles, source_shingles)
            else jaccard(text_shingles, source_shingles)
        )
    ) >= threshold:
        return Passage(start, end, source_start, source_end, similarity)

    # Count each shingle from the first span that contains it, to score all spans at once.
    def count_distinct(values: np.ndarray, span_ids: np.ndarray) -> np.ndarray:
        order = np.argsort(values)
        first_span_ids = np.minimum.reduceat(
            span_ids[order], arrays.run_offsets(values[order])[:-1]
        )
        return np.bincount(first_span_ids, minlength=len(ends)).cumsum()

    ends, source_starts, source_ends = spans
    text_span_ids = np.searchsorted(ends, np.arange(start, end), "right")
    source_positions = np.arange(source_start, source_end)
    source_span_ids = np.maximum(
        np.searchsorted(-source_starts, -source_positions),
        np.searchsorted(source_ends, source_positions, "right"),
    )
    union_sizes = count_distinct(
        np.append(text_shingles, source_shingles),
        np.append(text_span_ids, source_span_ids),
    )
    similarities = (
        count_distinct(text_shingles, text_span_ids)
        + count_distinct(source_shingles, source_span_ids)
        - union_sizes
    ) / union_sizes
    match_indices = np.flatnonzero(similarities >= threshold)
    if not match_indices.size:
        return None
    return Passage(
        start, *spans[:, match_indices[-1]].tolist(), similarities[match_indices[-1]]
    )


def _find_matching_runs(
    text: np.ndarray, source: np.ndarray, alignments: np.ndarray
) -> np.ndarray:
    """Return the shift, start and end of each run of matching shingles."""
    shifts, starts, ends = alignments
    starts = np.maximum(starts, -shifts)
    sizes = np.maximum(
        np.minimum(np.minimum(ends, len(text)), len(source) - shifts) - starts, 0
    )
    runs = []
    for low, high in pairwise(
        arrays.run_offsets(np.cumsum(sizes) // _COMPARISON_BATCH_SIZE)
    ):
        positions = arrays.concat_ranges(starts[low:high], sizes[low:high])
        position_shifts = np.repeat(shifts[low:high], sizes[low:high])
        is_match = text[positions] == source[positions + position_shifts]
        run_starts, run_ends = arrays.find_true_runs(
            is_match, arrays.lengths_to_offsets(sizes[low:high])
        )
        runs.append(
            [
                position_shifts[run_starts],
                positions[run_starts],
                positions[run_ends - 1] + 1,
            ]
        )
    return np.concatenate(runs, axis=1)


def _drop_nested_runs(runs: np.ndarray) -> np.ndarray:
    """Sort runs by text position and drop those contained in another run."""
    runs = runs[:, np.lexsort((-runs[2], runs[1]))]
    return runs[:, arrays.is_run_start(np.maximum.accumulate(runs[2]))]
