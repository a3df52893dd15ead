"""Simple-8b integer encoding in 64-bit words (Anh and Moffat, 2010), vectorised with numpy.

The top four bits of a word are its selector, which sets how many equal-width slots the other 60
bits hold. An id that needs more than 60 bits, such as a negative one, is escaped: its 32-bit halves
are stored in two words with `ESCAPE_SELECTOR`. Words never span block boundaries, so decoding can
start at any block.
"""

import numpy as np

from salestrata.llm.support import arrays

# Number of ids per word, indexed by selector. Selector 0 encodes a run of zeros.
SLOTS = (120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE_SELECTOR = len(SLOTS)

_PAYLOAD_BITS = 60
_HALF_BITS = 32
_HALF_MASK = (1 << _HALF_BITS) - 1
_IDS_PER_SELECTOR = np.array([*SLOTS, 1])


def encode(ids: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode `ids` in blocks of `block_size`, returning the words and each block's word offset."""
    ids = ids.astype(np.uint64)
    selectors = _choose_selectors(ids, block_size)
    word_starts = _find_word_starts(selectors, block_size)
    selectors = selectors[word_starts]
    offsets = arrays.lengths_to_offsets(1 + (selectors == ESCAPE_SELECTOR))
    words = np.empty(offsets[-1], "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        indices = np.flatnonzero(selectors == selector)
        src = word_starts[indices]
        dst = offsets[indices]
        header = np.uint64(selector << _PAYLOAD_BITS)
        if selector == ESCAPE_SELECTOR:
            words[dst] = header | ids[src] & _HALF_MASK
            words[dst + 1] = header | ids[src] >> _HALF_BITS
            continue
        bit_width = _PAYLOAD_BITS // SLOTS[selector]
        packed = np.full(len(indices), header)
        for slot in range(SLOTS[selector]):
            packed |= ids[slot:][src] << slot * bit_width
        words[dst] = packed
    return (
        words,
        offsets[np.searchsorted(word_starts, np.arange(0, len(ids), block_size))],
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode `words` to integers. The input must consist of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    escapes = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    low, high = escapes[::2], escapes[1::2]
    counts = _IDS_PER_SELECTOR[selectors]
    counts[high] = 0
    offsets = arrays.lengths_to_offsets(counts)
    ids = np.empty(offsets[-1], np.uint64)
    ids[offsets[low]] = words[low] & _HALF_MASK | words[high] << _HALF_BITS
    for selector in np.flatnonzero(np.bincount(selectors)[:ESCAPE_SELECTOR]).tolist():
        indices = np.flatnonzero(selectors == selector)
        packed = words[indices]
        dst = offsets[indices]
        bit_width = _PAYLOAD_BITS // SLOTS[selector]
        for slot in range(SLOTS[selector]):
            ids[slot:][dst] = packed >> slot * bit_width & (1 << bit_width) - 1
    return ids.view(np.int64)


def _choose_selectors(ids: np.ndarray, block_size: int) -> np.ndarray:
    """For each start position, choose the selector that packs the most ids within the block."""
    remaining = np.resize(np.arange(block_size, 0, -1, dtype=np.int32), len(ids))
    np.minimum(remaining, np.arange(len(ids), 0, -1, dtype=np.int32), out=remaining)
    selectors = np.full(len(ids), ESCAPE_SELECTOR, np.uint8)
    rolling_or, window_size = ids, 1
    for slots in reversed(SLOTS):
        if step := slots - window_size:
            rolling_or = rolling_or[:-step] | rolling_or[step:]
            window_size = slots
        fits = (rolling_or < 1 << _PAYLOAD_BITS // slots) & (
            remaining[: len(rolling_or)] >= slots
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Find the index of each word's first id with a greedy scan, vectorised across blocks."""
    is_word_start = np.zeros(len(selectors) + 1, bool)
    is_word_start[-1] = True
    positions = np.arange(0, len(selectors), block_size)
    while len(positions):
        is_word_start[positions] = True
        positions += _IDS_PER_SELECTOR[selectors[positions]]
        positions = positions[~is_word_start[positions]]
    return np.flatnonzero(is_word_start[:-1])
