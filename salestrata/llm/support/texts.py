"""Vectorised operations on a text column as one UTF-8 byte array, avoiding per-word Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from salestrata.llm.support import arrays

CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 32


@dataclass(frozen=True)
class Texts:
    """A batch of concatenated texts; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> Texts:
        """Return the texts with only the ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, mask: np.ndarray) -> TextSlices:
        """Return the maximal runs of bytes selected by `mask` in each text."""
        return TextSlices(self, *arrays.find_true_runs(mask, self.offsets))

    def words(self) -> TextSlices:
        """Split the texts on ASCII whitespace."""
        return self.runs(~self.is_space())


@dataclass(frozen=True)
class TextSlices:
    """Ordered, non-empty slices of a text batch, such as its words or lines."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """Per-text slice offsets; text `i` has slices `offsets[i]:offsets[i + 1]`."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each slice's bytes."""
        data = self.texts.data
        starts = self.starts
        lengths = self.ends - self.starts
        windows = read_uint64_windows(data)
        prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.mix64(
            prefixes + lengths.view(np.uint64) * np.uint64(arrays.GOLDEN_RATIO_64)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_BYTES, 8):
            remaining = lengths[pending] - offset
            blocks = (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ blocks)
            pending = pending[remaining > 8]
        view = data.data
        bounds = zip(starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxh3_64_intdigest(view[a:b]) for a, b in bounds), np.uint64
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every window of `width` slices within a text, and per-text offsets."""
        hashes = arrays.rolling_hash(self.hashes, width)
        fits_in_text = arrays.window_fits_in_segment(self.offsets, width)
        return hashes[fits_in_text], arrays.window_offsets(self.offsets, width)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def chunk_bounds(
    column: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about `size` bytes of text each, to bound a task's working memory."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    return pairwise(
        arrays.run_offsets(arrays.lengths_to_offsets(lengths)[:-1] // size).tolist()
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `size` bytes in their `text` column."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], size):
            yield batch[start:end]
