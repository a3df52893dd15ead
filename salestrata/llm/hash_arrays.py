"""Read-only lookup tables that map 64-bit hashes to rows of integers, stored as sorted arrays.

A table is sharded by hash range, with one file per shard. Each file has a directory indexed by the
leading hash bits that gives the start offset for a search, so those bits need not be stored. Rows
are dictionary-encoded, since rows of small counts are mostly duplicates.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from salestrata.llm.support import arrays, files
from salestrata.llm.support.packed import shard_width

_KEYS_PER_SLOT = 4
_MAX_MAPPED_FILES = 30_000


@dataclass(frozen=True)
class HashArrays:
    """A lookup table with `fields` integers per hash, stored in `<folder>/<shard>.arrow` files.

    Each key stores `key_bytes` bytes of the hash beyond the bits implied by the shard and the
    directory. With four bytes, the false positive rate is about one in a billion at any table size.
    """

    folder: str
    shards: int
    fields: int
    key_bytes: int = 4

    def write_shard(self, shard: int, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Write a shard. `hashes` must be sorted and distinct, and `rows` has one column per hash."""
        slot_bits = max(len(hashes) // _KEYS_PER_SLOT, 2).bit_length() - 1
        slots, keys = self._split(hashes, slot_bits)
        directory = arrays.lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        )
        encoded = pa.array(arrays.hash_columns(rows)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_index_by_code = np.zeros(len(encoded.dictionary), np.int64)
        row_index_by_code[codes] = np.arange(len(codes))
        columns = {
            "directory": _downcast(directory),
            "keys": keys,
            "codes": _downcast(codes),
            "rows": _downcast(rows[:, row_index_by_code].T.ravel()),
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in columns.items()
            }
        )
        with files.writing(f"{self.folder}/{self._file_name(shard)}") as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write_batch(batch)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the stored row for each hash, or a row of zeros if the hash is missing."""
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        shards = unique_hashes // shard_width(self.shards)
        results = np.zeros((len(unique_hashes), self.fields), np.int64)
        for start, end in pairwise(arrays.run_offsets(shards).tolist()):
            self._search(
                int(shards[start]), unique_hashes[start:end], results[start:end]
            )
        return results.take(inverse_indices, axis=0)

    def distinct_rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of hashes that map to each."""
        _, _, codes, rows = _memory_map_arrays(self.folder, self._file_name(shard))
        return rows.reshape(-1, self.fields).astype(np.int64), np.bincount(codes)

    def _file_name(self, shard: int) -> str:
        return f"{shard:06d}.arrow"

    def _split(
        self, hashes: np.ndarray, slot_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rescaled = hashes % shard_width(self.shards) * np.uint64(self.shards)
        keys = rescaled << slot_bits >> 64 - 8 * self.key_bytes
        return (rescaled >> 64 - slot_bits).view(np.int64), keys.astype(
            f"u{self.key_bytes}"
        )

    def _search(self, shard: int, hashes: np.ndarray, out: np.ndarray) -> None:
        directory, keys, codes, rows = _memory_map_arrays(
            self.folder, self._file_name(shard)
        )
        if not len(keys):
            return
        slots, query_keys = self._split(hashes, (len(directory) - 1).bit_length() - 1)
        before_first, last = (
            directory[slot].astype(np.int64) - 1 for slot in (slots, slots + 1)
        )
        positions = before_first
        for bit in reversed(range(int((last - before_first).max()).bit_length())):
            probe = np.minimum(positions + (1 << bit), last)
            positions = np.where(keys[probe] <= query_keys, probe, positions)
        hits = np.flatnonzero(
            (positions > before_first) & (keys[positions] == query_keys)
        )
        out[hits] = rows.reshape(-1, self.fields).take(codes[positions[hits]], axis=0)


@lru_cache(_MAX_MAPPED_FILES)
def _memory_map_arrays(folder: str, name: str) -> list[np.ndarray]:
    batch = pa.ipc.open_file(files.memory_map(folder, name)).get_batch(0)
    return [column.values.to_numpy() for column in batch.columns]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
