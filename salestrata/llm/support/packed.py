"""Shuffle small per-word or per-window records by packing many into each Spark row.

A Spark row has about thirty bytes and a microsecond of overhead, several times the cost of a word.
Tasks therefore combine their records map-side, pack each shard's records into a compressed block,
and let Spark shuffle the blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from salestrata.llm.support import arrays, jobs

# An int64 matrix with one row per field and one column per record.
Records = np.ndarray

BLOCK_SCHEMA = "shard bigint, block binary"
SHARD_BYTES = 32 << 20

_BUFFER_BYTES = 24 << 20
_SPARE_RECORDS_PER_BUNDLE = 128


def shard_width(n_shards: int) -> np.uint64:
    """Return the size of each shard's hash range. Requires at least two shards."""
    return np.uint64(-(-(2**64) // n_shards))


def stack_records(*fields: np.ndarray) -> Records:
    return np.stack([field.astype(np.int64, copy=False) for field in fields])


@dataclass(frozen=True)
class ShardingSpec:
    """Hash partitioning of records with `fields` integer fields across `shards` shards.

    `route` may combine records, and returns the resulting `(hashes, records)`. With more than
    `fan_out` shards, the shuffle runs in multiple stages so that blocks stay large.
    """

    fields: int
    shards: int
    route: Callable[[Records], tuple[np.ndarray, Records]]
    fan_out: int = 1024

    def send(self, chunks: Iterable[Records]) -> jobs.Batches:
        """Pack records into rows of `BLOCK_SCHEMA`. Runs inside a task."""
        return self._blocks(chunks, self._strides()[0])

    def receive(
        self,
        blocks: DataFrame,
        consume: Callable[[int, list[Records]], jobs.Batches],
        schema: str,
    ) -> DataFrame:
        """Call `consume` once per shard, even if empty, with runs sorted by their first field."""
        for stride, next_stride in pairwise(self._strides()):
            # Salt by source partition id, so a retried task routes its records the same way.
            salted_key = col("shard") + pmod(
                xxhash64(spark_partition_id()), lit(stride)
            )
            shuffled = self._dealt(blocks.withColumn("place", salted_key), "place")
            blocks = jobs.map_batches(
                shuffled, partial(self._forward, stride=next_stride), BLOCK_SCHEMA
            )
        empty = lit(_pack(np.zeros((self.fields, 0), np.int64)))
        blocks = blocks.union(
            blocks.sparkSession.range(0, self.shards, 1, 1).select("id", empty)
        )

        def consume_shards(batches: jobs.Batches) -> jobs.Batches:
            for shard, runs in self._unpacked(batches):
                yield from consume(shard, list(runs))

        return jobs.map_batches(self._dealt(blocks, "shard"), consume_shards, schema)

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _dealt(self, blocks: DataFrame, key: str) -> DataFrame:
        return blocks.repartition(self.shards, key).sortWithinPartitions(
            "shard", "block"
        )

    def _forward(self, batches: jobs.Batches, stride: int) -> jobs.Batches:
        for _, runs in self._unpacked(batches):
            yield from self._blocks(runs, stride)

    def _blocks(self, chunks: Iterable[Records], stride: int) -> jobs.Batches:
        for hashes, records in map(self.route, _buffer_records(chunks)):
            groups = (hashes // shard_width(self.shards)).view(np.int64) // stride
            order = np.argsort(
                groups.astype(np.min_scalar_type(self.shards)), kind="stable"
            )
            bounds = arrays.run_offsets(groups[order])
            blocks = [
                _pack(records.take(order[a:b], axis=1)) for a, b in pairwise(bounds)
            ]
            first_shards = groups[order[bounds[:-1]]] * stride
            yield pa.record_batch(
                {"shard": first_shards, "block": pa.array(blocks, pa.binary())}
            )

    def _unpacked(
        self, batches: jobs.Batches
    ) -> Iterator[tuple[int, Iterator[Records]]]:
        batch_dicts = (batch.to_pydict() for batch in batches)
        rows = (
            row
            for columns in batch_dicts
            for row in zip(columns["shard"], columns["block"])
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield shard, (_unpack(block, self.fields) for _, block in shard_rows)


def drain_and_concat(runs: list[Records]) -> Records:
    """Concatenate the runs and clear the input list to free their memory."""
    records = np.concatenate(runs, axis=1)
    runs.clear()
    return records


def find_duplicate_key_records(
    df: DataFrame,
    produce: Callable[[jobs.Batches], Iterable[Records]],
    names: Sequence[str],
    expected_records: float,
    across: str | None = None,
) -> DataFrame:
    """Return the records `produce` builds from `df` whose first field, a hash key, is duplicated.

    Most keys in a corpus are unique, so the result is small enough for ordinary Spark rows. Each
    record has the fields in `names` plus a trailing flag that is 1 if its key is a known duplicate.
    With `across`, a key must occur with more than one value of that field.

    When a key repeats within a task's buffer, only one of its records goes to the key's shard. The
    rest are already flagged and are distributed evenly, so hot keys do not cause skew.
    """
    owner_field = None if across is None else names.index(across)
    record_bytes = 8 * (len(names) + 1)
    n_shards = jobs.compute_shard_count(
        df.sparkSession, expected_records * record_bytes, SHARD_BYTES
    )
    sharding = ShardingSpec(
        len(names) + 1, n_shards, partial(_route_by_key, owner_field=owner_field)
    )

    def emit_duplicates(_: int, runs: list[Records]) -> jobs.Batches:
        records = _flag_duplicate_keys(drain_and_concat(runs), owner_field)
        yield pa.record_batch(
            list(records[:-1].compress(records[-1], axis=1)), list(names)
        )

    # Routing depends on neighbouring records, so a retried task must see the same input order.
    df = df.sortWithinPartitions(*df.columns)
    blocks = jobs.map_batches(
        df, lambda batches: sharding.send(produce(batches)), BLOCK_SCHEMA
    )
    return sharding.receive(
        blocks, emit_duplicates, ", ".join(f"{name} bigint" for name in names)
    )


def _route_by_key(
    records: Records, owner_field: int | None
) -> tuple[np.ndarray, Records]:
    records = _flag_duplicate_keys(records, owner_field)
    # Rehash the key: a minimum of many hashes skews small, so it is not uniformly distributed.
    hashes = arrays.mix64(records[0])
    repeats = np.flatnonzero(records[-1] & ~arrays.is_run_start(hashes))
    salts = np.arange(len(repeats), dtype=np.uint64) // _SPARE_RECORDS_PER_BUNDLE
    hashes[repeats] = arrays.hash_columns(records[:, :1]) + salts * np.uint64(
        arrays.GOLDEN_RATIO_64
    )
    return hashes, records


def _flag_duplicate_keys(records: Records, owner_field: int | None) -> Records:
    records = records.take(np.argsort(records[0]), axis=1)
    is_key_start = arrays.is_run_start(records[0])
    is_repeat = ~is_key_start
    if owner_field is not None:
        is_repeat &= arrays.is_run_start(records[owner_field])
    key_ids = np.cumsum(is_key_start)
    is_duplicate = np.zeros(len(is_key_start) + 1, bool)
    is_duplicate[key_ids[is_repeat | (records[-1] > 0)]] = True
    records[-1] = is_duplicate[key_ids]
    return records


def _buffer_records(chunks: Iterable[Records]) -> Iterator[Records]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield drain_and_concat(buffer)
            buffered_bytes = 0
    if buffered_bytes:
        yield drain_and_concat(buffer)


def _pack(records: Records) -> bytes:
    """Sort by the first field and delta-encode it, then compress each byte plane."""
    records = records.take(np.argsort(records[0]), axis=1).view("<u8")
    records[0, 1:] = np.diff(records[0])
    widths = [
        (int(maximum).bit_length() + 7) // 8
        for maximum in records.max(axis=1, initial=0)
    ]
    field_bytes = records.view(np.uint8).reshape(*records.shape, 8)
    planes = [
        field_bytes[field, :, byte].tobytes() for field, byte in _byte_planes(widths)
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    # Ending a zstd block after each plane gives every plane its own entropy coding.
    end_block = partial(stream.flush, zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    compressed = [stream.compress(plane) + end_block() for plane in planes]
    return b"".join(
        [bytes(widths), records.shape[1].to_bytes(4), *compressed, stream.flush()]
    )


def _unpack(block: bytes, n_fields: int) -> Records:
    widths = block[:n_fields]
    n_records = int.from_bytes(block[n_fields : n_fields + 4])
    planes = np.frombuffer(zstandard.decompress(block[n_fields + 4 :]), np.uint8)
    plane_indices = _byte_planes(widths)
    field_bytes = np.zeros((n_fields, n_records, 8), np.uint8)
    for (field, byte), plane in zip(
        plane_indices, planes.reshape(len(plane_indices), n_records)
    ):
        field_bytes[field, :, byte] = plane
    records = field_bytes.view("<i8")[:, :, 0]
    np.cumsum(records[0], out=records[0])
    return records


def _byte_planes(widths: Iterable[int]) -> list[tuple[int, int]]:
    return [
        (field, byte) for field, width in enumerate(widths) for byte in range(width)
    ]
