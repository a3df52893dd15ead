from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa

from salestrata.llm.support import arrays, jobs, packed


def test_multi_stage_shuffle_routes_records_to_shards_unchanged(spark):
    sharding = packed.ShardingSpec(
        2, 20, lambda records: (arrays.mix64(records[0]), records), fan_out=3
    )

    def send(batches):
        id_batches = (batch["id"].to_numpy() for batch in batches)
        return sharding.send(
            packed.stack_records(id_batch, -id_batch << 40) for id_batch in id_batches
        )

    def consume(shard, runs):
        records = packed.drain_and_concat(runs)
        yield pa.record_batch(
            [np.full(records.shape[1], shard), *records], ["shard", "a", "b"]
        )

    blocks_df = jobs.map_batches(spark.range(-300, 300), send, packed.BLOCK_SCHEMA)
    actual = sharding.receive(
        blocks_df, consume, "shard bigint, a bigint, b bigint"
    ).collect()
    ids = np.arange(-300, 300)
    expected_shards = arrays.mix64(ids) // packed.shard_width(20)
    assert sorted(map(tuple, actual)) == sorted(
        zip(expected_shards.tolist(), ids, -ids << 40)
    )


def test_shards_stay_balanced_with_small_key_values_and_hot_key():
    owners = np.arange(30_000)
    keys = arrays.mix64(np.where(owners % 3, owners, 0)) >> 9
    sharding = packed.ShardingSpec(3, 20, partial(packed._route_by_key, owner_field=1))
    shard_sizes = Counter()
    for batch in sharding.send(
        [packed.stack_records(keys, owners, np.zeros_like(owners))]
    ):
        for shard, block in zip(*batch.to_pydict().values()):
            shard_sizes[shard] += packed._unpack(block, 3).shape[1]
    assert shard_sizes.total() == 30_000
    assert max(shard_sizes.values()) < 1.2 * 30_000 / 20
