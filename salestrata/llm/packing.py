"""Build training batches that minimise padding for a given number of length buckets.

Spark computes the sequence length histogram, which has at most `max_length` entries. Dynamic
programming over it picks the bucket boundaries. Each bucket's sequences are then numbered in a
seeded random order and split into batches that fit the token budget.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from salestrata.llm.support import arrays, jobs, tokenizer
from salestrata.llm.support.texts import Texts, iter_chunks
from salestrata.operators.ordering import row_number, scan_in_order
from salestrata.operators.picking import first_per_key


@dataclass(frozen=True)
class BatchShape:
    """Upper limits on sequence length, number of length buckets and tokens per batch."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self):
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "need a bucket, and a token budget that holds the longest sequence"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of all documents to batches; see `plan_batches` for the output columns.

    Each document gets one end token, so a null or empty text is a sequence of length one.
    """
    return plan_batches(count_tokens(docs, tokenizer_path), shape, seed)


@jobs.stored_result
def training_batches(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Pack documents like `pack_documents`, but return one row per batch with its token ids.

    `input_ids` has one array per sequence, padded with `end_id`. `lengths` and `doc_ids` hold each
    sequence's unpadded length and document id.
    """

    def encode(batches: jobs.Batches) -> jobs.Batches:
        for chunk in iter_chunks(batches, tokenizer.CHUNK_BYTES):
            ids, offsets = tokenizer.worker_encoder(tokenizer_path).encode(
                Texts.of(chunk["text"])
            )
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
            yield chunk.drop_columns("text").append_column("ids", id_lists)

    keyed = jobs.select_id_and_text(docs).withColumn("key", xxhash64("doc_id", "text"))
    encoded = jobs.store(
        jobs.map_batches(keyed, encode, "doc_id long, key long, ids array<int>")
    )
    lengths = encoded.select("key", size("ids") + 1).toDF("doc_id", "n_tokens")
    plan = plan_batches(lengths, shape, seed).withColumnRenamed("doc_id", "key")

    padded_length = col("padded_length")
    token_ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    padded_ids = F.slice(
        concat(token_ids, array_repeat(lit(end_id), padded_length)), 1, padded_length
    )
    sequence = struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids"))
    sequences = plan.join(first_per_key(encoded, ["key"], ["doc_id"]), "key")
    batches = sequences.groupBy("batch_id").agg(
        sort_array(collect_list(sequence)).alias("lines")
    )
    batch_arrays = batches.select(
        "batch_id", "lines.doc_id", "lines.n_tokens", "lines.ids"
    )
    return batch_arrays.toDF("batch_id", "doc_ids", "lengths", "input_ids")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and `n_tokens`, including one end token."""

    def count_batch_tokens(texts: Texts) -> dict[str, np.ndarray]:
        return {"n_tokens": tokenizer.worker_encoder(tokenizer_path).count(texts) + 1}

    docs = jobs.select_id_and_text(docs)
    metrics = jobs.compute_text_metrics(
        docs, count_batch_tokens, "n_tokens bigint", tokenizer.CHUNK_BYTES
    )
    return docs.select("doc_id", metrics["n_tokens"].alias("n_tokens"))


@jobs.stored_result
def plan_batches(
    lengths: DataFrame, shape: BatchShape = BatchShape(), seed: int = 0
) -> DataFrame:
    """Plan batches from `doc_id` and `n_tokens`, returning one row per training sequence.

    A sequence is `n_tokens` tokens of its document starting at `token_start`; long documents are
    split, not truncated. Each sequence is padded to its `bucket`'s `padded_length` and placed at
    index `slot` of batch `batch_id`. Batch ids are consecutive from 0, and only a bucket's last
    batch may be partial. Null ids and duplicates are packed like any other row. A null or zero
    length produces no sequence. The plan does not depend on how the input is partitioned.
    """
    sequences = jobs.store(_split_into_sequences(lengths, shape.max_length))
    histogram = np.array(
        sorted(sequences.groupBy("n_tokens").count().collect()) or [(1, 0)]
    )
    sizes, counts = histogram.T
    boundaries = find_optimal_boundaries(sizes, counts, shape.buckets)
    bucket_counts = np.diff(
        np.cumsum(counts)[np.searchsorted(sizes, boundaries)], prepend=0
    )
    batch_sizes = shape.token_budget // boundaries
    batch_offsets = arrays.lengths_to_offsets(-(-bucket_counts // batch_sizes))

    padded_lengths = lit(boundaries.tolist())
    bucketed = sequences.select(
        "*",
        size(
            F.filter(padded_lengths, lambda boundary: boundary < col("n_tokens"))
        ).alias("bucket"),
        xxhash64(lit(seed), "doc_id", "token_start").alias("draw"),
    )
    sort_keys = ["draw", "doc_id", "token_start", "n_tokens"]
    numbered = scan_in_order(bucketed, ["bucket"], sort_keys, number=row_number())
    bucket = col("bucket")
    row_index = col("number") - 1
    batch_size = lit(batch_sizes.tolist())[bucket]
    batch_in_bucket = call_function("div", row_index, batch_size)
    return numbered.select(
        *sequences.columns,
        bucket,
        padded_lengths[bucket].alias("padded_length"),
        (lit(batch_offsets.tolist())[bucket] + batch_in_bucket).alias("batch_id"),
        (row_index % batch_size).alias("slot"),
    )


def find_optimal_boundaries(
    sizes: np.ndarray, counts: np.ndarray, max_buckets: int
) -> np.ndarray:
    """Return up to `max_buckets` padded lengths that minimise padding for a sorted histogram.

    `costs[j]` is the minimum number of tokens, including padding, needed for the `j` smallest sizes
    with the buckets used so far.
    """
    cumulative_counts = arrays.lengths_to_offsets(counts)
    costs = cumulative_counts * np.append(0, sizes)
    backpointers = []
    for _ in range(min(max_buckets, len(sizes)) - 1):
        costs, starts = _add_bucket(costs, sizes, cumulative_counts)
        backpointers.append(starts)
    ends = [len(sizes)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sizes[[end - 1 for end in reversed(ends) if end]]


def _add_bucket(
    prev_costs: np.ndarray, sizes: np.ndarray, cumulative_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum costs with one more bucket appended, and its optimal start for each end.

    The optimal start never decreases as the end increases, which allows divide and conquer.
    """
    min_costs = np.zeros_like(prev_costs)
    starts = np.zeros_like(prev_costs)
    stack = [(1, len(sizes), 0, len(sizes) - 1)]
    while stack:
        first_end, last_end, low, high = stack.pop()
        if first_end > last_end:
            continue
        end = (first_end + last_end) // 2
        candidates = slice(low, min(high + 1, end))
        costs = (
            prev_costs[candidates]
            + (cumulative_counts[end] - cumulative_counts[candidates]) * sizes[end - 1]
        )
        start = low + int(costs.argmin())
        min_costs[end], starts[end] = costs[start - low], start
        stack += [(first_end, end - 1, low, start), (end + 1, last_end, start, high)]
    return min_costs, starts


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    total_tokens = col("n_tokens").cast("bigint")
    starts = explode(F.sequence(lit(0), total_tokens - 1, lit(max_length)))
    sequences = lengths.filter(total_tokens > 0).select(
        "doc_id", starts.alias("token_start"), "n_tokens"
    )
    return sequences.withColumn(
        "n_tokens", least(total_tokens - col("token_start"), lit(max_length))
    )
