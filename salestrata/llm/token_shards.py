"""Store a corpus's token ids as Simple-8b files that give training jobs random access.

A folder holds one file per range of document ids, and a Parquet `manifest` that lists them. All
values in a file are little-endian 64-bit integers:

    words             the encoded token ids of all documents, each document followed by the end id
    block offsets     the word offset of each block of token ids, then the total word count
    document offsets  the token offset of each document, then the total token count
    document ids      documents with a null id come first and have no entry
    footer            the lengths of these four sections, the tokens per block, and a magic number
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from salestrata.llm import simple8b
from salestrata.llm.support import arrays, files, jobs, tokenizer
from salestrata.llm.support.texts import Texts, iter_chunks
from salestrata.operators.ordering import running_sum, scan_in_order
from salestrata.sources.paths import SharedPath
from salestrata.sources.scratch import scratch_scope

IDS_PER_BLOCK = 1024

_MAGIC = int.from_bytes(b"S8BTOK01", "little")
_FOOTER_FIELD_COUNT = 6
_IDS_PER_READ = 1 << 19
_SHARD_SCHEMA = "shard bigint, file string, n_docs bigint, n_tokens bigint"

# A batch's nullable document ids, concatenated token ids, and per-document token counts.
EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    text_per_shard: int = 64 << 20,
) -> DataFrame:
    """Encode each text in full into `folder`, in ascending `doc_id` order, and return the manifest.

    The folder must be new or empty. The manifest is written last, so its presence marks the output
    as complete. A null or empty text encodes to just `end_id`. Rows with a null id come first, and
    rows with duplicate ids are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    docs = jobs.select_id_and_text(docs)
    folder_uri = files.create_output_folder(spark, folder)

    def encode_batch(batch: pa.RecordBatch) -> EncodedDocuments:
        ids, offsets = tokenizer.worker_encoder(tokenizer_path).encode(
            Texts.of(batch["text"])
        )
        terminated_ids = np.insert(ids.astype(np.int64), offsets[1:], end_id)
        return batch["doc_id"], terminated_ids, np.diff(offsets) + 1

    def write_partition(batches: jobs.Batches) -> jobs.Batches:
        chunks = map(encode_batch, iter_chunks(batches, tokenizer.CHUNK_BYTES))
        if first_chunk := next(chunks, None):
            shard = TaskContext.get().partitionId()
            filename = f"tokens-{shard:07d}.s8b"
            with files.writing(f"{folder_uri}/{filename}") as stream:
                n_docs, n_tokens = write_shard(stream, chain([first_chunk], chunks))
            entry = {
                "shard": shard,
                "file": filename,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    keys = ["doc_id", "text_hash"]
    n_shards = jobs.compute_shard_count(
        spark, jobs.total_text_bytes(docs), text_per_shard
    )
    sharded = docs.withColumn("text_hash", xxhash64("text")).repartitionByRange(
        n_shards, *keys
    )
    with scratch_scope(spark):
        entries = jobs.map_batches(
            sharded.sortWithinPartitions(*keys), write_partition, _SHARD_SCHEMA
        )
        token_count = col("n_tokens")
        cumulative = scan_in_order(
            jobs.store(entries), [], ["shard"], end=running_sum(token_count)
        )
        manifest = cumulative.withColumn("start", col("end") - token_count).drop("end")
        return jobs.store(manifest, f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Decode a folder into one row per document: `doc_id`, `start`, `n_tokens` and `token_ids`.

    `start` is the total token count of all preceding documents. With `as_bytes`, `token_ids` is a
    binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    folder_uri = SharedPath(spark, folder).uri()

    def read_partition(batches: jobs.Batches) -> jobs.Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_input_file(f"{folder_uri}/{entry['file']}") as source:
                yield from _read_document_batches(
                    TokenShard(source), entry["start"], as_bytes
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    token_ids_type = "binary" if as_bytes else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_type}"
    return jobs.map_batches(partitioned_manifest, read_partition, schema)


def write_shard(
    stream: pa.NativeFile,
    chunks: Iterable[EncodedDocuments],
    block_ids: int = IDS_PER_BLOCK,
) -> tuple[int, int]:
    """Write one file, holding only its index in memory. Return its document and token counts."""
    block_starts, lengths, doc_ids = [], [], []

    def write_blocks(token_ids: np.ndarray) -> None:
        words, starts = simple8b.encode(token_ids, block_ids)
        block_starts.extend((starts + stream.tell() // 8).tolist())
        stream.write(words.tobytes())

    buffer = np.zeros(0, np.int64)
    for chunk_doc_ids, token_ids, token_counts in chunks:
        doc_ids.extend(chunk_doc_ids.drop_null().to_pylist())
        lengths.extend(token_counts.tolist())
        buffer = np.concatenate([buffer, token_ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) // block_ids * block_ids])
        write_blocks(full_blocks)
    write_blocks(buffer)

    n_words = stream.tell() // 8
    index = [
        [*block_starts, n_words],
        arrays.lengths_to_offsets(np.array(lengths, np.int64)),
        doc_ids,
    ]
    for section in [*index, [n_words, *map(len, index), block_ids, _MAGIC]]:
        stream.write(np.array(section, "<i8").tobytes())
    return len(lengths), sum(lengths)


class TokenShard:
    """Random-access reader for the token ids in an open shard file. Needs no Spark session."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        size = source.size() // 8
        footer = self._numbers(max(size - _FOOTER_FIELD_COUNT, 0), size).tolist()
        if footer[-1:] != [_MAGIC] or sum(footer[:4]) + _FOOTER_FIELD_COUNT != size:
            raise ValueError("not a whole token shard")
        bounds = np.cumsum(footer[:4]).tolist()
        self._block_ids = footer[4]
        self._block_offsets, self.doc_offsets, non_null_ids = (
            self._numbers(start, end) for start, end in pairwise(bounds)
        )
        null_ids = pa.nulls(len(self.doc_offsets) - 1 - len(non_null_ids), pa.int64())
        self.doc_ids = pa.concat_arrays([null_ids, pa.array(non_null_ids)])

    def token_ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the blocks that contain them."""
        first_block, offset = divmod(start, self._block_ids)
        first_word, end_word = self._block_offsets[
            [first_block, -(-end // self._block_ids)]
        ]
        words = self._numbers(first_word, end_word).view("<u8")
        return simple8b.decode(words)[offset : offset + end - start]

    def _numbers(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(8 * (end - start), 8 * start), "<i8")


def _read_document_batches(
    shard: TokenShard, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for first, end in pairwise(
        arrays.run_offsets(shard.doc_offsets[:-1] // _IDS_PER_READ)
    ):
        offsets = shard.doc_offsets[first : end + 1]
        ids = shard.token_ids(offsets[0], offsets[-1])
        bounds = offsets - offsets[0]
        if as_bytes:
            packed = Texts(ids.astype("<u4").view(np.uint8), 4 * bounds)
            column = packed.to_arrow().cast(pa.binary())
        else:
            column = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        columns = [
            shard.doc_ids[first:end],
            start + offsets[:-1],
            np.diff(offsets),
            column,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
