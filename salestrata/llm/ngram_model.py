"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity.

Counting runs from the highest order down, with one shuffle per order. Each distinct n-gram
increments the continuation count of its suffix and the successor count of its context. All counts
are summed by a hash of the whole n-gram and pre-aggregated before the shuffle, so frequent words
do not cause shard skew. Nothing is pruned. Every shard is stored as a sorted hash array, and
scoring is a single pass in which workers memory-map the arrays.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salestrata.llm.hash_arrays import HashArrays
from salestrata.llm.support import arrays, files, jobs, packed
from salestrata.llm.support.packed import BLOCK_SCHEMA, Records, ShardingSpec
from salestrata.llm.support.texts import Texts, iter_chunks
from salestrata.sources.paths import SharedPath

_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = 0, 1, 2
_END_HASH = 0
# Per-context statistics: the total count of its successors, and how many have count 1, 2 and 3+.
_CONTEXT_FIELDS = 4
_COUNT_CLASSES = 5
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_CHUNK_BYTES = 2 << 20
_NGRAMS_PER_PART = 100_000
_SETTINGS_FILE = "model.json"
_SCORE_FIELDS = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class NgramModel:
    """Storage location and summary statistics of an n-gram model.

    `count_classes[n - 1]` holds the number of n-grams with count 1, 2, 3, 4 and 5+.
    """

    folder: str
    order: int
    shards: int
    model_id: str
    train_tokens: int = 0
    vocabulary_size: int = 0
    unigram_total: int = 0
    count_classes: list[list[int]] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model saved to `folder` by `train_ngram_model`."""
        path = SharedPath(spark, folder)
        return replace(
            cls(**json.loads((path / _SETTINGS_FILE).read_text())), folder=path.uri()
        )

    def vocabulary(self) -> HashArrays:
        """Return the lookup table from token hash to token count and id."""
        return HashArrays(
            self._table_folder("vocabulary"), self._word_shards(), 2, key_bytes=8
        )

    def ngrams(self, length: int) -> HashArrays:
        """Return the lookup table from hashed token ids to Kneser-Ney count and context fields."""
        n_fields = 1 if length == self.order else 1 + _CONTEXT_FIELDS
        n_shards = self._word_shards() if length == 1 else self.shards
        return HashArrays(self._table_folder(f"{length}-grams"), n_shards, n_fields)

    def discounts(self, length: int) -> np.ndarray:
        """Return discounts for counts 0, 1, 2 and 3+, using fixed values if data is too sparse."""
        count_freqs = np.array(self.count_classes[length - 1][:4], float)
        counts = np.arange(1, 4)
        if count_freqs.all():
            ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
            estimates = (
                counts - (counts + 1) * ratio * count_freqs[1:] / count_freqs[:-1]
            )
            if (estimates > 0).all():
                return np.append(0, estimates)
        return np.append(0, _FALLBACK_DISCOUNTS)

    def _table_folder(self, name: str) -> str:
        """Return a table's path; the model id avoids collisions among folders executors fetch."""
        return f"{self.folder}/{name}-{self.model_id}"

    def _word_shards(self) -> int:
        """Return the unigram shard count, reduced because pre-aggregation leaves far fewer rows."""
        return max(self.shards // 4, 2)


def train_ngram_model(
    docs: DataFrame, folder: str, order: int = 3, text_bytes_per_shard: int = 6 << 20
) -> NgramModel:
    """Train a model on all texts in `docs` and save it to `folder`, which must be new or empty.

    Every row is counted, including duplicates, and ids are ignored. A null or empty text adds only
    its end token. A model trained on no rows assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    n_shards = jobs.compute_shard_count(
        spark, jobs.total_text_bytes(texts), text_bytes_per_shard
    )
    model = NgramModel(
        files.create_output_folder(spark, folder), order, n_shards, uuid4().hex
    )
    _write_vocabulary(texts, model)
    _write_ngrams(texts, model)
    model = _with_totals(spark, model)
    (SharedPath(spark, folder) / _SETTINGS_FILE).create_text(json.dumps(asdict(model)))
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return each row's `doc_id` and the language model scores of its text.

    `score` is the log10 probability of its `n_tokens` tokens; `perplexity` is normalised per token.
    `n_known` counts in-vocabulary tokens; all others map to one unknown token. `base_score` is a
    baseline log10 probability from an add-half unigram model. A null or empty text is just the end
    token. Rows are scored independently, so null ids and duplicates get no special handling.
    """
    docs = jobs.select_id_and_text(docs)
    _make_mappable(docs.sparkSession, _tables(model))
    scores = jobs.compute_text_metrics(
        docs, partial(_compute_scores, model=model), _SCORE_FIELDS, _CHUNK_BYTES
    )
    return docs.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")


def _write_vocabulary(texts: DataFrame, model: NgramModel) -> None:
    """Write token counts and ids. Frequent tokens get small ids, which pack more compactly."""
    table = model.vocabulary()
    sharding = ShardingSpec(2, table.shards, _sum_by_token)

    def count_tokens(batches: jobs.Batches) -> jobs.Batches:
        chunk_hashes = (
            _token_hashes(Texts.of(chunk["text"]))[0] for chunk in iter_chunks(batches)
        )
        return sharding.send(
            packed.stack_records(*np.unique_counts(hashes)) for hashes in chunk_hashes
        )

    def write_shard(shard: int, runs: list[Records]) -> jobs.Batches:
        hashes, (_, counts) = _sum_by_token(packed.drain_and_concat(runs))
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = _FIRST_WORD_ID + ranks * table.shards + shard
        table.write_shard(shard, hashes, packed.stack_records(counts, ids))
        return iter(())

    jobs.run(
        sharding.receive(
            jobs.map_batches(texts, count_tokens, BLOCK_SCHEMA),
            write_shard,
            BLOCK_SCHEMA,
        )
    )


def _write_ngrams(texts: DataFrame, model: NgramModel) -> None:
    def count_ngrams(batches: jobs.Batches) -> jobs.Batches:
        text_batches = (
            Texts.of(chunk["text"]) for chunk in iter_chunks(batches, _CHUNK_BYTES)
        )
        return _build_sharding(model, model.order).send(
            _extract_ngram_records(batch, model) for batch in text_batches
        )

    _make_mappable(texts.sparkSession, [model.vocabulary()])
    blocks = jobs.map_batches(texts, count_ngrams, BLOCK_SCHEMA)
    for length in range(model.order, 0, -1):
        write_shard = partial(_write_and_emit_lower_order, model=model, length=length)
        blocks = _build_sharding(model, length).receive(
            blocks, write_shard, BLOCK_SCHEMA
        )
    jobs.run(blocks)


def _build_sharding(model: NgramModel, length: int) -> ShardingSpec:
    table = model.ngrams(length)
    return ShardingSpec(
        length + table.fields, table.shards, partial(_sum_by_ngram, length=length)
    )


def _extract_ngram_records(texts: Texts, model: NgramModel) -> Records:
    hashes, offsets = _token_hashes(texts)
    ids = model.vocabulary().look_up(hashes)[:, 1]
    context_ids = [_lag_ids(ids, offsets, lag) for lag in range(model.order - 1, 0, -1)]
    return packed.stack_records(*context_ids, ids, np.ones_like(ids))


def _write_and_emit_lower_order(
    shard: int, runs: list[Records], model: NgramModel, length: int
) -> jobs.Batches:
    hashes, ngrams = _sum_by_ngram(packed.drain_and_concat(runs), length)
    is_unpadded = ~_is_padded(ngrams[:length])
    model.ngrams(length).write_shard(
        shard, hashes[is_unpadded], ngrams[length:].compress(is_unpadded, axis=1)
    )
    if length > 1:
        yield from _build_sharding(model, length - 1).send(
            _to_lower_order(ngrams, length)
        )


def _to_lower_order(ngrams: Records, length: int) -> Iterator[Records]:
    """Yield the counts that n-grams contribute to their suffixes and contexts.

    An n-gram with a second start token is a padded form of the shorter n-gram that begins the text.
    That shorter n-gram has no left extensions, so it uses the raw count as its continuation count.
    """
    for start in range(0, ngrams.shape[1], _NGRAMS_PER_PART):
        chunk = ngrams[:, start : start + _NGRAMS_PER_PART]
        ids, counts = chunk[:length], chunk[length]
        is_padded = _is_padded(ids)
        zeros = np.zeros_like(counts)
        continuation_counts = np.where(is_padded, counts, counts > 0)
        yield packed.stack_records(
            *ids[1:], continuation_counts, *[zeros] * _CONTEXT_FIELDS
        )
        context_stats = (counts, counts == 1, counts == 2, counts > 2)
        yield packed.stack_records(*ids[:-1], zeros, *context_stats).compress(
            ~is_padded, axis=1
        )


def _is_padded(ids: np.ndarray) -> np.ndarray:
    return (ids[1:2] == _START_ID).any(axis=0)


def _sum_by_token(records: Records) -> tuple[np.ndarray, Records]:
    return _sum_by_hash(records[0].view(np.uint64), records, 1)


def _sum_by_ngram(records: Records, length: int) -> tuple[np.ndarray, Records]:
    return _sum_by_hash(arrays.hash_columns(records[:length]), records, length)


def _sum_by_hash(
    hashes: np.ndarray, records: Records, n_keys: int
) -> tuple[np.ndarray, Records]:
    """Group and sort records by hash, keeping the first `n_keys` fields and summing the rest."""
    order = np.argsort(hashes)
    group_offsets = arrays.run_offsets(hashes[order])
    first_indices = order[group_offsets[:-1]]
    aggregated = np.empty((len(records), len(first_indices)), np.int64)
    aggregated[:n_keys] = records[:n_keys].take(first_indices, axis=1)
    for total, values in zip(aggregated[n_keys:], records[n_keys:]):
        total[:] = np.diff(arrays.lengths_to_offsets(values[order])[group_offsets])
    return hashes[first_indices], aggregated


def _tables(model: NgramModel) -> list[HashArrays]:
    return [model.vocabulary(), *map(model.ngrams, range(1, model.order + 1))]


def _make_mappable(spark: SparkSession, tables: list[HashArrays]) -> None:
    for table in tables:
        files.make_mappable(spark, table.folder)


def _with_totals(spark: SparkSession, model: NgramModel) -> NgramModel:
    """Return the model with summary statistics aggregated from its stored tables."""
    tables = _tables(model)

    def summarise_shards(batches: jobs.Batches) -> jobs.Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_index, table in enumerate(tables):
                if shard < table.shards:
                    rows, entries = table.distinct_rows(shard)
                    counts = rows[:, 0]
                    group_keys = [
                        np.full(len(counts), table_index),
                        np.minimum(counts, _COUNT_CLASSES),
                    ]
                    yield pa.record_batch(
                        [*group_keys, entries, entries * counts], column_names
                    )

    _make_mappable(spark, tables)
    column_names = ["number", "kind", "entries", "total"]
    schema = ", ".join(f"{name} bigint" for name in column_names)
    shard_stats = jobs.map_batches(spark.range(model.shards), summarise_shards, schema)
    entries, totals = np.zeros((2, len(tables), _COUNT_CLASSES + 1), np.int64)
    for table_index, count_class, *sums in (
        shard_stats.groupBy("number", "kind").sum("entries", "total").collect()
    ):
        entries[table_index, count_class], totals[table_index, count_class] = sums
    return replace(
        model,
        train_tokens=int(totals[0].sum()),
        vocabulary_size=int(entries[0].sum()),
        unigram_total=int(totals[1].sum()),
        count_classes=entries[1:, 1:].tolist(),
    )


def _token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lower().words()
    hashes_with_end = np.insert(words.hashes, words.offsets[1:], _END_HASH)
    return hashes_with_end, words.offsets + np.arange(len(words.offsets))


def _lag_ids(ids: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Return the id `lag` positions before each token, padding each text with the start token."""
    lagged = np.roll(ids, lag)
    lagged[arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = (
        _START_ID
    )
    return lagged


def _compute_scores(texts: Texts, model: NgramModel) -> dict[str, np.ndarray]:
    hashes, offsets = _token_hashes(texts)
    counts, ids = model.vocabulary().look_up(hashes).T.copy()
    base_probabilities = (counts + 0.5) / (
        model.train_tokens + 0.5 * (model.vocabulary_size + 1)
    )
    score = arrays.segment_sums(
        np.log10(_interpolate_probabilities(ids, offsets, model)), offsets
    )
    return {
        "n_tokens": np.diff(offsets),
        "n_known": arrays.segment_sums(counts > 0, offsets),
        "base_score": arrays.segment_sums(np.log10(base_probabilities), offsets),
        "score": score,
        "perplexity": 10 ** (-score / np.diff(offsets)),
    }


def _interpolate_probabilities(
    ids: np.ndarray, offsets: np.ndarray, model: NgramModel
) -> np.ndarray:
    """Interpolate up from the uniform distribution; unseen contexts keep the lower-order value."""
    probabilities = np.full(len(ids), 1 / (model.vocabulary_size + 1))
    n_singletons, n_doubletons, *higher_classes = model.count_classes[0]
    context_stats = np.array(
        [[model.unigram_total, n_singletons, n_doubletons, sum(higher_classes)]]
    )
    start_hash = arrays.hash_columns([np.array([_START_ID])])
    ngram = [ids]
    for length in range(1, model.order + 1):
        table, discounts = model.ngrams(length), model.discounts(length)
        ngram_stats = table.look_up(arrays.hash_columns(ngram))
        counts = ngram_stats[:, 0]
        totals = context_stats[:, 0]
        backoff_mass = sum(
            context_stats[:, count_class] * discounts[count_class]
            for count_class in (1, 2, 3)
        )
        smoothed_counts = (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
        )
        np.divide(smoothed_counts, totals, out=probabilities, where=totals > 0)

        # The n-gram ending at a token is the next token's context at the next higher order.
        ngram_stats[offsets[1:] - 1] = table.look_up(start_hash) if length == 1 else 0
        context_stats = np.roll(ngram_stats[:, 1:], 1, axis=0)
        ngram.insert(0, _lag_ids(ids, offsets, length))
    return probabilities
