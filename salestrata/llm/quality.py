"""Quality filtering with length, repetition and symbol thresholds plus a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams. It is trained on a
bounded sample of the labelled documents, and Platt scaling on a 20% holdout of that sample converts
its margin to a probability. Scoring is a single pass over Arrow batches with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, regexp_count, xxhash64

from salestrata.llm.logistic import Examples, fit_logistic, logistic, platt_scaling
from salestrata.llm.support import arrays, jobs
from salestrata.llm.support.texts import (
    TextSlices,
    Texts,
    iter_chunks,
    read_uint64_windows,
)

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3, 4)
SYMBOLS = b"#*$%&|<>"

_CALIBRATION_FOLDS = 5
_EXAMPLES_PER_BLOCK = 100
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_VERDICT_FIELDS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, quality_probability double"
)
_VECTOR_SCHEMA = "doc_id bigint, label double, features array<int>, shares array<float>"


@dataclass(frozen=True)
class Thresholds:
    """Per-document quality thresholds, independent of the rest of the corpus."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 1.0
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Log-odds weights, one per hash bucket, and a bias. The bucket count is a power of two."""

    weights: np.ndarray
    bias: float

    def log_odds(self, words: TextSlices) -> np.ndarray:
        logits = np.full(len(words.texts), self.bias)
        for buckets, offsets in _ngram_buckets(
            words, len(self.weights).bit_length() - 1
        ):
            weight_sums = arrays.segment_sums(self.weights.take(buckets), offsets)
            logits += weight_sums / np.maximum(np.diff(offsets), 1)
        return logits


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    hash_bits: int = 16,
    regularisation: float = 1e-6,
    min_words: int = Thresholds.min_words,
) -> QualityModel:
    """Train and calibrate the classifier on the full text of up to `max_rows` labelled documents.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Sampling takes the labels with the
    lowest id hashes. Null labels and ids are ignored, and conflicting labels resolve to bad. Texts
    with fewer than `min_words` words are excluded and left to the length filter, since their labels
    say little about their content. If the training set lacks either class, the returned model
    predicts a probability of 0.5 for every text.
    """
    sample = _sample_labelled_docs(docs, labels, max_rows)
    examples = jobs.store(sample.filter(regexp_count("text", lit(r"\S+")) >= min_words))
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    train_blocks = _collect_vectors(examples.filter(~is_holdout), hash_bits)
    if len({label for block in train_blocks for label in block.labels}) < 2:
        return QualityModel(np.zeros(1 << hash_bits), 0.0)
    model = QualityModel(*fit_logistic(train_blocks, 1 << hash_bits, regularisation))
    return _calibrate(model, examples.filter(is_holdout))


def assess_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each row's `doc_id`, full-text quality metrics and filter verdict.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    characters in `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by repeated trigrams. `base_failed` is true if the
    text is too short or too repetitive. `kept` is true if it passes those checks and also meets the
    symbol and `quality_probability` thresholds. Null or empty text has no words and fails. Rows are
    scored independently, so null ids and duplicate rows are preserved.
    """
    docs = jobs.select_id_and_text(docs)
    verdicts = docs.select(
        "doc_id", _verdict_column(docs, model, thresholds).alias("verdict")
    )
    return verdicts.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Filter to the rows that `assess_quality` marks as `kept`, preserving all columns."""
    return docs.filter(_verdict_column(docs, model, thresholds)["kept"])


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("quality") > 0).cast("double").alias("label")
    ).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    sample = resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_docs = jobs.select_id_and_text(docs).join(broadcast(sample), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _collect_vectors(sample: DataFrame, hash_bits: int) -> list[Examples]:
    to_vectors = partial(_vectorise, hash_bits=hash_bits)
    vectors = jobs.map_batches(sample.orderBy("doc_id"), to_vectors, _VECTOR_SCHEMA)
    return [
        Examples(
            block["label"].to_numpy(),
            arrays.lengths_to_offsets(block["features"].value_lengths().to_numpy()),
            block["features"].flatten().to_numpy(),
            block["shares"].flatten().to_numpy(),
        )
        for block in vectors.toArrow().to_batches(_EXAMPLES_PER_BLOCK)
    ]


def _calibrate(model: QualityModel, holdout: DataFrame) -> QualityModel:
    """Apply Platt scaling, unless the holdout lacks a class or the fitted slope is not positive."""
    metrics = jobs.compute_text_metrics(
        holdout,
        lambda texts: {"margin": model.log_odds(texts.words())},
        "margin double",
    )
    scored = (
        holdout.select(metrics["margin"].alias("margin"), "label")
        .toArrow()
        .sort_by("margin")
    )
    is_positive = scored["label"].to_numpy() > 0
    if is_positive.all() or not is_positive.any():
        return model
    slope, intercept = platt_scaling(scored["margin"].to_numpy(), is_positive)
    if slope <= 0:
        return model
    return replace(
        model, weights=model.weights * slope, bias=model.bias * slope + intercept
    )


def _ngram_buckets(
    words: TextSlices, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every n-gram and the per-text offsets.

    Character n-grams are computed over UTF-8 bytes, which avoids decoding and works for any script.
    """
    for width in WORD_NGRAMS:
        hashes, offsets = words.shingles(width)
        yield (hashes >> 64 - hash_bits).view(np.int64), offsets
    texts = words.texts
    uint64_windows = read_uint64_windows(texts.data).copy()
    for width in CHARACTER_NGRAMS:
        in_bounds = arrays.window_fits_in_segment(texts.offsets, width)
        hashes = uint64_windows[: len(in_bounds)][in_bounds]
        hashes &= np.uint64((1 << 8 * width) - 1)
        hashes *= np.uint64(arrays.GOLDEN_RATIO_64)
        hashes >>= np.uint64(64 - hash_bits)
        yield hashes.view(np.int64), arrays.window_offsets(texts.offsets, width)


def _vectorise(batches: jobs.Batches, hash_bits: int) -> jobs.Batches:
    """Build a sparse vector of hashed term frequencies per text, normalised by n-gram type."""
    for batch in iter_chunks(batches):
        keys, frequencies = [], []
        for buckets, offsets in _ngram_buckets(
            Texts.of(batch["text"]).words(), hash_bits
        ):
            row_ids = arrays.offsets_to_segment_ids(offsets)
            keys.append(row_ids << hash_bits | buckets)
            frequencies.append(1 / np.diff(offsets)[row_ids])
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        values = np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
        indptr = np.searchsorted(
            unique_keys >> hash_bits, np.arange(len(batch) + 1)
        ).astype(np.int32)
        features = pa.ListArray.from_arrays(
            indptr, (unique_keys % (1 << hash_bits)).astype(np.int32)
        )
        labelled = batch.select(["doc_id", "label"]).append_column("features", features)
        yield labelled.append_column("shares", pa.ListArray.from_arrays(indptr, values))


def _verdict_column(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds
) -> Column:
    assess = partial(_assess, model=model, thresholds=thresholds)
    return jobs.compute_text_metrics(docs, assess, _VERDICT_FIELDS)


def _assess(
    texts: Texts, model: QualityModel, thresholds: Thresholds
) -> dict[str, np.ndarray]:
    words = texts.words()
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(words)
    word_bytes = arrays.segment_sums(words.ends - words.starts, words.offsets)
    n_symbols = texts.count(_IS_SYMBOL.take(texts.data))
    too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    # The classifier only detects the kinds of low-quality text seen in its training data.
    passes_symbol_check = n_symbols <= thresholds.max_symbols_per_word * n_words
    probability = logistic(model.log_odds(words))
    return {
        "n_words": n_words,
        "word_chars": word_bytes - texts.count((texts.data & 0xC0) == 0x80),
        "n_symbols": n_symbols,
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & passes_symbol_check
        & (probability >= thresholds.min_probability),
        "quality_probability": probability,
    }


def _count_repeated_words(words: TextSlices, width: int = 3) -> np.ndarray:
    hashes, offsets = words.shingles(width)
    is_duplicate = arrays.is_duplicated(
        hashes + arrays.mix64(arrays.offsets_to_segment_ids(offsets))
    )
    ngram_starts = np.flatnonzero(arrays.window_fits_in_segment(words.offsets, width))[
        is_duplicate
    ]
    is_covered = np.zeros(len(words.starts), bool)
    for step in range(width):
        is_covered[ngram_starts + step] = True
    return arrays.segment_sums(is_covered, words.offsets)


def _count_duplicate_lines(words: TextSlices) -> np.ndarray:
    texts = words.texts
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    row_ids = arrays.offsets_to_segment_ids(lines.offsets)[has_words]
    _, first_indices = np.unique(
        lines.hashes[has_words] + arrays.mix64(row_ids), return_index=True
    )
    return np.bincount(np.delete(row_ids, first_indices), minlength=len(texts))
