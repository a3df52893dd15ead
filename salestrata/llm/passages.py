"""Match settings and candidate verification for passage deduplication."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from salestrata.llm import compact_windows as windows
from salestrata.llm.support import jobs
from salestrata.llm.support.gathered import unpack_matrices
from salestrata.llm.support.texts import Texts, iter_chunks

PAIR_KEYS = ("doc_id", "source_doc_id")
_PASSAGE_INTEGER_FIELDS = (
    *PAIR_KEYS,
    "text_key",
    "start",
    "end",
    "first_word",
    "n_words",
    "source_first_word",
    "source_n_words",
)
PASSAGE_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _PASSAGE_INTEGER_FIELDS), "similarity double"]
)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for matching passages of at least `min_words` by word-shingle Jaccard `similarity`.

    Words are split on ASCII whitespace, with A to Z lowercased. A min-hash with more than
    `sources_per_hash` windows is a hot key. `spare_share` is the fraction of a passage's min-hashes
    that may be hot keys before a fallback search is used.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 8
    recall: float = 0.98
    sources_per_hash: int = 3
    spare_share: float = 0.25

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.min_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "need a shingle that fits in a passage, and a similarity up to 1"
            )
        if not 1 <= self.hash_functions < 64 or self.sources_per_hash < 1:
            raise ValueError(
                "need 1 to 63 hash functions, and at least one source per hash"
            )
        if not 0 <= self.spare_share < 1:
            raise ValueError("need a spare share from 0 to below 1")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def spare_hashes(self) -> int:
        return int(self.hash_functions * self.spare_share)

    @property
    def min_agreeing(self) -> int:
        """The most min-hash matches that can be required to reach `recall` at `similarity`."""
        n_hashes = self.hash_functions - self.spare_hashes
        match_prob = self.similarity
        tail_prob = 0.0
        for n_matches in range(n_hashes, 1, -1):
            n_misses = n_hashes - n_matches
            tail_prob += (
                math.comb(n_hashes, n_matches)
                * match_prob**n_matches
                * (1 - match_prob) ** n_misses
            )
            if tail_prob >= self.recall:
                return n_matches
        return 1


def hash_shingles(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `n_words` words, and each text's offsets into them."""
    return Texts.of(column).lower().words().shingles(n_words)


def verify(batches: jobs.Batches, settings: PassageSettings) -> jobs.Batches:
    """Verify a partition's candidates and yield the matches as `PASSAGE_SCHEMA` batches.

    A candidate holds a document's `text` starting at `first_word` (byte offset `start`), the
    `source` shingles starting at position `begin`, and the `alignments` at which to compare them.
    """
    extra_words = settings.shingle_words - 1
    integer_columns = ("begin", "first_word", "start", *PAIR_KEYS, "text_key")
    for chunk in iter_chunks(batches):
        texts = chunk["text"].dictionary_encode()
        words = Texts.of(texts.dictionary).lower().words()
        shingles, offsets = words.shingles(settings.shingle_words)
        passages, similarities = [], []
        rows = zip(
            texts.indices.to_pylist(),
            unpack_matrices(chunk["alignments"], 3),
            unpack_matrices(chunk["source"], 1),
            *(chunk[name].to_pylist() for name in integer_columns),
        )
        for (
            text_index,
            alignments,
            (source_shingles,),
            source_offset,
            first_word,
            first_byte,
            *keys,
        ) in rows:
            text_shingles = shingles[
                offsets[text_index] : offsets[text_index + 1]
            ].view(np.int64)
            relative_alignments = alignments - np.array([[source_offset], [0], [0]])
            byte_offset = words.texts.offsets[text_index] - first_byte
            for (
                start,
                end,
                source_start,
                source_end,
                similarity,
            ) in windows.find_similar_passages(
                text_shingles,
                source_shingles,
                relative_alignments,
                settings.min_shingles,
                settings.similarity,
            ):
                word_index = words.offsets[text_index] + start
                n_words = end - start + extra_words
                byte_span = (
                    words.starts[word_index] - byte_offset,
                    words.ends[word_index + n_words - 1] - byte_offset,
                )
                source_span = (
                    source_offset + source_start,
                    source_end - source_start + extra_words,
                )
                passages.append(
                    [*keys, *byte_span, first_word + start, n_words, *source_span]
                )
                similarities.append(similarity)
        if passages:
            columns = [*np.array(passages, np.int64).T, np.array(similarities)]
            yield pa.record_batch(columns, [*_PASSAGE_INTEGER_FIELDS, "similarity"])
