"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each distinct word.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the
splits. Splitting the text into pieces only where that regex is guaranteed to split therefore gives
the same ids. No assumptions are made about other tokenizer types, which receive whole texts.
"""

import codecs
import json
import os
import re
import string
from functools import cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salestrata.llm.support import arrays
from salestrata.llm.support.texts import Texts

CHUNK_BYTES = 3 << 20

_MAX_CACHE_BYTES = 64 << 20
# The two-byte Latin, Greek and Cyrillic letters, which are letters in any Unicode version.
_TWO_BYTE_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x500))))
_IS_TWO_BYTE_LETTER = np.isin(
    np.arange(1 << 16), np.frombuffer(_TWO_BYTE_LETTERS.encode(), ">u2")
)
_SINGLE_WORD_PATTERN = re.compile(f" ?[A-Za-z{_TWO_BYTE_LETTERS}]*")


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-entry byte-level vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Batch encoder that matches the ids of `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, path: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        settings = json.loads(self._tokenizer.to_str())
        self._is_byte_level = _uses_default_pretokenizer(settings)
        self._splits = _build_split_table(settings) & self._is_byte_level
        self._known = self._ask(pa.array([], pa.large_binary()))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets at which each text's ids begin."""
        encoded, indices, piece_offsets = self._encode_pieces(texts)
        bounds = encoded.offsets.to_numpy()
        lengths = np.diff(bounds).take(indices)
        ids = encoded.values.to_numpy().take(
            arrays.concat_ranges(bounds.take(indices), lengths)
        )
        return ids, arrays.lengths_to_offsets(lengths)[piece_offsets]

    def count(self, texts: Texts) -> np.ndarray:
        """Return the token count of each text."""
        encoded, indices, piece_offsets = self._encode_pieces(texts)
        return arrays.segment_sums(
            np.diff(encoded.offsets).take(indices), piece_offsets
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_pieces(
        self, texts: Texts
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return ids per distinct piece, each piece's dictionary index, and per-text offsets."""
        split_offsets = self._cuts(texts)
        pieces = Texts(texts.data, split_offsets).to_arrow().dictionary_encode()
        encoded = self._look_up(pieces.dictionary)
        return (
            encoded,
            pieces.indices.to_numpy(),
            np.searchsorted(split_offsets, texts.offsets),
        )

    def _cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._splits[pairs]
        # A non-ASCII byte can end either whitespace or a letter; the preceding byte disambiguates.
        ambiguous = np.flatnonzero(is_split[1:] & (data >= 0x80))
        is_split[ambiguous + 1] = _IS_TWO_BYTE_LETTER[pairs[ambiguous - 1]]
        is_split[texts.offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return the ids of distinct pieces. When the cache is full, evict all other entries."""
        positions = (
            pc.index_in(self._known["piece"], pieces).fill_null(len(pieces)).to_numpy()
        )
        cache_rows = np.full(len(pieces) + 1, -1)
        cache_rows[positions] = np.arange(len(positions))
        misses = np.flatnonzero(cache_rows[:-1] < 0)
        if len(misses):
            cache_rows[misses] = len(positions) + np.arange(len(misses))
            self._known = pa.concat_batches(
                [self._known, self._ask(pieces.take(misses))]
            )
        encoded = self._known["ids"].take(cache_rows[:-1])
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = pa.record_batch({"piece": pieces, "ids": encoded})
        return encoded

    def _ask(self, pieces: pa.Array) -> pa.RecordBatch:
        apply_merges = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()

        def encode_piece(piece: bytes) -> list[int]:
            text = piece.decode(errors="replace")
            if self._is_byte_level and _SINGLE_WORD_PATTERN.fullmatch(text):
                # A single word needs no splitting, and BPE merges alone take a third of the time.
                byte_level_text, _ = codecs.charmap_decode(piece, "strict", alphabet)
                return [token.id for token in apply_merges(byte_level_text)]
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        encoded = map(encode_piece, pieces.to_numpy(zero_copy_only=False))
        return pa.record_batch(
            {"piece": pieces, "ids": pa.array(encoded, pa.list_(pa.uint32()))}
        )


@cache
def worker_encoder(path: str, special_as_text: bool = False) -> Encoder:
    """Return this process's cached encoder for `path`, which must be readable on every executor."""
    return Encoder(path, special_as_text)


def _uses_default_pretokenizer(settings: dict) -> bool:
    defaults = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    has_conflicting_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _SINGLE_WORD_PATTERN.fullmatch(token["content"])
        for token in settings["added_tokens"]
    )
    is_default = defaults.items() <= (settings["pre_tokenizer"] or {}).items()
    return is_default and not settings["normalizer"] and not has_conflicting_tokens


def _build_split_table(settings: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that the default pre-tokenizer splits between.

    It splits where whitespace follows non-whitespace, and where punctuation follows a letter.
    """
    splits = np.zeros((256, 256), bool)
    splits[ord("!") :, list(string.whitespace.encode())] = True
    letter_end_bytes = [*string.ascii_letters.encode(), *range(0x80, 0xC0)]
    splits[np.ix_(letter_end_bytes, list(string.punctuation.encode()))] = True
    for token in settings["added_tokens"]:
        for pair in pairwise(token["content"].encode()):
            splits[pair] = False
    return splits.ravel()


@cache
def _byte_alphabet() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 on."""
    substitutes = map(chr, count(256))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)
    )
