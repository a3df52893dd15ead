"""Convert texts to templates, with typed placeholders for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salestrata.llm.support import arrays
from salestrata.llm.support.texts import TextSlices, Texts

WORD, NUMBER, UNIT, NAME = range(4)

# English numbers that are written as one word.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion; a plural s is ignored.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram tonne ton ounce oz pound lb
    ml l milliliter millilitre liter litre gallon quart pint cup
    second sec minute min hour hr day week month year
    mph kph knot
    dollar cent euro penny pence yen rupee usd eur gbp
    percent degree celsius fahrenheit
""".split()
# Words that start English sentences and questions, so capitalisation does not indicate a name.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given how if in is it let of on so suppose that the then there these this those to was were
    what when where which while who why with
""".split()

_PLACEHOLDER_HASHES = arrays.mix64(np.arange(4))
_IS_DIGIT = np.array([chr(byte) in "0123456789" for byte in range(256)])
_IS_TOKEN_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Tokens:
    """Each token's kind and the hash of its lowercased value; text `i` begins at `offsets[i]`."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, replacing numbers, units and names with typed placeholders."""
        return np.where(
            self.kinds == WORD, self.values, _PLACEHOLDER_HASHES.take(self.kinds)
        )


def tokenize(texts: Texts) -> Tokens:
    """Split valid UTF-8 into runs of letters and digits, ignoring punctuation and whitespace.

    A number keeps its decimal and thousands separators, and ends before a letter: `1,200.5km`.
    """
    data = texts.data
    is_digit = _IS_DIGIT.take(data)
    in_token = _IS_TOKEN_BYTE.take(data)
    after_digit = np.flatnonzero(is_digit[:-1] > is_digit[1:]) + 1
    is_sep = np.isin(data[after_digit], list(b".,")) & is_digit.take(
        after_digit + 1, mode="clip"
    )
    is_sep &= ~np.isin(after_digit, np.append(texts.offsets, texts.offsets - 1))
    in_token[after_digit[is_sep]] = True
    in_token[_multibyte_punctuation_mask(data)] = False
    starts, ends = arrays.find_true_runs(
        in_token, np.append(texts.offsets, after_digit[~is_sep])
    )

    tokens = (
        Texts(data[in_token], arrays.lengths_to_offsets(ends - starts))
        .to_arrow()
        .dictionary_encode()
    )
    kinds, values = _classify_tokens(tokens.dictionary.cast(pa.large_string()))
    indices = tokens.indices.to_numpy()
    return Tokens(
        kinds.take(indices),
        values.take(indices),
        np.searchsorted(starts, texts.offsets),
    )


def _multibyte_punctuation_mask(data: np.ndarray) -> np.ndarray:
    """Return the byte indices of U+0080-U+00BF and U+2000-U+303F: spaces, quotes and symbols."""
    starts = np.flatnonzero((data == 0xC2) | (data >> 1 == 0xE2 >> 1))
    starts = starts[(data[starts] != 0xE3) | (data[starts + 1] == 0x80)]
    return arrays.concat_ranges(starts, np.where(data[starts] == 0xC2, 2, 3))


def _classify_tokens(
    distinct_tokens: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.utf8_lower(distinct_tokens)

    def is_in(words: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(words, pa.large_string())))

    token_batch = Texts.of(lowercased)
    starts = token_batch.offsets[:-1]
    ends = token_batch.offsets[1:]
    is_plural_unit = is_in([f"{unit}s" for unit in UNITS])
    is_capitalised = np.asarray(
        pc.match_substring_regex(distinct_tokens, r"^\p{Lu}.*\p{Ll}")
    )
    kind_masks = {
        NUMBER: _IS_DIGIT[token_batch.data[starts]] | is_in(NUMBER_WORDS),
        UNIT: is_plural_unit | is_in(UNITS),
        NAME: is_capitalised & ~is_in(SENTENCE_STARTERS),
    }
    kinds = np.select(list(kind_masks.values()), list(kind_masks), WORD).astype(np.int8)
    return kinds, TextSlices(token_batch, starts, ends - is_plural_unit).hashes
