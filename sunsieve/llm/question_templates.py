"""Normalize text to a template by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sunsieve.llm.arrays import list_sums, mix64, lengths_to_offsets, concat_ranges
from sunsieve.llm.words import ALPHANUMERIC, Words, rolling_hashes, split_words

WORD, NUMBER, NAME, UNIT = range(4)

# English number words; units of measure, currency and time; and sentence openers that aren't names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen
    percent degree degrees celsius fahrenheit kelvin volt volts watt watts kw kwh joule joules
"""
OPENING_WORDS = """
    a an the this that these those each every all some there it he she we they you i his her their
    how what when where which who why if then after before on in at for from with to of and but so
    is are was were do does did find calculate compute suppose given let
"""

# Non-ASCII quotation marks, dashes and spaces, which would otherwise be tokenized as part of words.
_WIDE_PUNCTUATION = (
    r"[\x{00A0}-\x{00A9}\x{00AB}\x{00BB}\x{00BF}\x{2000}-\x{206F}\x{20AC}]"
)


@dataclass(frozen=True)
class TokenizedTemplates:
    """Tokenized texts, with each token's type in ``kinds`` and its lowercase hash in ``values``."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTemplates:
        """Tokenize texts, treating capitalized words as names.

        Adjacent names, or parts of a number, are merged into one token.
        """
        texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        words = split_words(texts, ALPHANUMERIC)
        codes, unique_hashes = pd.factorize(words.hashes())
        example_idx = np.zeros(len(unique_hashes), np.int64)
        example_idx[codes] = np.arange(len(codes))
        kinds, values = _classify_tokens(words.spellings(example_idx).view(pa.string()))
        kinds, values = kinds[codes], values[codes]

        token_starts = np.flatnonzero(~_continuation_mask(words, kinds))
        values = list_sums(values, np.append(token_starts, len(values)))
        return cls(
            kinds[token_starts], values, np.searchsorted(token_starts, words.offsets)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each sliding window of ``width`` tokens.

        A window that is mostly placeholders would match any table or list, so its original values
        are hashed instead.
        """
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        is_slot = self.kinds != WORD
        canonical = np.where(
            is_slot, mix64(np.arange(UNIT + 1))[self.kinds], self.values
        )
        hashes = rolling_hashes(canonical, starts, width)
        slots_before = lengths_to_offsets(is_slot)
        generic = np.flatnonzero(
            2 * (slots_before[starts + width] - slots_before[starts]) > width
        )
        hashes[generic] = rolling_hashes(self.values, starts[generic], width)
        return starts, hashes


def _classify_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.utf8_lower(tokens)

    def is_in(vocabulary: str) -> pa.Array:
        return pc.is_in(lowercased, pa.array(vocabulary.split()))

    words = split_words(lowercased, ALPHANUMERIC)
    first_byte = words.heads(1)
    is_number = pc.or_(
        is_in(NUMBER_WORDS), (first_byte >= ord("0")) & (first_byte <= ord("9"))
    )
    is_name = pc.and_not(pc.utf8_is_title(tokens), is_in(OPENING_WORDS))
    masks: Sequence[pa.Array] = is_number, is_in(UNIT_WORDS), is_name
    kinds = np.select(
        [mask.to_numpy(False) for mask in masks], [NUMBER, UNIT, NAME], WORD
    )
    return kinds.astype(np.int8), words.hashes()


def _continuation_mask(words: Words, kinds: np.ndarray) -> np.ndarray:
    """Flag words that continue the previous placeholder, as in "Mary Ann" or "1,200.50"."""
    candidates = 1 + np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD))
    candidates = candidates[words.starts[candidates] - words.ends[candidates - 1] == 1]
    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_continuation[candidates] = True
    is_continuation[words.offsets] = False
    return is_continuation[:-1]
