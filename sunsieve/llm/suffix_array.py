"""A suffix array that finds all occurrences of many short patterns at once."""

from __future__ import annotations

import numpy as np

from sunsieve.llm.arrays import concat_ranges, run_start_mask


class SuffixArray:
    """Suffixes of a sequence of positive symbols, sorted by their first ``depth`` symbols.

    Symbol 0 is reserved as a separator. Symbols are bit-packed into integer keys for comparison,
    and prefixes longer than one key are sorted by prefix doubling.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._bits = int(symbols.max(initial=1)).bit_length()
        self._step = min(63 // self._bits, depth)
        padded = np.append(symbols, np.zeros(depth + self._step, symbols.dtype))
        self._keys = np.zeros(len(symbols) + depth, np.int64)
        for offset in range(self._step):
            self._keys <<= self._bits
            self._keys |= padded[offset : offset + len(self._keys)]

        keys = self._keys[: len(symbols)]
        prefix_len = self._step
        self.order = np.argsort(keys)
        while prefix_len < depth:
            ranks = np.zeros(len(symbols) + prefix_len, np.int64)
            ranks[self.order] = np.cumsum(run_start_mask(keys[self.order]))
            keys = ranks[: len(symbols)] << 32 | ranks[prefix_len:]
            self.order = np.argsort(keys)
            prefix_len = 2 * prefix_len

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and position of each match. Patterns are zero-padded rows."""
        lengths = np.count_nonzero(patterns, axis=1)
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order))
        for offset in range(0, patterns.shape[1], self._step):
            active = np.flatnonzero((lengths > offset) & (low < high))
            block = patterns[active, offset : offset + self._step].astype(np.int64)
            min_key = block @ (
                1 << self._bits * np.arange(self._step)[::-1][: block.shape[1]]
            )
            pad_bits = self._bits * np.maximum(
                self._step - (lengths[active] - offset), 0
            )
            low[active] = self._first_above(
                min_key - 1, low[active], high[active], offset
            )
            high[active] = self._first_above(
                min_key | (1 << pad_bits) - 1, low[active], high[active], offset
            )
        return (
            np.repeat(np.arange(len(patterns)), high - low),
            self.order[concat_ranges(low, high - low)],
        )

    def _first_above(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Binary search each range for the upper bound of its key.

        The suffixes in a range must share their first ``prefix_len`` symbols.
        """
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_greater = self._keys[self.order[middle] + prefix_len] > keys[active]
            high[active[is_greater]] = middle[is_greater]
            low[active[~is_greater]] = middle[~is_greater] + 1
        return low
