"""Vectorised tokenisation and hashing of text columns, without a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunsieve.llm.arrays import list_sums, mix64, lengths_to_offsets, concat_ranges


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Word byte lookup tables: all but ASCII whitespace, or ASCII letters, digits and non-ASCII bytes.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word as a little-endian integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        indices = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = self._load(
            self.starts[indices] + byte_offsets, lengths[indices] - byte_offsets
        )
        hashes[long_words] += list_sums(
            mix64(blocks + mix64(byte_offsets)), lengths_to_offsets(extra_blocks)
        )
        return mix64(hashes)

    def spellings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all by default) as a binary array."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return from_byte_buffers(self.data, bounds).take(2 * indices)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def split_words(
    texts: pa.Array, byte_class: bytes = NON_SPACE, lower: bool = False
) -> Words:
    """Split each text into maximal runs of ``byte_class`` bytes; ``lower`` lowercases ASCII only.

    In ``data``, each text is terminated by a newline and the buffer is padded with eight spaces.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    data, bounds = to_byte_buffers(terminated)
    raw = b"".join([data, b" " * 8])
    word_mask = np.frombuffer(raw.translate(byte_class), bool)
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rolling_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = 0xD1342543DE82EF95,
) -> np.ndarray:
    """Return the Rabin-Karp hash, modulo 2**64, of the ``width`` tokens at each start position.

    A window's polynomial is the difference of two prefix sums, divided by the power of ``base`` at
    its start, so the cost is independent of the width. ``base`` must be odd.
    """
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.full(len(tokens), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverses = np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64).cumprod()
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
