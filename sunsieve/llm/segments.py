"""Partition-based signatures for shingle sets, following Deng, Li, Wen and Feng (2015).

Shingles are hashed into segments, with the segment count determined by the set's size band. If two
sets differ in at most H shingles, they agree in at least one of any H + 1 segments. A segment
counts twice if subsets that differ by one shingle also match. These are found with 1-deletion
signatures, which omit each shingle in turn.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sunsieve.llm.arrays import (
    first_occurrence_mask,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    hash_to_bucket,
)
from sunsieve.llm.similarity import JaccardThreshold
from sunsieve.llm.words import rolling_hashes, split_words


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``width``-word shingles. A shorter text forms one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's :func:`shingle_set` and the per-text offsets."""
    words = split_words(texts, lower=True)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = mix64(rolling_hashes(words.hashes(), starts, np.repeat(widths, counts)))
    is_first = first_occurrence_mask(hashes + parent_indices(offsets).view(np.uint64))
    return hashes[is_first], lengths_to_offsets(list_sums(is_first, offsets))


@dataclass(frozen=True)
class SegmentedSets:
    """Sets partitioned into segments, with one entry for each of a set's one or two size bands.

    Each entry has a ``row``, a ``band`` and a ``distance`` (the maximum symmetric difference of a
    match). ``offsets`` delimits each entry's segment ``signatures``, and ``segment`` holds the
    segment index of each element of ``shingles``.
    """

    row: np.ndarray
    band: np.ndarray
    distance: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    segment: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, its segment's signature with that shingle removed."""
        return self.signatures[self.segment] - self.shingles


class SizeBands:
    """Set size bands, wide enough that matching sets fall in the same or adjacent bands."""

    def __init__(self, threshold: JaccardThreshold) -> None:
        self.threshold = threshold
        limits = [16]
        while limits[-1] < 1 << 31:
            limits.append(
                max(
                    limits[-1] * 3 // 2,
                    limits[-1] * threshold.total // threshold.shared,
                )
            )
        self.tops = np.array(limits)
        # Extra segments let a set skip those that are empty or contain only boilerplate.
        self.segments = (threshold.most_distance(self.tops) + 1) * 5 // 4 + 2

    def partition(self, hashes: np.ndarray, offsets: np.ndarray) -> SegmentedSets:
        """Partition each non-empty set for its own band and that of its smallest possible match."""
        sizes = np.diff(offsets)
        min_band = np.searchsorted(self.tops, self.threshold.least_partner(sizes))
        n_bands = np.where(
            sizes > 0, np.searchsorted(self.tops, sizes) - min_band + 1, 0
        )
        row = parent_indices(lengths_to_offsets(n_bands))
        band = concat_ranges(min_band, n_bands)
        size, n_segments = sizes[row], self.segments[band]
        bounds = lengths_to_offsets(n_segments)

        shingles = hashes[concat_ranges(offsets[row], size)]
        segment = np.repeat(bounds[:-1], size) + hash_to_bucket(
            shingles, np.repeat(n_segments, size)
        )
        signatures = mix64(concat_ranges(band << 40, n_segments))
        np.add.at(signatures, segment, shingles)
        max_distance = self.threshold.most_distance(np.minimum(size, self.tops[band]))
        return SegmentedSets(
            row, band, max_distance, bounds, signatures, shingles, segment
        )
