"""Executor-side prefix filtering steps for line deduplication."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sunsieve.llm.arrays import (
    to_list_array,
    first_occurrence_mask,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    parity_sketches,
    chunk_ranges,
    concat_ranges,
    run_start_mask,
    hash_to_bucket,
)
from sunsieve.llm.batches import Columns, pack_by_bucket
from sunsieve.llm.corpus import KEY
from sunsieve.llm.similarity import JaccardThreshold
from sunsieve.llm.words import split_words

SKETCH_COLUMNS = [f"sketch{i}" for i in range(4)]
PACK_SCHEMA = ", ".join(
    [
        "bucket int",
        *(f"{name} array<long>" for name in ("token", "line", "doc", *SKETCH_COLUMNS)),
        *(f"{name} array<int>" for name in ("number", "size", "position")),
    ]
)
_POSTING_COLUMNS = ["token", "line", "size", "position", *SKETCH_COLUMNS]
CANDIDATE_SCHEMA = ", ".join(
    f"{name} long" for name in (*_POSTING_COLUMNS, "partner", "distance")
)

# Frequencies are counted per hash cell. Collisions can only overestimate them.
CELLS = 1 << 20
# A token is a word's hash with its frequency class in the top byte, so tokens sort rarest first.
_CLASS_SHIFT, _CLASSES_PER_DOUBLING = 56, 4
_PAIRS_PER_BATCH = 1 << 18
# In posting lists longer than _CROWDED, each posting first probes at most _FEW candidates.
_CROWDED, _FEW = 1 << 12, 32
_NO_MATCH = np.iinfo(np.int64).max
# Lines with _WIDE_FROM or more distinct words saturate the default sketch, so also get a wide one.
_WIDE_FROM, _WIDE_LONGS = 128, 64


@dataclass(frozen=True)
class _Lines:
    """Non-blank lines, with their source ``row``, line ``number`` and word hashes."""

    row: np.ndarray
    number: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Lines:
        words = split_words(texts, lower=True)
        line_ends = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        non_blank = np.flatnonzero(np.diff(line_ends, prepend=0))
        text_offsets = lengths_to_offsets(
            pc.count_substring(texts, "\n").to_numpy() + 1
        )
        row = parent_indices(text_offsets)[non_blank]
        line_no = (non_blank - text_offsets[row]).astype(np.int32)
        return cls(row, line_no, words.hashes(), np.append(0, line_ends[non_blank]))

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        is_first = first_occurrence_mask(
            self.hashes + parent_indices(self.offsets).view(np.uint64)
        )
        return self.hashes[is_first], lengths_to_offsets(
            list_sums(is_first, self.offsets)
        )


def word_cells(batch: pa.RecordBatch) -> np.ndarray:
    """Return the hash cell of each word."""
    return hash_to_bucket(split_words(batch["text"], lower=True).hashes(), CELLS)


def fingerprints(batch: pa.RecordBatch) -> Columns:
    """Return each line's location and 128-bit word set fingerprint (``line`` and ``check``)."""
    lines = _Lines.of(batch["text"])
    hashes, offsets = lines.as_sets()
    return {
        **{name: batch[name].take(lines.row) for name in KEY},
        "number": lines.number,
        "line": list_sums(hashes, offsets).view(np.int64),
        "check": list_sums(mix64(hashes), offsets).view(np.int64),
    }


def picked_lines(batch: pa.RecordBatch) -> Columns:
    """Extract the lines listed in ``wanted`` from each text, adding wide sketches for long ones."""
    row = parent_indices(lengths_to_offsets(batch["wanted"].value_lengths().to_numpy()))
    line_no, line, partner = batch["wanted"].flatten().flatten()
    all_lines = pc.split_pattern(batch["text"], "\n")
    texts = all_lines.values.take(
        all_lines.offsets.to_numpy()[row] + line_no.to_numpy()
    )
    hashes, offsets = _Lines.of(texts).as_sets()
    sizes = np.diff(offsets)
    is_long = sizes >= _WIDE_FROM
    bits = parity_sketches(
        hashes[np.repeat(is_long, sizes)],
        lengths_to_offsets(sizes[is_long]),
        _WIDE_LONGS,
    )
    wide = pc.if_else(
        is_long,
        to_list_array(bits.ravel(), lengths_to_offsets(is_long * _WIDE_LONGS)),
        None,
    )
    key = {name: batch[name].take(row) for name in KEY}
    return {
        **key,
        "number": line_no,
        "line": line,
        "partner": partner,
        "text": texts,
        "wide": wide,
    }


def verify(batch: pa.RecordBatch, threshold: JaccardThreshold) -> Columns:
    """Return the lines whose exact Jaccard similarity to ``other`` meets the threshold."""
    pairs = zip(
        *(batch[name].cast(pa.binary()).to_pylist() for name in ("text", "other"))
    )
    matched = [
        threshold.matches(*(set(text.lower().split()) for text in pair))
        for pair in pairs
    ]
    return {name: batch[name].filter(matched) for name in ("line", "place")}


class PrefixExtractor:
    """Sorts each line's words by corpus ``counts`` and extracts the rarest as its prefix."""

    def __init__(self, threshold: JaccardThreshold, counts: np.ndarray) -> None:
        self.threshold = threshold
        self._classes = (np.log2(counts + 1) * _CLASSES_PER_DOUBLING).astype(np.uint8)

    def token_cells(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the hash cell of each posting's token."""
        _, hashes, offsets, line_idx, position = self._cut(batch)
        return hash_to_bucket(
            mix64(self._tokens(hashes[offsets[line_idx] + position])), CELLS
        )

    def postings(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Build one posting per prefix token of each distinct line in the batch."""
        lines, hashes, offsets, line_idx, position = self._cut(batch)
        sketches = parity_sketches(hashes, offsets, len(SKETCH_COLUMNS))
        return {
            "token": self._tokens(hashes[offsets[line_idx] + position]).view(np.int64),
            "line": list_sums(hashes, offsets)[line_idx].view(np.int64),
            "doc": batch["doc"].to_numpy()[lines.row][line_idx],
            **{
                name: column[line_idx]
                for name, column in zip(SKETCH_COLUMNS, sketches.T)
            },
            "number": lines.number[line_idx],
            "size": np.diff(offsets)[line_idx].astype(np.int32),
            "position": position.astype(np.int32),
        }

    def _cut(self, batch: pa.RecordBatch) -> tuple:
        """Return lines, sorted word sets, set offsets, and each posting's line and position."""
        lines = _Lines.of(batch["text"])
        codes, unique_hashes = pd.factorize(lines.hashes)
        by_rarity = np.argsort(self._tokens(unique_hashes))
        sorted_keys = np.sort(
            parent_indices(lines.offsets) << 32 | np.argsort(by_rarity)[codes]
        )
        sorted_keys = sorted_keys[run_start_mask(sorted_keys)]
        offsets = np.searchsorted(sorted_keys, np.arange(len(lines.offsets)) << 32)
        hashes = unique_hashes[by_rarity][sorted_keys & 0xFFFFFFFF]

        earliest = np.lexsort((lines.number, batch["doc"].to_numpy()[lines.row]))
        earliest = earliest[first_occurrence_mask(list_sums(hashes, offsets)[earliest])]
        size = np.diff(offsets)[earliest]
        prefix_len = size - self.threshold.least_partner(size) + 1
        return (
            lines,
            hashes,
            offsets,
            np.repeat(earliest, prefix_len),
            concat_ranges(0, prefix_len),
        )

    def _tokens(self, hashes: np.ndarray) -> np.ndarray:
        frequency_class = self._classes[hash_to_bucket(hashes, CELLS)].astype(np.uint64)
        return frequency_class << _CLASS_SHIFT | hashes >> (64 - _CLASS_SHIFT)


class PostingLists:
    """Partitions postings into buckets of about ``capacity`` and filters pairs within each list.

    A token's posting list is sharded if its count in ``lengths`` would overflow a bucket.
    """

    def __init__(
        self, threshold: JaccardThreshold, lengths: np.ndarray, capacity: int
    ) -> None:
        self._threshold = threshold
        self._shards = (1 + lengths // capacity).astype(np.int32)
        self._buckets = 1 + int(lengths.sum()) // capacity

    def deal(self, postings: dict[str, np.ndarray]) -> Columns:
        """Pack the postings into one row of arrays per bucket."""
        return pack_by_bucket(
            hash_to_bucket(self._lists(postings), self._buckets), postings
        )

    def contested(self, packed: pa.Table) -> pa.Table:
        """Return a bucket's postings that are in a pair passing all filters, or in a sharded list.

        ``partner`` is an earlier candidate with a similar sketch, at Hamming ``distance``. Pairs in
        which both postings already have one are skipped, keeping large near-duplicate groups cheap.
        """
        flat = {
            name: pc.list_flatten(packed[name]).to_numpy()
            for name in packed.column_names[1:]
        }
        list_ids = self._lists(flat)
        flat["axis"] = pd.factorize(list_ids)[0] << 32 | flat["size"]
        order = np.lexsort((flat["number"], flat["doc"]))
        order = order[
            first_occurrence_mask((list_ids.view(np.int64) + flat["line"])[order])
        ]
        rank = np.argsort(flat["axis"][order], kind="stable")
        flat = {name: values[order[rank]] for name, values in flat.items()}

        is_candidate, nearest = self._shards_of(flat["token"]) > 1, np.full(
            len(rank), _NO_MATCH
        )
        pairs = _CandidatePairs(self._threshold, flat)
        all_mask = np.ones(len(rank), bool)

        def record_candidates(pair_batches: Iterator[tuple]) -> None:
            for x, y, distance in pair_batches:
                is_candidate[x] = is_candidate[y] = True
                later, earlier = np.where(rank[x] > rank[y], (x, y), (y, x))
                np.minimum.at(nearest, later, distance << 32 | earlier)

        record_candidates(pairs.glance())
        has_partner = nearest != _NO_MATCH
        record_candidates(pairs.between(~has_partner, all_mask))
        record_candidates(pairs.between(has_partner, ~has_partner))

        nearest = nearest[is_candidate]
        partner = flat["line"].take(nearest & 0xFFFFFFFF, mode="clip")
        return pa.table(
            {
                **{
                    name: flat[name][is_candidate].astype(np.int64)
                    for name in _POSTING_COLUMNS
                },
                "partner": pa.array(partner, mask=nearest == _NO_MATCH),
                "distance": pa.array(nearest >> 32, mask=nearest == _NO_MATCH),
            }
        )

    def _shards_of(self, tokens: np.ndarray) -> np.ndarray:
        return self._shards[hash_to_bucket(mix64(tokens), CELLS)]

    def _lists(self, postings: dict[str, np.ndarray]) -> np.ndarray:
        shard = postings["line"] % self._shards_of(postings["token"])
        return mix64(mix64(postings["token"]) + shard.view(np.uint64))


class _CandidatePairs:
    """Generates batches of posting pairs that pass the length, positional and sketch filters.

    Postings are sorted by the ``axis`` key (posting list, then set size), so each posting's smaller
    candidates form a contiguous range.
    """

    def __init__(
        self, threshold: JaccardThreshold, postings: dict[str, np.ndarray]
    ) -> None:
        self._threshold = threshold
        self._axis = postings["axis"]
        self._size = postings["size"].astype(np.int64)
        self._largest = threshold.largest_partner(
            self._size, self._size - postings["position"]
        )
        self._sketches = [postings[name].view(np.uint64) for name in SKETCH_COLUMNS]

    def between(
        self, larger_mask: np.ndarray, smaller_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Generate all candidate pairs whose larger and smaller postings are in the given masks."""
        return self._filtered(*self._ranges(larger_mask, smaller_mask))

    def glance(self) -> Iterator[tuple]:
        """Probe each posting in a long list against the last ``_FEW`` candidates in its range."""
        all_mask = np.ones(len(self._size), bool)
        probes, indexed, low, high = self._ranges(all_mask, all_mask)
        in_long_list = np.bincount(self._axis >> 32)[self._axis >> 32] > _CROWDED
        low = np.where(in_long_list, np.maximum(high - _FEW, low), high)
        return self._filtered(probes, indexed, low, high)

    def _ranges(
        self, larger_mask: np.ndarray, smaller_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        probes = np.flatnonzero(larger_mask)
        indexed = np.flatnonzero(smaller_mask & (self._largest >= self._size))
        size = self._size[probes]
        keys = self._axis[indexed]
        base_key = self._axis[probes] - size
        low = np.searchsorted(keys, base_key + self._threshold.least_partner(size))
        high = np.searchsorted(
            keys, base_key + np.minimum(self._largest[probes], size), "right"
        )
        return probes, indexed, low, np.minimum(high, np.searchsorted(indexed, probes))

    def _filtered(
        self, probes: np.ndarray, indexed: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple]:
        counts = np.maximum(high - low, 0)
        for start, stop in chunk_ranges(lengths_to_offsets(counts), _PAIRS_PER_BATCH):
            x = np.repeat(probes[start:stop], counts[start:stop])
            y = indexed[concat_ranges(low[start:stop], counts[start:stop])]
            distance = np.zeros(len(x), np.int64)
            can_match = self._size[x] <= self._largest[y]
            for sketch in self._sketches:
                x, y = x[can_match], y[can_match]
                distance = distance[can_match] + np.bitwise_count(sketch[x] ^ sketch[y])
                can_match = self._threshold.allows(
                    distance, self._size[x], self._size[y]
                )
            yield x[can_match], y[can_match], distance[can_match]
