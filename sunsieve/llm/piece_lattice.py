"""Tokenize words into subword pieces by lattice edge relaxation, vectorized across words.

Each occurrence of a piece is an edge from its first to its last character. For each character, the
lattice stores the last piece of the best path ending there. The model type determines which edge is
better: :class:`UnigramRelaxation` for unigram models, :class:`BpeRelaxation` for BPE models.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from sunsieve.llm.arrays import hash_to_bucket

NO_PIECE = -1

# Maps edges (first position, last position, piece id, previous piece id) to a mask of improvements.
Relaxation = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray | None], np.ndarray
]

_NO_MERGE_RANK = np.iinfo(np.int32).max
_PAIR_CACHE_SIZE = 1 << 20


def best_paths(
    starts: np.ndarray,
    piece_ids: np.ndarray,
    lengths: np.ndarray,
    size: int,
    relax: Relaxation,
) -> np.ndarray:
    """Return the best-path piece ending at each of ``size`` characters, or NO_PIECE.

    The lattice splits into independent segments at boundaries that no edge crosses. Edges are
    sorted by offset within their segment, so each step relaxes one offset across all segments.
    """
    positions = np.arange(size)
    max_end = positions.copy()
    np.maximum.at(max_end, starts, starts + lengths[piece_ids] - 1)
    is_segment_end = np.maximum.accumulate(max_end) == positions
    offsets = positions - np.maximum.accumulate(positions * np.roll(is_segment_end, 1))
    edge_offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))[starts]
    order = np.argsort(edge_offsets, kind="stable")

    best_piece = np.full(size, NO_PIECE)
    for step, edges in enumerate(
        np.split(order, np.cumsum(np.bincount(edge_offsets))[:-1])
    ):
        first, pieces = starts[edges], piece_ids[edges]
        last = first + lengths[pieces] - 1
        prev_ids = best_piece[first - 1] if step else None
        improved = np.flatnonzero(relax(first, last, pieces, prev_ids))
        best_piece[last[improved]] = pieces[improved]

    path = np.full(size, NO_PIECE)
    pos = np.flatnonzero(is_segment_end & (best_piece != NO_PIECE))
    while len(pos):
        path[pos] = best_piece[pos]
        pos = (pos - lengths[best_piece[pos]])[offsets[pos] >= lengths[best_piece[pos]]]
    return path


@dataclass(frozen=True)
class UnigramRelaxation:
    """Selects the path with the highest total score, breaking ties by the longer last piece."""

    scores: np.ndarray

    def relaxation(self, size: int) -> Relaxation:
        best_scores = np.full(size, -np.inf)

        def relax(first, last, ids, prev_ids) -> np.ndarray:
            score = self.scores[ids] + (
                0 if prev_ids is None else best_scores[first - 1]
            )
            improved = score > best_scores[last]
            best_scores[last[improved]] = score[improved]
            return improved

        return relax


class BpeRelaxation:
    """Selects the path produced by BPE merges, applied by highest score and then leftmost position.

    Maximizing the total score does not find this path. However, it is the only path in which every
    adjacent pair of pieces is unchanged when encoded in isolation (Berglund and van der Merwe,
    2023), so an edge is accepted if and only if it forms such a compatible pair with the previous
    piece.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray) -> None:
        rank_by_id = np.unique(-scores, return_inverse=True)[1]
        ranks = {text: int(rank_by_id[piece_id]) for text, piece_id in pieces.items()}
        # Per piece and merge stage: the first part, the last part and the rank of the next merge.
        self._stages = np.full(
            (3, len(scores), max(map(len, pieces))), _NO_MERGE_RANK, np.int32
        )
        self.reachable: dict[str, int] = {}
        merges = {}
        for text, piece_id in pieces.items():
            stages, parts = [], list(text)
            while True:
                pair_ranks = [
                    ranks.get(left + right, _NO_MERGE_RANK)
                    for left, right in pairwise(parts)
                ]
                best_rank = min(pair_ranks, default=_NO_MERGE_RANK)
                stages.append((pieces[parts[0]], pieces[parts[-1]], best_rank))
                if best_rank == _NO_MERGE_RANK:
                    break
                pos = pair_ranks.index(best_rank)
                merges[pieces[parts[pos]] << 31 | pieces[parts[pos + 1]]] = best_rank
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.reachable[text] = piece_id
                self._stages[:, piece_id, : len(stages)] = list(zip(*stages))
        self._joins = pd.Index(merges)
        self._join_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

    def relaxation(self, size: int) -> Relaxation:
        def relax(first, last, ids, prev_ids) -> np.ndarray:
            return (
                np.ones(len(ids), bool)
                if prev_ids is None
                else self._keep_apart(prev_ids, ids)
            )

        return relax

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache of recent pairs, with the compatibility flag in the lowest bit."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _keep_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 31 | right
        slots = hash_to_bucket(
            pair_keys.view(np.uint64) * 0x9E3779B97F4A7C15, _PAIR_CACHE_SIZE
        )
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            codes, keys = pd.factorize(pair_keys[misses])
            entries[misses] = (
                keys << 1 | self._replay(keys >> 31, keys & (1 << 31) - 1)
            )[codes]
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no merge crosses their boundary."""
        heads, tails, ranks = self._stages.reshape(3, -1)
        compatible = np.zeros(len(left), bool)
        active = np.arange(len(left))
        left = left * self._stages.shape[2]
        right = right * self._stages.shape[2]
        while len(active):
            merge = self._joins.get_indexer(
                tails[left].astype(np.int64) << 31 | heads[right]
            )
            cross_rank = self._join_ranks[merge]
            left_rank = ranks[left]
            right_rank = ranks[right]
            crossed = (cross_rank < left_rank) & (cross_rank <= right_rank)
            finished = np.minimum(left_rank, right_rank) == _NO_MERGE_RANK
            compatible[active[finished & ~crossed]] = True
            pending = ~(finished | crossed)
            left_first = (left_rank <= right_rank)[pending]
            left = left[pending] + left_first
            right = right[pending] + ~left_first
            active = active[pending]
        return compatible
