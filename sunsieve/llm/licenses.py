"""Detect licence names and notices using a positional inverted index of their rarest words.

Each template is indexed by its highest-IDF words (anchors) and their positions. Every occurrence of
an anchor in a text votes for the implied start position of the template. Only positions with enough
votes are scored against the template and checked for its key phrases.

See :mod:`sunsieve.llm` for null ids, long texts, duplicate rows, empty tables and column conflicts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sunsieve.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from sunsieve.llm.batches import Columns, iter_chunks, chunked_udf, sum_over_partitions
from sunsieve.llm.corpus import with_struct_fields
from sunsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from sunsieve.llm.words import ALPHANUMERIC, split_words

_OOV_WORD_ID = -1
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = "n_words long, licenses array<struct<label: string, template: int, start: long, score: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    anchors: int = 8,
    slack: int = 5,
    min_score: float = 0.75,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased. A match has
    the template's ``label`` and index, its zero-based start word and a ``score``: the IDF-weighted
    fraction of template words found within ``slack`` words of their expected position. Multiple
    templates may match at the same position. A null or empty text has no words and no matches.

    IDF is computed over all of ``docs``, including duplicate rows. A fuzzy match requires half of
    the template's ``anchors`` rarest words, all key phrases and a score of at least ``min_score``.
    """
    template_texts = pa.array([template.wording for template in templates], pa.string())
    vocabulary = (
        split_words(template_texts, ALPHANUMERIC, lower=True).spellings().unique()
    )
    idf = _inverse_document_frequencies(docs, vocabulary)
    patterns = [
        _compile_template(template, vocabulary, idf, anchors, slack)
        for template in templates
    ]
    index = _InvertedIndex(vocabulary, patterns, min_score)
    return with_struct_fields(docs, chunked_udf(index.scan, _RESULT_SCHEMA)("text"))


@dataclass(frozen=True)
class _Pattern:
    """A template encoded as word ids. ``anchors`` are the positions of its rarest words."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    phrases: list[np.ndarray]
    anchors: np.ndarray
    votes_needed: int
    slack: int

    def score(self, word_ids: np.ndarray, start: int) -> float:
        """Return the IDF-weighted match score near ``start``, or 0 if a key phrase is missing."""
        positions = np.arange(start - self.slack, start + len(self.words) + self.slack)
        in_bounds = (positions >= 0) & (positions < len(word_ids))
        window = np.where(
            in_bounds, word_ids.take(positions, mode="clip"), _OOV_WORD_ID
        )
        for phrase in self.phrases:
            if (
                not (sliding_window_view(window, len(phrase)) == phrase)
                .all(axis=1)
                .any()
            ):
                return 0.0
        is_matched = (sliding_window_view(window, len(self.words)) == self.words).any(
            axis=0
        )
        return float(self.weights[is_matched].sum() / self.weights.sum())


class _InvertedIndex:
    """Posting lists that map each anchor word to its templates and its positions in them."""

    def __init__(
        self, vocabulary: pa.Array, patterns: list[_Pattern], min_score: float
    ) -> None:
        self.vocabulary = vocabulary
        self.patterns = patterns
        self.min_score = min_score
        postings = sorted(
            (
                pattern.words[position],
                template_id,
                position,
                pattern.slack,
                pattern.votes_needed,
            )
            for template_id, pattern in enumerate(patterns)
            for position in pattern.anchors
        )
        word_ids, *self.postings = np.array(postings, np.int64).reshape(-1, 5).T
        self.offsets = lengths_to_offsets(
            np.bincount(word_ids, minlength=len(vocabulary))
        )
        self.reach = max(
            (len(pattern.words) + pattern.slack for pattern in patterns), default=0
        )

    def scan(self, texts: pa.Array) -> Columns:
        word_ids, offsets = _encode_words(texts, self.vocabulary)
        matches_by_row: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, template_id, start in self._candidates(word_ids, offsets):
            pattern = self.patterns[template_id]
            score = pattern.score(word_ids[offsets[row] : offsets[row + 1]], start)
            if not score or score < self.min_score:
                continue
            match = dict(
                zip(
                    _MATCH_TYPE.names,
                    (pattern.label, template_id, max(start, 0), score),
                )
            )
            prev = matches_by_row[row][-1] if matches_by_row[row] else None
            if (
                prev
                and prev["template"] == template_id
                and start - prev["start"] <= 2 * pattern.slack
            ):
                matches_by_row[row][-1] = match if score > prev["score"] else prev
            else:
                matches_by_row[row].append(match)
        sorted_matches = [
            sorted(matches, key=lambda match: match["start"])
            for matches in matches_by_row
        ]
        return {
            "n_words": np.diff(offsets),
            "licenses": pa.array(sorted_matches, pa.list_(_MATCH_TYPE)),
        }

    def _candidates(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return each [row, template id, start] with enough votes, in template, position order."""
        positions = np.flatnonzero(word_ids != _OOV_WORD_ID)
        counts = np.diff(self.offsets)[word_ids[positions]]
        posting_indices = concat_ranges(self.offsets[word_ids[positions]], counts)
        template_ids, anchor_positions, slack, min_votes = (
            column[posting_indices] for column in self.postings
        )
        positions = np.repeat(positions, counts)
        rows = np.searchsorted(offsets, positions, "right") - 1
        # Give each vote one sort key, spaced so that different templates and texts never overlap.
        vote_keys = (
            (template_ids << 40) + rows * self.reach + positions - anchor_positions
        )
        order = np.argsort(vote_keys)
        vote_keys, slack = vote_keys[order], slack[order]
        votes = np.searchsorted(
            vote_keys, vote_keys + slack, "right"
        ) - np.searchsorted(vote_keys, vote_keys - slack)
        candidate_indices = order[
            run_start_mask(vote_keys) & (votes >= min_votes[order])
        ]
        return np.column_stack(
            [rows, template_ids, positions - anchor_positions - offsets[rows]]
        )[candidate_indices].tolist()


def _compile_template(
    template: LicenseTemplate,
    vocabulary: pa.Array,
    idf: np.ndarray,
    anchors: int,
    slack: int,
) -> _Pattern:
    all_word_ids, offsets = _encode_words(
        pa.array([template.wording, *template.key_phrases]), vocabulary
    )
    word_ids, *phrases = np.split(all_word_ids, offsets[1:-1])
    if not np.diff(offsets).all() or not np.isin(all_word_ids, word_ids).all():
        raise ValueError(f"{template.label} needs a wording that holds its key phrases")
    anchor_positions = np.argsort(-idf[word_ids], kind="stable")[:anchors]
    if not phrases:
        return _Pattern(
            template.label,
            word_ids,
            idf[word_ids],
            [word_ids],
            anchor_positions,
            len(anchor_positions),
            0,
        )
    min_votes = (len(anchor_positions) + 1) // 2
    return _Pattern(
        template.label,
        word_ids,
        idf[word_ids],
        phrases,
        anchor_positions,
        min_votes,
        slack,
    )


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary id of each word and the offsets that delimit the texts."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    word_ids = pc.index_in(words.spellings(), vocabulary).fill_null(_OOV_WORD_ID)
    return word_ids.to_numpy(), words.offsets


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return each word's document frequency, followed by the total document count."""
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in iter_chunks(batches):
            word_ids, offsets = _encode_words(batch["text"], vocabulary)
            doc_word_pairs = np.unique(
                (parent_indices(offsets) * vocab_size + word_ids)[
                    word_ids != _OOV_WORD_ID
                ]
            )
            counts += np.append(
                np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size),
                len(batch),
            )
        return counts

    counts = sum_over_partitions(
        docs.select("text"), count_partition, np.zeros(vocab_size + 1, np.int64)
    )
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))
