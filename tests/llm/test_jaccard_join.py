"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sunsieve.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from sunsieve.llm.segments import SizeBands, shingle_hashes
from sunsieve.llm.similarity import JaccardThreshold
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_document,
    create_documents_df,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_tuples


def generate_rows() -> list[tuple]:
    """Generate near-duplicate clusters and chains around each threshold, and shared boilerplate."""
    rng, texts = random.Random(1), []
    for length in (1, 2, 3, 5, 8, 12, 17, 19, 26, 38, 40, 56, 83, 124, 300):
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 30))
            for _ in range(12)
        ]
        texts += [
            base + generate_words(rng, extra) for extra in range(1, 2 + length // 4, 2)
        ]
    chain = generate_words(rng, 90)
    for _ in range(40):
        texts.append(chain := apply_random_edits(rng, chain, 1))
    boilerplate = generate_words(rng, 60)
    texts += [boilerplate + generate_words(rng, rng.randint(0, 14)) for _ in range(120)]
    texts += [rng.choices("ab", k=rng.randint(3, 40)) for _ in range(60)]
    long_doc = generate_words(rng, 30_000)
    texts += [long_doc, apply_random_edits(rng, long_doc, 100)]
    rng.shuffle(texts)
    joined = (rng.choice([" ", "\n", " \t"]).join(words) for words in texts)
    return [
        (doc_id, text if doc_id % 5 else text.upper())
        for doc_id, text in enumerate(joined)
    ]


ROWS = generate_rows()


def shingles(text: str | None, width: int) -> set:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_pairs(
    rows: list[tuple], width: int, similarity: float
) -> list[tuple[int, int]]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    threshold = Fraction(str(similarity))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force_groups(rows: list[tuple], width: int, similarity: float) -> dict:
    groups = [{index} for index in range(len(rows))]
    for i, j in brute_force_pairs(rows, width, similarity):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return {
        row: (len(shingles(row[1], width)), min(member_ids, default=None), len(group))
        for row, group, member_ids in zip(rows, groups, ids)
    }


def test_groups_and_pairs_match_brute_force(spark, side_by_side):
    def check(case: tuple) -> None:
        kind, *params = case
        if kind == "groups":
            rows = ROWS + EDGE_CASE_ROWS
            result = near_duplicate_groups(create_documents_df(spark, rows), *params)
            actual = collect_by_document(
                result, "n_shingles", "component_id", "component_size"
            )
            assert actual == brute_force_groups(rows, *params)
        else:
            rows = sorted(
                {text: (doc_id, text) for doc_id, text in reversed(ROWS)}.values()
            )
            expected = [
                (rows[i][0], rows[j][0]) for i, j in brute_force_pairs(rows, *params)
            ]
            assert len(expected) > 1000
            pairs = find_similar_pairs(create_documents_df(spark, ROWS), *params)
            assert collect_sorted_tuples(pairs, "doc_id", "other_id") == expected

    group_cases = [("groups", 3, 0.9), ("groups", 5, 0.8), ("groups", 2, 1.0)]
    side_by_side(check, [*group_cases, ("pairs", 3, 0.9), ("pairs", 1, 0.6)])


def test_keeps_one_row_per_group(spark):
    text = " ".join("abcdefghij")
    # A similarity of 9/10 is exactly at the threshold, and 8/9 is below it.
    rows = [
        (3, text),
        (2, text[:-2]),
        (2, text[:-2]),
        (1, text[:-4]),
        (5, ""),
        (6, ""),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, rows), width=1, similarity=0.9
    )
    assert collect_sorted_tuples(deduplicated, "doc_id", "component_size") == [
        (1, 1),
        (2, 4),
        (5, 1),
        (6, 1),
    ]


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.9, 1.0])
def test_compatible_sizes_fall_in_adjacent_bands_with_enough_segments(similarity):
    bands = SizeBands(JaccardThreshold.of(similarity))
    sizes = np.arange(1, 100_000)
    band_ids = np.searchsorted(bands.tops, sizes)
    assert (
        band_ids - np.searchsorted(bands.tops, bands.threshold.least_partner(sizes))
        <= 1
    ).all()
    assert (bands.segments[band_ids] > bands.threshold.most_distance(sizes)).all()


def test_deletion_signature_matches_smaller_set():
    texts = pa.array(["a b c d e f", "a b c d e"])
    segments = SizeBands(JaccardThreshold.of(0.8)).partition(*shingle_hashes(texts, 1))
    larger, smaller = map(set, np.split(segments.signatures, 2))
    assert len(smaller - larger) == 1
    assert smaller - larger <= set(segments.deletions()[:6])
