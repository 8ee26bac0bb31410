"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from __future__ import annotations

import random
from fractions import Fraction

from sunsieve import files, workspace
from sunsieve.llm.line_dedup import remove_similar_lines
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
    """Generate near-duplicate lines of varying length, plus many lines from a small vocabulary."""
    rng, lines = random.Random(2), [""] * 30
    for length in (1, 2, 4, 5, 6, 9, 10, 15, 20, 45, 130, 700):
        for _ in range(4):
            base = generate_words(rng, length)
            variants = (
                apply_random_edits(rng, base, rng.randint(0, 1 + length // 3))
                for _ in range(12)
            )
            lines += map(" ".join, variants)
    common_words = generate_words(rng, 9)
    lines += [
        " ".join(rng.choices(common_words, k=rng.randint(1, 12))) for _ in range(400)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)]
    texts += [" ".join(common_words * 9000), texts[0].upper(), "again\r\n" * 3000]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def brute_force_line_dedup(rows: list[tuple], similarity: float) -> dict:
    threshold = Fraction(str(similarity))
    seen = set()
    expected = {}

    def is_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return (
            overlap * threshold.denominator
            >= (len(a) + len(b) - overlap) * threshold.numerator
        )

    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        removed_indices, kept_lines = [], []
        for index, line in enumerate((row[1] or "").split("\n")):
            words = frozenset(split_words(line, lower=True))
            if words and (
                words in seen or any(is_similar(words, other) for other in seen)
            ):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            seen.add(words)
        expected[row] = removed_indices, (
            None if row[1] is None else "\n".join(kept_lines)
        )
    return expected


def test_removed_lines_match_brute_force(spark, side_by_side):
    rows = generate_rows() + EDGE_CASE_ROWS

    def check(case: tuple[float, int]) -> None:
        similarity, capacity = case
        result = remove_similar_lines(
            create_documents_df(spark, rows), similarity, capacity
        )
        assert collect_by_document(
            result, "removed_lines", "kept_text"
        ) == brute_force_line_dedup(rows, similarity)

    side_by_side(
        check, [(0.5, 10_000), (0.8, 10_000), (0.8, 40), (0.9, 100), (1.0, 10_000)]
    )


def test_removed_lines_still_match_later_lines_and_temp_tables_are_cleaned_up(spark):
    rows = [(1, "a b c d"), (2, "\nd c b a e"), (3, "a b c d e f\na b c\n")]
    temp_pattern = f"{workspace.get_shared_dir(spark)}/interim-*"
    paths_before = files.glob(spark, temp_pattern)
    actual = collect_by_document(
        remove_similar_lines(create_documents_df(spark, rows)), "kept_text"
    )
    assert files.glob(spark, temp_pattern) == paths_before
    assert [actual[row] for row in rows] == [("a b c d",), ("",), ("a b c\n",)]


def test_large_near_duplicate_cluster_keeps_first_line_and_dissimilar_lines(spark):
    footer = "this page was last changed by one of our editors on day"
    lines = [f"{footer} {day}" for day in range(30_000)]
    lines[20_000] = f"{footer} x y z"
    # Matches only the line before it.
    lines[20_001] = f"{footer} x y z and more"
    result = remove_similar_lines(
        create_documents_df(spark, list(enumerate(lines))), capacity=20_000
    )
    assert collect_sorted_tuples(result.filter("kept_text <> ''"), "doc_id") == [
        (0,),
        (20_000,),
    ]
