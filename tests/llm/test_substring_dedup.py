"""Removal of repeated passages against a count of the windows themselves."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

from sunsieve.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_document,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import records


def expected_removal_flags(
    rows: list[tuple], window: int
) -> dict[str | None, list[bool]]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return list(zip(*(words[offset:] for offset in range(window))))

    counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    flags = {}
    for _, text in rows:
        flags[text] = [False] * len(split_words(text))
        for start, ngram in enumerate(extract_ngrams(text)):
            if counts[ngram] > 1:
                flags[text][start : start + window] = [True] * window
    return flags


def test_removed_words_match_brute_force(spark, side_by_side):
    rng = random.Random(4)
    passages = [generate_text(rng, length) for length in (3, 4, 34, 35, 36, 130)]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(rng, 40)])
            for _ in range(rng.randrange(4))
        )
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 120_000)} {passages[-1]}",
        "again " * 500,
        generate_text(rng, 35),
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS

    def check(case: tuple[int, int]) -> None:
        expected = expected_removal_flags(rows, case[0])
        result = records(
            remove_repeated_passages(create_documents_df(spark, rows), *case)
        )
        assert len(result) == len(rows)
        for row in result:
            flags, words = expected[row["text"]], split_words(row["text"])
            runs = groupby(range(len(flags)), flags.__getitem__)
            removed_runs = [list(run) for is_removed, run in runs if is_removed]
            assert (row["n_words"], row["n_removed"]) == (len(flags), sum(flags))
            assert row["removed_spans"] == [
                {"start": run[0], "stop": run[-1] + 1} for run in removed_runs
            ]
            assert split_words(row["kept_text"]) == [
                w for w, is_removed in zip(words, flags) if not is_removed
            ]

    side_by_side(check, [(35, 2), (4, 3), (1, 1)])


def test_removal_is_case_sensitive_and_preserves_surrounding_whitespace(spark):
    rows = [(1, "one\n a b c\ttwo"), (2, "a  b\nc"), (3, "A b c"), (4, None)]
    actual = collect_by_document(
        remove_repeated_passages(create_documents_df(spark, rows), 3), "kept_text"
    )
    assert [actual[row] for row in rows] == [("one\n \ttwo",), ("",), ("A b c",), ("",)]
