"""Tests for detecting verbatim and reparameterised benchmark items, using synthetic questions."""

from __future__ import annotations

import random

from sunsieve.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_document,
    create_documents_df,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market with {}. On the way back {} rides a bicycle for {} {} while {}"
    " waits at the bridge. How far has {} travelled?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 3, "miles", "Tobias", "Mara", 2, "miles", "Tobias", "Mara"
)
SHORT_QUESTION = "which gas do green leaves absorb"
NUMERIC_QUESTION = "Sum 12 kg, 15 kg, 18 kg, 21 kg, 24 kg, 27 kg, 30 kg"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, None),
    (5, "a text"),
    (6, ""),
]


def run_decontamination(spark, texts: list[str], items: list[tuple]) -> list[tuple]:
    rows = list(enumerate(texts))
    benchmark = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    result = find_contamination(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), benchmark
    )
    actual = collect_by_document(result, "contaminated", "item_ids", "reparameterised")
    assert all(actual[row] == (False, [], False) for row in EDGE_CASE_ROWS)
    return [actual[row] for row in rows]


def test_matches_items_only_verbatim_or_with_consistent_substitutions(spark):
    rng = random.Random(7)
    verbatim = (True, [1], False)
    reparameterised = (True, [1], True)
    clean = (False, [], False)
    name = "Mary Ann"
    cases = {
        f"{generate_text(rng, 150_000)} Quiz {ORIGINAL_QUESTION} {generate_text(rng, 9)}": verbatim,
        ORIGINAL_QUESTION.upper().replace(".", " \N{EM DASH}\n"): verbatim,
        ORIGINAL_QUESTION[ORIGINAL_QUESTION.index("the way") :]: verbatim,
        QUESTION_TEMPLATE.format(
            name, "1,200.5", "km", "Émile", name, "two", "km", "Émile", name
        ): reparameterised,
        QUESTION_TEMPLATE.format(
            "Ida", 4, "km", "Jon", "Kim", 5, "km", "Lee", "Max"
        ): clean,
        QUESTION_TEMPLATE.format(
            "Ida", 4, "km", "Ida", "Ida", 5, "km", "Ida", "Ida"
        ): clean,
        QUESTION_TEMPLATE.format(
            "Ida", 4, "km", "Jon", "Ida", 5, "hours", "Jon", "Ida"
        ): clean,
        ORIGINAL_QUESTION[:50]: clean,
        f"so {SHORT_QUESTION}? {NUMERIC_QUESTION}": (True, [2, 3], False),
        SHORT_QUESTION.replace("green", "brown"): clean,
        "Sum 1 m, 2 m, 3 m, 4 m, 5 m, 6 m, 7 m": clean,
    }
    assert run_decontamination(spark, list(cases), BENCHMARK_ITEMS) == list(
        cases.values()
    )


def test_handles_null_item_id_and_empty_benchmark(spark):
    assert run_decontamination(spark, [SHORT_QUESTION], [(None, SHORT_QUESTION)]) == [
        (True, [], False)
    ]
    assert run_decontamination(spark, [SHORT_QUESTION], []) == [(False, [], False)]
