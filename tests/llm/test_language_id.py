"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from sunsieve.llm.language_id import identify_languages, train_dictionaries
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    collect_by_document,
    create_documents_df,
    generate_text,
)

COLUMNS = "lang_pred", "score", "margin", "rejected"


def generate_rows(seed: int, num_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, num_words, lang), lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 40)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [(500, None, "xx"), (501, "12 34", "xx"), (502, "no language", None)]
    return train_dictionaries(
        create_documents_df(
            spark, generate_rows(1, 80) + invalid_rows, lang=pa.string()
        )
    )


def test_training_ignores_row_order_and_duplicates(spark, dictionaries):
    rows = generate_rows(1, 80)
    reordered_docs = create_documents_df(
        spark, rows[::-1] + rows[:1] * 100, lang=pa.string()
    )
    assert dictionaries.keys() == LANGUAGES.keys()
    assert train_dictionaries(reordered_docs) == dictionaries
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(reordered_docs, max_languages=2)


def test_classifies_held_out_documents_by_full_text(spark, dictionaries):
    rng = random.Random(2)
    rows = generate_rows(3, 10)
    rows.append(
        (
            200,
            f"{generate_text(rng, 2000, 'en')} {generate_text(rng, 100_000, 'de')}",
            "de",
        )
    )
    rows.append(
        (201, generate_text(rng, 30, "es").upper().replace(" ", "!! 42 "), "es")
    )
    result = identify_languages(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), dictionaries
    )
    actual = collect_by_document(result, "lang_pred", "rejected")
    assert [actual[row[:2]] for row in rows] == [(row[2], False) for row in rows]


def test_handles_non_alphabetic_texts_ties_and_missing_dictionaries(
    spark, dictionaries
):
    def predict(texts, lang_dictionaries):
        result = identify_languages(
            create_documents_df(spark, list(enumerate(texts))), lang_dictionaries
        )
        return set(collect_by_document(result, *COLUMNS).values())

    en_dictionary = dictionaries["en"]
    assert predict([None, "", "12 + 3 €"], dictionaries) == {("und", 0, 0, True)}
    assert predict(["word"], {}) == {("und", 0, 0, True)}
    assert predict(["word", "語"], {"b": en_dictionary, "a": en_dictionary}) == {
        ("a", 0.5, 0, True)
    }
    assert predict(["word"], {"a": b" a "}) == {("a", 1, 1, False)}
