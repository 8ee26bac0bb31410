"""The language model: its counts, its normalisation, and what it learns from context."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from sunsieve.llm.language_model import score_texts, train_language_model
from sunsieve.llm.maxent import SLOTS, MaxEnt, context_cells
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_document,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import records


def tokens(text: str | None) -> list:
    return [*split_words(text, lower=True), None]


def test_base_scores_are_independent_of_broadcast_vocabulary_size(spark, side_by_side):
    rng = random.Random(5)
    train_rows = [
        (doc_id, generate_text(rng, 60)) for doc_id in range(50)
    ] + EDGE_CASE_ROWS
    rows = train_rows + [(100, generate_text(rng, 150_000)), (101, "Never SEEN")]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def check(frequent_tokens: int) -> None:
        model = train_language_model(
            create_documents_df(spark, train_rows), frequent_tokens, cells=1 << 10
        )
        assert model.train_tokens == counts.total()
        assert len(model.vocabulary.tokens) <= frequent_tokens
        result = records(score_texts(create_documents_df(spark, rows), model))
        assert len(result) == len(rows)
        for row in result:
            token_counts = [counts[token] for token in tokens(row["text"])]
            assert (row["n_tokens"], row["n_known"]) == (
                len(token_counts),
                np.count_nonzero(token_counts),
            )
            expected_score = sum(
                math.log10((count + 0.5) / smoothed_total) for count in token_counts
            )
            assert row["base_score"] == pytest.approx(expected_score)
            assert -math.inf < row["score"] < 0

    side_by_side(check, [0, 40, 100_000])


def test_ordered_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(6)

    def generate_sentence() -> list[str]:
        """Generate word triples whose last word only the skip-gram feature can predict."""
        pair_ids = (rng.randrange(8) for _ in range(40))
        return [
            word
            for n in pair_ids
            for word in (f"open{n}", generate_text(rng, 1), f"close{n}")
        ]

    train_rows = [(doc_id, " ".join(generate_sentence())) for doc_id in range(400)]
    ordered = generate_sentence()
    rows = [(1, " ".join(ordered)), (2, " ".join(rng.sample(ordered, len(ordered))))]
    model = train_language_model(create_documents_df(spark, train_rows))
    scores = collect_by_document(
        score_texts(create_documents_df(spark, rows), model), "base_score", "score"
    )
    (base_score, ordered_score), (shuffled_base_score, shuffled_score) = (
        scores[row] for row in rows
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert ordered_score > base_score + 0.3 * len(ordered) > shuffled_score


def test_untrained_model_treats_all_tokens_as_unknown(spark):
    model = train_language_model(create_documents_df(spark, []))
    [row] = records(score_texts(create_documents_df(spark, [(1, "a b")]), model))
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


def test_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.dirichlet(np.ones(SLOTS)), cells=512)
    slots = np.tile(rng.integers(SLOTS, size=50), 400)
    contexts = context_cells(slots.astype(np.uint64), np.array([0, len(slots)]), 512)
    initial_log_probs = model.log_probabilities(contexts, slots)
    assert initial_log_probs == pytest.approx(np.log(model.shares[slots]), abs=1e-5)
    model.learn(contexts, slots)
    assert (
        model.log_probabilities(contexts, slots).mean() > initial_log_probs.mean() + 2
    )
    fixed_context = np.repeat(contexts[:, [7]], SLOTS, axis=1)
    assert np.exp(
        model.log_probabilities(fixed_context, np.arange(SLOTS))
    ).sum() == pytest.approx(1)
