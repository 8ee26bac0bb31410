"""Tests for the toxicity classifier on held-out texts. The toxic words are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sunsieve.llm import text_cnn, toxicity
from sunsieve.llm.text_cnn import DIMENSIONS, FILTERS, WIDTHS, EncodedTexts, TextCnn
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_document,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples

LABELS = {"doc_id": "bigint", "toxic": "int"}


def generate_rows(num_rows: int) -> list[tuple]:
    """Generate rows in which every fifth text contains a variant of the same toxic stem."""
    rng = random.Random(8)
    toxic_words = (
        f"grubz{generate_text(rng, 1)}" * (doc_id % 5 == 0)
        for doc_id in range(num_rows)
    )
    return [
        (
            doc_id,
            f"{generate_text(rng, rng.randrange(60))} {toxic_word} {generate_text(rng, 20)}",
        )
        for doc_id, toxic_word in enumerate(toxic_words)
    ]


def test_classifies_held_out_texts_regardless_of_toxic_word_position(spark):
    rows = generate_rows(600)
    rows.append((1000, generate_text(random.Random(9), 100_000) + " GRUBZLY!"))
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels = create_df(
        spark,
        LABELS,
        [*label_rows, (0, 0), (401, None), (None, 1), (9001, 0), (9004, 0)],
    )
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = toxicity.train_toxicity_model(docs, labels)
    scores = collect_by_document(toxicity.score_toxicity(docs, model), "score")
    assert all(0 <= score <= 1 for (score,) in scores.values())
    assert [row[0] for row in rows[400:] if scores[row] >= (0.3,)] == [
        *range(400, 600, 5),
        1000,
    ]
    assert scores[9001, None] == pytest.approx(scores[9002, ""])
    assert all(scores[row] < (0.3,) for row in EDGE_CASE_ROWS)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(text_cnn, "fit", lambda texts, labels, *args: len(labels))
    docs = create_documents_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(50)] * 2
    )
    labels = create_df(spark, LABELS, [(doc_id, 0) for doc_id in range(50)])
    assert toxicity.train_toxicity_model(docs, labels, max_rows=20) == 20
    assert toxicity.train_toxicity_model(docs, labels, max_bytes=75) == 7


def test_calibrates_threshold_per_language_with_enough_labels(spark):
    rows = [
        (1, "de", 0.55, 0),
        (2, "de", 0.9, 1),
        (3, "en", 0.05, 0),
        (4, "en", 0.125, 1),
        (5, "es", 0.3, 0),
        (6, None, 0.29, 1),
    ]
    df = create_df(
        spark, {"doc_id": "bigint", "lang": "string", "score": "double", **LABELS}, rows
    )
    thresholds = toxicity.calibrate_thresholds(df, df, min_examples=1)
    assert collect_sorted_tuples(
        toxicity.flag_toxic(df, thresholds), "doc_id", "threshold", "flagged"
    ) == [
        (1, 0.56, False),
        (2, 0.56, True),
        (3, 0.12, False),
        (4, 0.12, True),
        (5, 0.3, True),
        (6, 0.3, False),
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    num_features = len(WIDTHS) * FILTERS
    kernels = [rng.normal(0, 0.2, (width, FILTERS, DIMENSIONS)) for width in WIDTHS]
    embeddings = rng.normal(0, 0.5, (64, DIMENSIONS)) * (np.arange(64) > 0)[:, None]
    model = TextCnn(
        embeddings, kernels, *rng.normal(0, 0.2, (2, num_features)), np.zeros(1)
    )
    texts = pa.array(["one two three four", "", "five six"])
    labels = np.array([1, 0, 0])
    dense_grads, embedding_indices, vector_grads = model.gradients(
        EncodedTexts.of(texts, 64), labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, embedding_indices, vector_grads)

    def compute_loss() -> float:
        return -np.log(abs(1 - labels - model.probabilities(texts))).sum()

    for weights, gradient in zip(
        [*model.dense, embeddings[1:]], [*dense_grads, embedding_grads[1:]]
    ):
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, weights.shape)
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
