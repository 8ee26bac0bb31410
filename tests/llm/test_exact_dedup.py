"""Tests that block-based exact deduplication groups texts if and only if they are equal."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sunsieve.llm import exact_dedup
from sunsieve.llm.exact_dedup import drop_exact_duplicates, find_copies
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_document, create_documents_df
from tests.support import collect_sorted_tuples


def brute_force_exact_dedup(rows: list[tuple]) -> dict:
    expected = {}
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected[doc_id, text] = keep_id, len(ids), doc_id == keep_id
    return expected


def run_exact_dedup(spark, rows: list[tuple], block_bytes: int) -> dict:
    result = find_copies(create_documents_df(spark, rows), block_bytes)
    assert result.count() == len(rows)
    return collect_by_document(result, "keep_id", "group_size", "kept")


def test_handles_edge_cases_and_long_texts_differing_by_one_byte(spark):
    long_text = "é" * 300_000
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [long_text, long_text + " ", long_text, long_text[:-1] + "è", "A", "a"]
        ),
    ]
    assert run_exact_dedup(spark, rows, 1 << 18) == brute_force_exact_dedup(rows)


def test_block_ids_are_consistent_across_partitions_and_batches_despite_hash_collisions(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_sort_prefix", lambda: F.xxhash64("content") % 2)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["ab", "ba", "a"], k=rng.randrange(7))) for _ in range(400)
    ]
    rows = list(enumerate(texts + ["abababab"] * 200))
    assert run_exact_dedup(spark, rows, 2) == brute_force_exact_dedup(rows)


def test_keeps_one_row_per_text(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b")]
    deduplicated = drop_exact_duplicates(create_documents_df(spark, rows))
    assert collect_sorted_tuples(deduplicated, "doc_id", "group_size") == [
        (None, 1),
        (2, 3),
        (4, 2),
    ]
