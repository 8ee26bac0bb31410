"""Tests for built-in queries on sample tables against SQL, substring search and held-out labels."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from sunsieve.llm import queries, sql
from tests.support import assert_same_rows, records, collect_sorted_tuples

QUERIES_WITH_SQL = {
    "exact_copies": queries.exact_copies,
    "near_duplicates": queries.near_duplicates,
    "repeated_passages": queries.repeated_passages,
    "unigram_scores": queries.language_model_scores,
    "common_license_names": queries.license_findings,
}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def hash_to_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in table(data_dir, "documents")}


def test_queries_match_reference_sql(spark, data_dir, docs, side_by_side):
    folds = pa.table(
        {
            "doc_id": list(docs),
            "held_out": [hash_to_fold(doc_id, 5) == 1 for doc_id in docs],
        }
    )

    def check(name: str) -> None:
        with duckdb.connect() as conn:
            conn.execute(
                f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
            )
            conn.register("folds", folds)
            expected = records(conn.sql(sql.load_statement(name)))
        assert_same_rows(
            records(QUERIES_WITH_SQL[name](spark, data_dir).select(*expected[0])),
            expected,
        )

    side_by_side(check, QUERIES_WITH_SQL)


def test_flags_documents_containing_benchmark_items(spark, data_dir, docs):
    items = [row["text"] for row in table(data_dir, "benchmark") if row["text"]]
    verbatim_ids = {
        doc_id
        for doc_id, row in docs.items()
        if any(item in (row["text"] or "") for item in items)
    }
    result = queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    flagged_ids = {doc_id for (doc_id,) in collect_sorted_tuples(result, "doc_id")}
    # Near-duplicates of a contaminated document may contain an item with a word changed.
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, docs):
    result = records(queries.document_languages(spark, data_dir))
    assert all(
        row["held_out"] == (hash_to_fold(row["doc_id"], 3) == 1) for row in result
    )
    predictions = [
        (row["lang_pred"], docs[row["doc_id"]]) for row in result if row["held_out"]
    ]
    correct = [
        predicted == doc["lang"]
        for predicted, doc in predictions
        if doc["lang"] and doc["text"]
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_toxicity_f1_on_held_out_documents(spark, data_dir):
    result = queries.toxicity_scores(spark, data_dir).filter("held_out")
    predicted = dict(collect_sorted_tuples(result, "doc_id", "predicted"))
    pairs = [
        (predicted[row["doc_id"]], row["toxic"])
        for row in table(data_dir, "labels")
        if hash_to_fold(row["doc_id"], 4) == 2 and row["toxic"] is not None
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.65


def test_token_ids_match_sentencepiece(spark, data_dir, docs):
    tokenizer = SentencePieceProcessor(model_file=queries.default_piece_model_path())
    result = queries.encoded_documents(spark, data_dir)
    assert collect_sorted_tuples(result, "doc_id", "token_ids", "round_trip") == [
        (doc_id, tokenizer.encode(docs[doc_id]["text"] or ""), True)
        for doc_id in sorted(docs)
    ]
