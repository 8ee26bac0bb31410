"""Tests that each pipeline stage removes exactly the test data injected for it."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sunsieve.llm.corpus import materialize
from sunsieve.llm.queries import default_piece_model_path, read_table
from tests.llm.corpora import LANGUAGES, generate_words, generate_text
from tests.support import records

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
    # These names collide with columns added by the operators and stages.
    **dict.fromkeys(("score", "kept_text", "given"), pa.string()),
}


def write_corpus(corpus_dir, rows: list[tuple], items: list[str]) -> str:
    full_rows = [(*row, len(row[1] or ""), "mine", "mine", None) for row in rows]
    docs = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in full_rows], pa.schema(COLUMNS)
    )
    pq.write_table(docs, corpus_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(items)), "int64"),
        "text": pa.array(items, "string"),
    }
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    rng = random.Random(13)
    footer = generate_text(rng, 12)
    item = generate_text(rng, 30)
    base_words = generate_words(rng, 200)
    clean_rows = [
        (doc_id, f"{generate_text(rng, 80, lang)}\n{footer}", lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 15)
    ]
    injected_rows = [
        (50, " ".join(base_words), "en"),
        (100, None, None),
        (101, "12 34 !!", "en"),
        (102, clean_rows[3][1], "en"),
        (103, f"{' '.join(base_words[:100])}\n{' '.join(base_words[101:])}", "en"),
        (104, f"{generate_text(rng, 40)} {item} {generate_text(rng, 40)}", "en"),
        (None, generate_text(rng, 60_000), None),
    ]
    corpus_dir = write_corpus(
        tmp_path, [*clean_rows, clean_rows[7], *injected_rows], [item]
    )

    docs, removed_ids = read_table(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, corpus_dir).dtypes
        input_rows = records(docs)
        assert all(row["n_chars"] == len(row["text"] or "") for row in input_rows)
        docs = materialize(stage(spark, docs, corpus_dir), name)
        removed_ids[name] = {row["doc_id"] for row in input_rows} - {
            row["doc_id"] for row in records(docs)
        }
    assert list(removed_ids.values()) == [{100, 101}, {102}, {103}, {104}, set()]

    result = records(docs)
    assert len(result) == len(clean_rows) + 2
    passthrough_values = {
        (row["score"], row["kept_text"], row["given"]) for row in result
    }
    assert passthrough_values == {("mine", "mine", None)}
    tokenizer = SentencePieceProcessor(model_file=default_piece_model_path())
    texts = {row["doc_id"]: tokenizer.decode(row["token_ids"]) for row in result}
    assert texts[0] == clean_rows[0][1]
    assert all(
        texts[doc_id] == text.split("\n")[0] for doc_id, text, _ in clean_rows[1:]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result.isEmpty() and "token_ids" in result.columns
