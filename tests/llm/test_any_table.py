"""Contract tests for all operators: accept empty tables and preserve unrelated columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sunsieve.llm.decontamination import find_contamination
from sunsieve.llm.exact_dedup import find_copies
from sunsieve.llm.jaccard_join import near_duplicate_groups
from sunsieve.llm.language_id import identify_languages, train_dictionaries
from sunsieve.llm.language_model import score_texts, train_language_model
from sunsieve.llm.licenses import scan_licenses
from sunsieve.llm.line_dedup import remove_similar_lines
from sunsieve.llm.piece_codec import encode_texts, load_piece_model
from sunsieve.llm.queries import default_piece_model_path
from sunsieve.llm.substring_dedup import remove_repeated_passages
from sunsieve.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.support import records

OPERATORS = {
    "jaccard join": near_duplicate_groups,
    "exact copies": find_copies,
    "similar lines": remove_similar_lines,
    "repeated passages": remove_repeated_passages,
    "language model": lambda docs: score_texts(docs, train_language_model(docs)),
    "licences": scan_licenses,
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("1 item_id", "text")
    ),
    "toxicity": lambda docs: score_toxicity(
        docs,
        train_toxicity_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")),
    ),
    "pieces": lambda docs: encode_texts(
        docs, load_piece_model(default_piece_model_path())
    ),
    "languages": lambda docs: identify_languages(
        docs, train_dictionaries(docs.withColumn("lang", F.lit("en")))
    ),
}
INTERNAL_NAMES = [
    "doc",
    "tag",
    "KEY",
    "key_",
    "result",
    "fields",
    "count",
    "name",
    "x",
    "a.b c",
]


def test_operators_handle_empty_tables_and_column_name_collisions(spark, side_by_side):
    def check(name: str) -> None:
        empty_df = OPERATORS[name](create_documents_df(spark, []))
        assert empty_df.isEmpty()

        output_columns = empty_df.columns[2:]
        extra_columns = (
            F.lit("mine").alias(column) for column in (*INTERNAL_NAMES, *output_columns)
        )
        result = OPERATORS[name](
            create_documents_df(spark, EDGE_CASE_ROWS).select("*", *extra_columns)
        )
        assert sorted(result.columns) == sorted([*empty_df.columns, *INTERNAL_NAMES])
        assert result.select(empty_df.columns).dtypes == empty_df.dtypes
        rows = records(result)
        assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
            EDGE_CASE_ROWS
        )
        assert {row[column] for row in rows for column in INTERNAL_NAMES} == {"mine"}

    side_by_side(check, OPERATORS)


def test_operators_tolerate_invalid_utf8(spark, side_by_side):
    # Deliberately corrupted for the test.
    invalid_expr = (
        "concat('one two three four five six ', string(X'FF20C3'), ' seven eight ', id)"
    )
    docs = spark.range(3).selectExpr("id AS doc_id", f"{invalid_expr} AS text")
    side_by_side(
        lambda name: OPERATORS[name](docs).write.save(None, "noop", "append"), OPERATORS
    )
