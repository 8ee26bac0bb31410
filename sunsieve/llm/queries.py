"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs on all of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve.llm.corpus import in_fold, materialize
from sunsieve.llm.decontamination import find_contamination
from sunsieve.llm.exact_dedup import find_copies
from sunsieve.llm.jaccard_join import near_duplicate_groups
from sunsieve.llm.language_id import identify_languages, train_dictionaries
from sunsieve.llm.language_model import score_texts, train_language_model
from sunsieve.llm.license_templates import COMMON_NAMES
from sunsieve.llm.licenses import scan_licenses
from sunsieve.llm.line_dedup import remove_similar_lines
from sunsieve.llm.piece_codec import encode_texts, load_piece_model
from sunsieve.llm.substring_dedup import remove_repeated_passages
from sunsieve.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_piece_model_path() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir), width=3, similarity=0.9
    ).select("doc_id", "n_shingles", "component_id", "component_size")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir).select("doc_id", "text", digest)
    return find_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a word-level Jaccard similarity of at least 0.8 to an earlier line."""
    return remove_similar_lines(read_table(spark, data_dir), similarity=0.8).select(
        "doc_id",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "kept_text",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a hash of each remaining text."""
    normalized = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under models trained on 80% of the documents."""
    docs = read_table(spark, data_dir).withColumn("held_out", in_fold(5, 1))
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the four common licenses in each document and list all licenses found."""
    common_matches = F.filter(
        "licenses", lambda match: match["template"] < len(COMMON_NAMES)
    )
    return (
        scan_licenses(read_table(spark, data_dir))
        .withColumn("common", common_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("common").cast("long").alias("n_base"),
            F.array_min("common.start").alias("first_word"),
            F.array_max("common.start").alias("last_word"),
            _format_labels("common.label").alias("base_labels"),
            _format_labels("licenses.label").alias("labels"),
            F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items and list the matching item ids."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "matched_tokens", "reparameterised"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels`` for 75% of the documents.

    ``predicted`` uses a global threshold, while ``flagged`` uses a per-language threshold.
    """
    docs = read_table(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(4, 2))
    scored = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    scored = materialize(scored.select("doc_id", "lang", "score"), "toxicity-scores")
    return flag_toxic(scored, calibrate_thresholds(scored, train_labels)).select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether decoding restores its text."""
    tokenizer = load_piece_model(model or default_piece_model_path())
    return encode_texts(read_table(spark, data_dir), tokenizer, verify=True).select(
        "doc_id", "token_ids", "n_tokens", "round_trip"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with dictionaries trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    return identify_languages(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    ).select("doc_id", "held_out", "lang_pred", "score", "margin", "rejected")


def _format_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")
