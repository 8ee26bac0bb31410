"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last return the retained rows and preserve the input columns, regardless of their
names. The last stage overwrites input columns that share a name with its output columns.

The first stage drops null and empty texts. If passed directly to a later stage, they are retained,
since they cannot be duplicates or contaminated, and produce no tokens. Null ids sort last, and the
Jaccard join deduplicates redelivered rows. Texts are never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve.llm.corpus import interim_tables, materialize, wrap_original_row
from sunsieve.llm.decontamination import find_contamination
from sunsieve.llm.jaccard_join import drop_near_duplicates
from sunsieve.llm.language_id import identify_languages, train_dictionaries
from sunsieve.llm.line_dedup import remove_similar_lines
from sunsieve.llm.piece_codec import encode_texts, load_piece_model
from sunsieve.llm.queries import default_piece_model_path, read_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    The dictionaries are trained on all documents with a language label. If none has a label, no
    language can be identified and every document is dropped.
    """
    classified = identify_languages(wrap_original_row(docs), train_dictionaries(docs))
    return classified.filter("NOT rejected").select("given.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result."""
    cleaned = remove_similar_lines(wrap_original_row(docs))
    should_keep = (F.size("removed_lines") == 0) | F.col("kept_text").rlike(
        r"[^\x20\x09-\x0D]"
    )
    return (
        cleaned.filter(should_keep)
        .select(F.inline(F.array(F.col("given").withField("text", F.col("kept_text")))))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(
        wrap_original_row(docs), width=5, similarity=0.8
    ).select("given.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged = find_contamination(
        wrap_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("given.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether the encoding round-trips."""
    return encode_texts(
        docs, load_piece_model(default_piece_model_path()), verify=True
    ).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes Parquet, but only the final output is kept."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with interim_tables(spark) as write_interim:
        for name, stage in intermediate_stages:
            docs = write_interim(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
