"""Score texts for toxicity with a convolutional classifier and calibrate per-language thresholds.

See :mod:`sunsieve.llm` for the handling of null ids, long texts, duplicate rows, empty tables and
column name collisions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.llm import text_cnn
from sunsieve.llm.arrays import lengths_to_offsets
from sunsieve.llm.batches import iter_chunks, chunked_udf
from sunsieve.llm.corpus import (
    KEY,
    select_keyed_docs,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from sunsieve.llm.text_cnn import EncodedTexts, TextCnn

DEFAULT_THRESHOLD = 0.3

_SCORING_CHUNK_BYTES = 1 << 16
_THRESHOLD_STEPS = 100


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    cells: int = 1 << 19,
    epochs: int = 3,
    seed: int = 0,
) -> TextCnn:
    """Train the classifier on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic``).

    Training runs in a single process on a sample of untruncated texts, capped at ``max_rows`` and
    ``max_bytes``. The sample is deduplicated and selected by hash, so it is independent of row
    order. Null labels are ignored and conflicting labels resolve to toxic. With no labels, every
    text gets the same low score.
    """
    sample = _sample_training_data(docs, labels, max_rows, max_bytes)
    chunks = [
        EncodedTexts.of(batch["text"], cells)
        for batch in iter_chunks(sample.to_batches())
    ]
    chunks = chunks or [EncodedTexts.of(pa.array([], pa.string()), cells)]
    lengths = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    texts = EncodedTexts(
        np.hstack([chunk.rows for chunk in chunks]), lengths_to_offsets(lengths)
    )
    return text_cnn.fit(
        texts, sample["toxic"].to_numpy().astype(int), cells, epochs, seed
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on the full text. Null text is scored as empty."""
    score_udf = chunked_udf(
        lambda texts: {"score": model.probabilities(texts)},
        "score double",
        _SCORING_CHUNK_BYTES,
    )
    return with_struct_fields(docs, score_udf("text"))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 over all labelled rows of each ``lang``.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to the default. Null
    languages and languages with fewer than ``min_examples`` of either class are omitted.
    """
    counts = (
        scored.select(
            "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
        )
        .join(_aggregate_labels(labels), "doc_id")
        .filter("lang IS NOT NULL")
        .groupBy("lang", "step", "toxic")
        .count()
    )
    candidates = (
        counts.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.expr("sum(count * toxic) AS toxic"),
            F.expr("sum(count * (1 - toxic)) AS clean"),
            F.expr("sum(if(step >= cut, count, 0)) AS flagged"),
            F.expr("sum(if(step >= cut, count * toxic, 0)) AS hits"),
        )
        .filter(F.least("toxic", "clean") >= max(min_examples, 1))
    )
    tiebreaker = -F.abs(F.col("threshold") - DEFAULT_THRESHOLD)
    rank_key = F.struct(F.expr("hits / (flagged + toxic)"), tiebreaker, "threshold")
    return candidates.groupBy("lang").agg(
        F.max_by("threshold", rank_key).alias("threshold")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or the default) and a boolean ``flagged``."""
    threshold_col = unique_column_name(scored, "own_threshold")
    lookup = materialize(
        thresholds.select("lang", F.col("threshold").alias(threshold_col)), "thresholds"
    )
    threshold = F.coalesce(threshold_col, F.lit(DEFAULT_THRESHOLD))
    joined = scored.join(lookup, scored["lang"] == lookup["lang"], "left").drop(
        lookup["lang"]
    )
    flagged = F.col("score") >= threshold
    return joined.withColumns({"threshold": threshold, "flagged": flagged}).drop(
        threshold_col
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    labels_by_doc = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    return labels_by_doc.agg(F.expr("int(bool_or(boolean(toxic))) AS toxic"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample the labelled texts with the lowest hashes, applying size limits before fetching."""
    candidates = (
        select_keyed_docs(docs, "doc_id")
        .selectExpr(
            *KEY, "doc_id", "xxhash64(text) AS lot", "octet_length(text) AS bytes"
        )
        .join(_aggregate_labels(labels), "doc_id")
        .groupBy("lot", "bytes")
        .agg(F.min(F.struct(*KEY)).alias("key"), F.max("toxic").alias("toxic"))
    )
    candidates = materialize(
        candidates.select("key.*", "lot", "bytes", "toxic"), "labelled-texts"
    )
    metadata = candidates.orderBy("lot", "bytes").limit(max_rows).toArrow()
    indices, remaining_bytes = [], max_bytes
    for index, size in enumerate(metadata["bytes"].to_pylist()):
        if size <= remaining_bytes:
            indices.append(index)
            remaining_bytes -= size
    selected = docs.sparkSession.createDataFrame(
        metadata.take(pa.array(indices, pa.int64()))
    )
    sample = (
        select_keyed_docs(docs)
        .join(F.broadcast(selected), KEY)
        .select("lot", "text", "toxic")
        .distinct()
    )
    return sample.toArrow().sort_by("lot")
