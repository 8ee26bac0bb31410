"""Train a maximum-entropy language model on a corpus, and score whole texts with it.

Tokens are words (runs of anything but ASCII white space, A to Z folded, known by a 64-bit hash) and
one end token for each text. The *base* model gives a token seen c times among N the probability
(c + 0.5) / (N + 0.5 (V + 1)), where the V distinct tokens are joined by one unknown.

The full model (:mod:`sunsieve.llm.maxent`) predicts the token's slot from the words before it, and
the tokens of a slot divide its probability as in the base model. The counts of all tokens stay in a
table. Only those of a bounded number of frequent ones travel to the tasks; the rest are joined.

Null ids, long texts, repeated rows, empty tables and clashing columns: see :mod:`sunsieve.llm`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.llm.arrays import to_list_array, list_sums, run_start_mask
from sunsieve.llm.batches import Columns, iter_chunks, map_texts, sum_over_partitions
from sunsieve.llm.corpus import (
    KEY,
    Materializer,
    join_results,
    interim_tables,
    select_keyed_docs,
    materialize,
)
from sunsieve.llm.maxent import SLOTS, MaxEnt, context_cells
from sunsieve.llm.words import Words, split_words

_END_TOKEN = 0
_SMOOTHING = 0.5
_RARE_SLOT = SLOTS - 1
_COUNT_CHUNK_BYTES = 1 << 22
_SUMS_SCHEMA = "n_tokens long, n_known long, log_counts double, gain double"


@dataclass
class Vocabulary:
    """The frequent ``tokens`` with their ``counts`` and ``slots``. All others share one slot."""

    tokens: np.ndarray
    counts: np.ndarray
    slots: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (-1 if out of vocabulary) and its slot."""
        indices = self._index.get_indexer(tokens.view(np.int64))
        return indices, np.append(self.slots, _RARE_SLOT)[indices]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


@dataclass(frozen=True)
class LanguageModel:
    """Token ``counts``, their raw and smoothed (``mass``) totals, and the learned weights."""

    counts: DataFrame
    train_tokens: int
    mass: float
    vocabulary: Vocabulary
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame,
    frequent_tokens: int = 1 << 18,
    cells: int = 1 << 17,
    rounds: int = 2,
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the model for one epoch.

    Documents are split by ``doc_id`` hash across ``rounds``. In each round, every task trains a
    local copy of the weights and the gradients are then summed. The weights therefore depend
    slightly on partitioning; the counts do not. Duplicate rows are counted each time they occur.
    If ``docs`` is empty, every token is unknown and has probability 1.
    """
    partial_counts = map_texts(
        docs.select("text"),
        _count_tokens,
        "token long, count long, spelling long",
        _COUNT_CHUNK_BYTES,
    )
    agg_exprs = F.sum("count").alias("count"), F.min("spelling").alias("spelling")
    counts = materialize(
        partial_counts.groupBy("token").agg(*agg_exprs), "token-counts"
    )
    train_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    mass = train_tokens + _SMOOTHING * (n_distinct + 1)

    vocabulary = _build_vocabulary(counts, frequent_tokens)
    slot_masses = np.bincount(
        vocabulary.slots, vocabulary.counts + _SMOOTHING, SLOTS
    ).astype(float)
    slot_masses[_RARE_SLOT] = mass - slot_masses.sum()
    maxent = MaxEnt.untrained(slot_masses / mass, cells)
    for round_idx in range(rounds):
        texts = docs.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == round_idx
        ).select("text")
        zero_update = maxent.progress_since(maxent).astype(np.float32)
        update = sum_over_partitions(
            texts, partial(_train_partition, vocabulary, maxent), zero_update
        )
        maxent = maxent.advanced(update)
    return LanguageModel(
        counts.drop("spelling"), train_tokens, mass, vocabulary, maxent
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    The scores are the log10 probabilities of the whole text under the base and full models.
    A null or empty text contains only the end token.
    """
    with interim_tables(docs.sparkSession) as materializer:
        return join_results(
            docs,
            materialize(
                _compute_scores(select_keyed_docs(docs), model, materializer),
                "text-scores",
            ),
        )


def _compute_scores(
    texts: DataFrame, model: LanguageModel, materializer: Materializer
) -> DataFrame:
    score_fn = partial(_score_batch, model.vocabulary, model.maxent)
    schema = f"doc long, tag long, {_SUMS_SCHEMA}, rare array<long>"
    text_stats = map_texts(texts, score_fn, schema)
    text_stats = materializer(
        text_stats.withColumn("row", F.monotonically_increasing_id()), "text-sums"
    )
    rare_stats = (
        text_stats.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + _SMOOTHING)).alias("logs"),
        )
    )
    n_known = F.expr("n_known + zeroifnull(known)")
    base_score = (
        F.expr("log_counts + zeroifnull(logs)")
        + (F.col("n_tokens") - n_known) * math.log10(_SMOOTHING)
        - F.col("n_tokens") * math.log10(model.mass)
    )
    scores = text_stats.join(rare_stats, "row", "left").select(
        *KEY,
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )
    return scores.dropDuplicates(KEY)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes(), words.offsets[1:], _END_TOKEN), offsets


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    """Count each distinct token in a batch and derive a sort key from its first four bytes."""
    words = split_words(batch["text"], lower=True)
    codes, tokens = pd.factorize(_tokens(words)[0])
    prefixes = np.zeros(len(tokens), np.uint32)
    prefixes[codes] = np.insert(words.heads(4), words.offsets[1:], 0)
    return {
        "token": tokens.view(np.int64),
        "count": np.bincount(codes),
        "spelling": prefixes.byteswap().astype(np.int64),
    }


def _build_vocabulary(counts: DataFrame, max_size: int) -> Vocabulary:
    """Assign up to ``max_size`` of the most frequent tokens to slots of roughly equal mass.

    Lexicographically adjacent tokens share a slot, as they tend to share a language and a stem.
    """
    binned_counts = counts.withColumn("level", F.floor(F.log2("count") * 8))
    histogram = sorted(binned_counts.groupBy("level").count().collect(), reverse=True)
    n_levels = np.searchsorted(
        np.cumsum([size for _, size in histogram]), max_size, "right"
    )
    top_tokens = binned_counts.where(
        F.col("level").isin([level for level, _ in histogram[:n_levels]])
    )
    table = top_tokens.toArrow().sort_by(
        [("spelling", "ascending"), ("token", "ascending")]
    )
    token_counts = table["count"].to_numpy()
    midpoints = (np.cumsum(token_counts) - token_counts / 2) / max(
        token_counts.sum(), 1
    )
    slots = np.cumsum(run_start_mask(np.floor(midpoints * _RARE_SLOT))) - 1
    return Vocabulary(table["token"].to_numpy(), token_counts, slots)


def _train_partition(
    vocabulary: Vocabulary, start: MaxEnt, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    maxent = start.copy()
    for batch in iter_chunks(batches):
        tokens, offsets = _tokens(split_words(batch["text"], lower=True))
        _, slots = vocabulary.look_up(tokens)
        maxent.learn(context_cells(tokens, offsets, len(maxent.seen)), slots)
    return maxent.progress_since(start)


def _score_batch(
    vocabulary: Vocabulary, maxent: MaxEnt, batch: pa.RecordBatch
) -> Columns:
    """Return each text's frequent-token totals, score gain over the base model, and rare tokens."""
    tokens, offsets = _tokens(split_words(batch["text"], lower=True))
    vocab_indices, slots = vocabulary.look_up(tokens)
    log_probs = maxent.log_probabilities(
        context_cells(tokens, offsets, len(maxent.seen)), slots
    )
    rare_positions = np.flatnonzero(vocab_indices < 0)
    rare_offsets = np.searchsorted(rare_positions, offsets)
    log_counts = np.log10(
        vocabulary.counts[vocab_indices[vocab_indices >= 0]] + _SMOOTHING
    )
    return {
        **{name: batch[name] for name in KEY},
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - rare_offsets),
        "log_counts": list_sums(log_counts, offsets - rare_offsets),
        "gain": list_sums(log_probs - np.log(maxent.shares[slots]), offsets)
        / math.log(10),
        "rare": to_list_array(tokens[rare_positions].view(np.int64), rare_offsets),
    }
