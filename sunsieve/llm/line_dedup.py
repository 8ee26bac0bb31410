"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of words, ordered from rare to frequent. Two matching lines must share
one of their first few words (prefix filter), early enough to still reach the required overlap
(positional filter), and have similar sizes (length filter). See Xiao, Wang, Lin and Yu, 2008.

One earlier match is enough to remove a line, so each line is first verified against its best
earlier candidate. This resolves near-duplicate clusters in linear time. Only the lines still
unmatched are joined with all their candidates.

See :mod:`sunsieve.llm` for null ids, long texts, duplicate rows, empty tables and column conflicts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.llm import prefix_filter
from sunsieve.llm.batches import iter_chunks, map_texts, sum_over_partitions
from sunsieve.llm.corpus import (
    KEY,
    Materializer,
    join_results,
    interim_tables,
    select_keyed_docs,
    materialize,
)
from sunsieve.llm.prefix_filter import SKETCH_COLUMNS, PostingLists, PrefixExtractor
from sunsieve.llm.similarity import JaccardThreshold

_POSITION_EXPR = "struct(doc, tag, number)"
_POSTING_CHUNK_BYTES = 1 << 21
# The one-element array ensures the text is split only once, however many lines are selected.
_DEDUPLICATED_TEXT_EXPR = """
    if(size(removed_lines) = 0, text, transform(array(split(text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed_lines), at -> lines[at]), '\n'
    ))[0])
"""


def remove_similar_lines(
    docs: DataFrame, similarity: float = 0.8, capacity: int = 1 << 17
) -> DataFrame:
    """Remove lines whose Jaccard similarity to an earlier line is at least ``similarity``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Different texts with
    the same id are ordered deterministically. The earlier line may be in the same document and may
    itself be removed. Words are split on ASCII whitespace and ASCII-lowercased. Lines without words
    are kept, and null texts stay null. Rows with the same id and text are treated as one document,
    so they all keep the same lines.

    Adds ``removed_lines`` (zero-based line numbers, ascending) and ``kept_text``. ``capacity`` is
    the number of postings that a task filters at a time and does not affect the result.
    """
    with interim_tables(docs.sparkSession) as materializer:
        duplicates = _find_duplicate_lines(
            select_keyed_docs(docs),
            JaccardThreshold.of(similarity),
            capacity,
            materializer,
        )
        duplicates = materialize(duplicates, "removed-lines")
    annotated_docs = join_results(
        docs,
        duplicates,
        lambda results: {"removed_lines": F.coalesce(results["numbers"], F.array())},
    )
    return annotated_docs.withColumn("kept_text", F.expr(_DEDUPLICATED_TEXT_EXPR))


def _find_duplicate_lines(
    texts: DataFrame,
    threshold: JaccardThreshold,
    capacity: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the line ``numbers`` of exact and near duplicates for each document key."""
    # Run the largest shuffle first, before other intermediate data takes up disk space.
    postings = materializer(
        _candidate_postings(texts.drop("tag"), threshold, capacity), "postings"
    )

    schema = "doc long, tag long, number int, line long, check long"
    lines = materializer(map_texts(texts, prefix_filter.fingerprints, schema), "lines")
    agg_exprs = F.expr(f"min({_POSITION_EXPR}) AS place"), F.count("*").alias("copies")
    first_occurrences = materializer(
        lines.groupBy("line", "check").agg(*agg_exprs), "first-lines"
    )
    exact_duplicates = lines.join(
        first_occurrences.filter("copies > 1"), ["line", "check"]
    ).filter(f"{_POSITION_EXPR} > place")
    return (
        exact_duplicates.select(*KEY, "number")
        .union(
            _find_near_duplicates(
                texts, first_occurrences, postings, threshold, materializer
            ).select("place.*")
        )
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )


def _find_near_duplicates(
    texts: DataFrame,
    first_occurrences: DataFrame,
    postings: DataFrame,
    threshold: JaccardThreshold,
    materializer: Materializer,
) -> DataFrame:
    """Return the first position (``place``) of each word set matching a different, earlier set."""
    best_candidates = postings.groupBy("line").agg(
        F.min_by("partner", "distance").alias("partner")
    )
    lines_to_fetch = (
        first_occurrences.join(best_candidates, "line")
        .groupBy("place.doc", "place.tag")
        .agg(
            F.collect_list(F.struct("place.number", "line", "partner")).alias("wanted")
        )
    )
    fetched_lines = map_texts(
        texts.join(materializer(lines_to_fetch, "wanted-lines"), KEY),
        prefix_filter.picked_lines,
        "doc long, tag long, number int, line long, partner long, text string, wide array<long>",
    )
    word_sets = materializer(
        fetched_lines.selectExpr(
            f"{_POSITION_EXPR} AS place", "* EXCEPT (doc, tag, number)"
        ),
        "sets",
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = (
            pairs.join(word_sets.select("line", "place", "text"), "line")
            .join(
                word_sets.selectExpr(
                    "line AS partner", "place AS before", "text AS other"
                ),
                "partner",
            )
            .filter("before < place")
        )
        verify_fn = partial(prefix_filter.verify, threshold=threshold)
        schema = "line long, place struct<doc: long, tag: long, number: int>"
        return materializer(map_texts(text_pairs, verify_fn, schema), "matched-lines")

    first_pass_matches = verify_pairs(word_sets.select("line", "partner"))
    enriched_postings = postings.join(word_sets.select("line", "place", "wide"), "line")
    unmatched_postings = enriched_postings.join(
        first_pass_matches, ["line", "place"], "left_anti"
    )
    return first_pass_matches.union(
        verify_pairs(_candidates(unmatched_postings, enriched_postings, threshold))
    )


def _candidate_postings(
    texts: DataFrame, threshold: JaccardThreshold, capacity: int
) -> DataFrame:
    """Return the prefix postings that pass the filters, each with its best earlier ``partner``."""
    extractor = PrefixExtractor(
        threshold, _count_cells(texts.select("text"), prefix_filter.word_cells)
    )
    posting_lists = PostingLists(
        threshold, _count_cells(texts, extractor.token_cells), capacity
    )
    packed_postings = map_texts(
        texts,
        lambda batch: posting_lists.deal(extractor.postings(batch)),
        prefix_filter.PACK_SCHEMA,
        _POSTING_CHUNK_BYTES,
    )
    return packed_postings.groupBy("bucket").applyInArrow(
        lambda table: posting_lists.contested(table), prefix_filter.CANDIDATE_SCHEMA
    )


def _count_cells(
    texts: DataFrame, get_cells: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Count the occurrences of each hash cell across the corpus."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(prefix_filter.CELLS, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(counts, get_cells(chunk), 1)
        return counts

    return sum_over_partitions(texts, count_partition, count_partition([]))


def _candidates(
    probe_postings: DataFrame, index_postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return all pairs of a ``line`` and an earlier ``partner`` whose postings pass the filters."""
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in SKETCH_COLUMNS
    )
    positional_bound = (
        "x.size + y.size - 2 * least(x.size - x.position, y.size - y.position)"
    )
    wide_distances = "zip_with(x.wide, y.wide, (a, b) -> bit_count(a ^ b))"
    sizes = F.col("x.size"), F.col("y.size")
    return (
        probe_postings.alias("x")
        .join(index_postings.alias("y"), "token")
        .filter(
            threshold.allows(
                F.expr(f"greatest({hamming_distance}, {positional_bound})"), *sizes
            )
        )
        .filter("y.place < x.place")
        .withColumn(
            "wide_flips",
            F.expr(f"aggregate({wide_distances}, 0L, (sum, n) -> sum + n)"),
        )
        .filter(threshold.allows(F.zeroifnull("wide_flips"), *sizes))
        .selectExpr("x.line", "y.line AS partner")
        .distinct()
    )
