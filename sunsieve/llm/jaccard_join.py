"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Partition each shingle set into segments (:mod:`sunsieve.llm.segments`). Most sets have enough
   unique segments to rule out any match, and are pruned.
2. Index the remaining distinct texts by their segments and one-deletion neighbourhoods.
3. For each text, probe its shortest posting lists, as many as the pigeonhole principle requires.
4. Filter candidate pairs by size and sketch, then verify them against their actual shingles.

Hashes are only used to generate candidates, so a 64-bit collision cannot cause a false match.

Null ids, long texts, duplicate rows, empty tables and column collisions: see :mod:`sunsieve.llm`.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.llm.arrays import parent_indices, parity_sketches
from sunsieve.llm.batches import Columns, map_texts
from sunsieve.llm.corpus import (
    KEY,
    Materializer,
    join_results,
    interim_tables,
    select_keyed_docs,
    materialize,
)
from sunsieve.llm.repeats import Entries, find_duplicate_entries
from sunsieve.llm.segments import SizeBands, shingle_hashes, shingle_set
from sunsieve.llm.similarity import JaccardThreshold
from sunsieve.operators.components import connected_components

_SKETCH_COLUMNS = [f"sketch{number}" for number in range(8)]
_SEGMENT_COLUMNS = ["node", "band", "distance", "segment"]


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents into connected components without enumerating every pair.

    Two documents match if their sets of ``width``-word shingles reach ``similarity``. Words are
    split on ASCII whitespace and ASCII-lowercased; fewer than ``width`` words form one shingle.
    Adds ``n_shingles``, ``component_id`` (the group's smallest non-null id) and ``component_size``
    (its row count). A text that is null or has no words matches nothing, not even its duplicates.
    """
    return join_results(docs, _compute_groups(docs, width, similarity).drop("leads"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return one row per :func:`near_duplicate_groups` group, with its ``component_size``.

    Keeps the smallest id, breaking ties between texts with that id deterministically. Rows with
    the same id and text are returned at most once.
    """
    groups = _compute_groups(docs, width, similarity)
    joined_docs = join_results(
        docs, groups.filter("leads").select(*KEY, "component_size"), once=True
    )
    return joined_docs.filter("component_size IS NOT NULL")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return every matching pair of distinct texts, as ``doc_id`` and ``other_id``.

    Each text is represented by its smallest id. The output is quadratic in the size of a
    near-duplicate group, so prefer :func:`near_duplicate_groups` if you only need the groups.
    """
    with interim_tables(docs.sparkSession) as materializer:
        join = _JaccardSelfJoin(
            docs, _Shingler(width, JaccardThreshold.of(similarity)), materializer
        )
        return materialize(join.pairs(), "similar-pairs")


def _compute_groups(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    with interim_tables(docs.sparkSession) as materializer:
        join = _JaccardSelfJoin(
            docs, _Shingler(width, JaccardThreshold.of(similarity)), materializer
        )
        return materialize(join.groups(), "near-duplicates")


class _JaccardSelfJoin:
    """The intermediate tables of a self-join, each materialized once on first access."""

    def __init__(
        self, docs: DataFrame, shingler: _Shingler, materializer: Materializer
    ) -> None:
        self.texts = select_keyed_docs(docs, "doc_id").withColumns(
            {"doc_id": F.col("doc_id").cast("long"), "digest": _digest()}
        )
        self.shingler, self.hold = shingler, materializer

    def groups(self) -> DataFrame:
        """Return each document key's shingle count, group and representative flag (``leads``)."""
        schema = "doc long, tag long, doc_id long, digest binary, n_shingles long"
        shingle_counts = map_texts(self.texts, self.shingler.sizes, schema)
        members = shingle_counts.join(self._components(), "digest", "left").drop(
            "digest"
        )
        members = self.hold(members, "members")
        groups = (
            members.filter("component IS NOT NULL")
            .groupBy("component")
            .agg(
                F.min("doc_id").alias("least_id"),
                F.count("*").alias("size"),
                F.min(F.struct(*KEY)).alias("leader"),
            )
        )
        singletons = members.filter("component IS NULL").selectExpr(
            *KEY,
            "n_shingles",
            "doc_id AS component_id",
            "1L AS component_size",
            "true AS leads",
        )
        grouped_docs = members.join(
            self.hold(groups, "groups"), "component"
        ).selectExpr(
            *KEY, "n_shingles", "least_id", "size", "leader = struct(doc, tag)"
        )
        return singletons.union(grouped_docs).distinct()

    def pairs(self) -> DataFrame:
        """Return all matching pairs, identifying each text by its smallest document id."""
        min_ids = self.texts.groupBy("digest").agg(F.min("doc_id").alias("id"))
        node_doc_ids = self.hold(
            self.nodes.join(min_ids, "digest").select("node", "id"), "ids"
        )
        return (
            self._links_between(self.nodes.selectExpr("node", "node AS rank"))
            .join(node_doc_ids.toDF("a", "one"), "a")
            .join(node_doc_ids.toDF("b", "other"), "b")
            .selectExpr(
                "least(one, other) AS doc_id",
                "if(doc_id = one, other, one) AS other_id",
            )
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The distinct texts that may have a match, with their node ids, set sizes and sketches."""
        texts = self.texts.select(F.xxhash64("text").alias("mark"), "text")
        payload_types = {"mark": "long", "band": "byte", "spare": "int"}
        candidates = (
            find_duplicate_entries(texts, self.shingler.segments, payload_types)
            .groupBy(*payload_types)
            .count()
            .filter("count > spare")
        )
        distinct_texts = (
            texts.join(
                self.hold(candidates.select("mark"), "contested"), "mark", "left_semi"
            )
            .distinct()
            .select(_digest().alias("digest"), "text")
        )
        sketch_schema = ", ".join(f"{name} long" for name in ("size", *_SKETCH_COLUMNS))
        sketches = map_texts(
            distinct_texts,
            self.shingler.sketch,
            f"digest binary, text string, {sketch_schema}",
        )
        return self.hold(
            sketches.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

    @cached_property
    def postings(self) -> DataFrame:
        """The inverted index by signature: ``whole`` segments, and deletions that equal a segment."""
        texts = self.nodes.select("node", "text")
        schema = "signature long, whole boolean, node long, band long, distance long, segment long"
        segments, deletions = (
            map_texts(texts, partial(self.shingler.postings, whole=whole), schema)
            for whole in (True, False)
        )
        segments = self.hold(segments, "segments")
        matched_deletions = deletions.join(
            segments.select("signature").distinct(), "signature", "left_semi"
        )
        return segments.union(self.hold(matched_deletions, "deletions"))

    @cached_property
    def probes(self) -> DataFrame:
        """The cheapest index lookups that find every match. ``deep`` probes also match deletions.

        Each (node, band) needs ``distance + 1`` probe units. A segment's first unit finds equal
        subsets, and its second those that differ by one shingle. A unit's cost is the number of
        postings it reads from other sets. ``typical`` counts the segments' occurrences in other sets.
        """
        list_lengths = self.postings.groupBy("signature").agg(
            F.expr("count_if(whole) AS wholes"),
            F.expr("count_if(NOT whole) AS deletions"),
        )
        postings_with_lengths = self.postings.join(
            self.hold(list_lengths, "list-lengths"), "signature"
        )
        segment_costs = postings_with_lengths.groupBy(*_SEGMENT_COLUMNS).agg(
            F.expr("sum(if(whole, wholes - 1, 0)) AS equal"),
            F.expr("sum(if(whole, deletions, wholes)) AS near"),
        )
        band_window = Window.partitionBy("node", "band")
        allocation = (
            segment_costs.withColumn("typical", F.sum("equal").over(band_window))
            .selectExpr(
                "*", "stack(2, 1, equal, 2, greatest(equal, near)) AS (units, cost)"
            )
            .withColumn(
                "turn",
                F.row_number().over(band_window.orderBy("cost", "segment", "units")),
            )
            .filter("turn <= distance + 1 AND cost > 0")
            .groupBy(*_SEGMENT_COLUMNS, "typical")
            .agg(F.max("units").alias("units"))
        )
        selected_postings = self.postings.join(allocation, _SEGMENT_COLUMNS).filter(
            "whole OR units = 2"
        )
        probes = selected_postings.selectExpr(
            "signature", "node", "typical", "whole AND units = 2 AS deep"
        )
        return self.hold(probes, "probes")

    @cached_property
    def probed(self) -> DataFrame:
        """The postings whose signature matches at least one probe."""
        probe_counts = self.hold(
            self.probes.groupBy("signature").count(), "asked-signatures"
        )
        matched_postings = self.postings.join(probe_counts, "signature")
        return self.hold(
            matched_postings.select("signature", "node", "whole", "count"),
            "probed-postings",
        )

    def _components(self) -> DataFrame:
        """Map each node's ``digest`` to its connected ``component``.

        A posting list's pivot is its node with the highest ``typical`` count. Each probing node is
        first compared with its most frequent pivot. This connects most of a near-duplicate group
        in linear time, leaving only pairs in different components to check.
        """
        overlap_counts = self.probes.groupBy("node").agg(
            F.max("typical").alias("typical")
        )
        pivots = (
            self.probed.join(overlap_counts, "node")
            .groupBy("signature")
            .agg(F.max(F.struct("typical", "node")).alias("pivot"))
        )
        pivot_pairs = (
            self.probes.join(self.hold(pivots, "pivots"), "signature")
            .filter("node <> pivot.node")
            .groupBy("node", "pivot")
            .count()
            .groupBy("node")
            .agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
            .selectExpr("node AS a", "pivot.node AS b")
        )
        pivot_edges = self._verified(pivot_pairs)
        initial_components = self.hold(
            self._label(pivot_edges).select("node", "component"), "stars"
        )
        sizes = self.hold(initial_components.groupBy("component").count(), "star-sizes")
        ranks = initial_components.join(sizes, "component").selectExpr(
            "node", "struct(count, component) rank"
        )
        edges = pivot_edges.union(self._links_between(ranks))
        return self.hold(self._label(edges).select("digest", "component"), "components")

    def _links_between(self, ranks: DataFrame) -> DataFrame:
        """Return all edges ``(a, b)`` between nodes of different ``rank``.

        An edge can be found from either endpoint, so only the lower-ranked node probes, and the
        top-ranked nodes in a posting list never scan it.
        """
        ranked_nodes = self.nodes.select("node", "size", *_SKETCH_COLUMNS).join(
            ranks, "node"
        )
        ranked_nodes = self.hold(ranked_nodes, "ranked-nodes")
        ranked_postings = self.probed.join(ranked_nodes, "node")
        max_ranks = self.hold(
            ranked_postings.groupBy("signature").agg(F.max("rank").alias("top")),
            "top-ranks",
        )
        active_probes = (
            self.probes.join(max_ranks, "signature")
            .join(ranked_nodes, "node")
            .filter("rank < top")
        )

        hamming_sql = " + ".join(
            f"bit_count(x.{name} ^ y.{name})" for name in _SKETCH_COLUMNS
        )
        min_distance = F.expr(f"greatest({hamming_sql}, abs(x.size - y.size))")
        candidates = (
            active_probes.alias("x")
            .join(ranked_postings.alias("y"), "signature")
            .filter("x.rank < y.rank AND (x.deep OR y.whole)")
            .filter(
                self.shingler.threshold.allows(
                    min_distance, F.col("x.size"), F.col("y.size")
                )
            )
        )
        return self._verified(
            candidates.selectExpr("x.node AS a", "y.node AS b").distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        text_pairs = pairs.join(self.nodes.selectExpr("node AS a", "text"), "a").join(
            self.nodes.selectExpr("node AS b", "text AS other"), "b"
        )
        return self.hold(
            map_texts(text_pairs, self.shingler.verify, "a long, b long"), "links"
        )

    def _label(self, edges: DataFrame) -> DataFrame:
        labelled_nodes = self.nodes.join(connected_components(edges), "node", "left")
        return labelled_nodes.withColumn("component", F.coalesce("component", "node"))


class _Shingler:
    """Executor-side shingle operations, each applied to one chunk of texts."""

    def __init__(self, width: int, threshold: JaccardThreshold) -> None:
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        self.width = width
        self.threshold = threshold
        self.bands = SizeBands(threshold)

    def sizes(self, batch: pa.RecordBatch) -> Columns:
        _, offsets = shingle_hashes(batch["text"], self.width)
        passthrough = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        return {**passthrough, "n_shingles": np.diff(offsets)}

    def segments(self, batch: pa.RecordBatch) -> Entries:
        """Return all segments; a set sharing at most ``spare`` of them cannot match in that band."""
        segmentations = self.bands.partition(*shingle_hashes(batch["text"], self.width))
        segment_counts = np.diff(segmentations.offsets)
        payload = {
            "mark": batch["mark"].to_numpy()[segmentations.row],
            "band": segmentations.band.astype(np.int8),
            "spare": (segment_counts - segmentations.distance - 1).astype(np.int32),
        }
        segment_payload = {
            name: np.repeat(values, segment_counts) for name, values in payload.items()
        }
        return Entries(
            segmentations.signatures, segmentations.signatures, segment_payload
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        hashes, offsets = shingle_hashes(batch["text"], self.width)
        sketch = dict(
            zip(
                _SKETCH_COLUMNS,
                parity_sketches(hashes, offsets, len(_SKETCH_COLUMNS)).T,
            )
        )
        passthrough = {name: batch[name] for name in ("digest", "text")}
        return {**passthrough, "size": np.diff(offsets), **sketch}

    def postings(self, batch: pa.RecordBatch, whole: bool) -> Columns:
        segmentations = self.bands.partition(*shingle_hashes(batch["text"], self.width))
        segment_idx = (
            np.arange(len(segmentations.signatures)) if whole else segmentations.segment
        )
        parent_idx = parent_indices(segmentations.offsets)[segment_idx]
        return {
            "signature": (
                segmentations.signatures if whole else segmentations.deletions()
            ).view(np.int64),
            "whole": np.full(len(segment_idx), whole),
            "node": batch["node"].to_numpy()[segmentations.row][parent_idx],
            "band": segmentations.band[parent_idx],
            "distance": segmentations.distance[parent_idx],
            "segment": segment_idx - segmentations.offsets[parent_idx],
        }

    def verify(self, batch: pa.RecordBatch) -> Columns:
        texts = (
            batch[name].cast(pa.binary()).to_pylist() for name in ("text", "other")
        )
        is_match = [
            self.threshold.matches(
                shingle_set(text, self.width), shingle_set(other, self.width)
            )
            for text, other in zip(*texts)
        ]
        return {name: batch[name].filter(is_match) for name in ("a", "b")}


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))
