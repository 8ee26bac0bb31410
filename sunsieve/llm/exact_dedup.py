"""Find exact duplicate texts with Karp-Miller-Rosenberg naming instead of comparing hashes.

Texts are split into fixed-size blocks. All blocks are sorted and assigned an integer content id
(``name``), shared only by equal blocks. Adjacent ids are then paired and numbered the same way,
level by level, until each text has one id. No row is larger than a block, however long the text.

Null ids, long texts, duplicate rows, empty tables and column collisions: see :mod:`sunsieve.llm`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from sunsieve.llm.batches import Columns, map_texts
from sunsieve.llm.corpus import KEY, join_results, select_keyed_docs, materialize
from sunsieve.llm.words import from_byte_buffers, to_byte_buffers

_CONTENT_KEY = ["level", "name"]
# Locates a part within a text: the document key, the part index and the total number of parts.
_POSITION_COLUMNS = [*KEY, "part", "parts"]
_POSITION_SCHEMA = "doc long, tag long, part long, parts long"
_IDS_PER_PARTITION = 1 << 36
_NO_CONTENT_ID = -1


def find_copies(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group rows with identical text; null and empty texts form one group.

    Adds ``keep_id`` (the group's largest non-null id, if any), ``group_size`` (its row count) and
    ``kept`` (whether the row has that id, which can be true for several duplicate rows).
    """
    row_counts = select_keyed_docs(docs, "doc_id").groupBy(*KEY, "doc_id").count()
    content_ids = materialize(
        row_counts.join(text_identities(docs, block_bytes), KEY), "text-identities"
    )
    groups = content_ids.groupBy(*_CONTENT_KEY).agg(
        F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size")
    )
    # Materialize the groups: Spark cannot split a skewed join if the other side is an aggregate.
    results = content_ids.join(
        materialize(groups, "copy-groups"), _CONTENT_KEY
    ).selectExpr(*KEY, "keep_id", "group_size", "doc_id <=> keep_id AS kept")
    return join_results(docs, results)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return one row per distinct text, chosen by :func:`find_copies`, with its ``group_size``."""
    retained_docs = (
        find_copies(docs, block_bytes).filter("kept").drop("kept", "keep_id")
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def text_identities(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return a (``level``, ``name``) pair per document key, equal if and only if the texts are."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    parts = map_texts(
        select_keyed_docs(docs),
        lambda batch: _split_into_blocks(batch, block_bytes),
        f"{_POSITION_SCHEMA}, content binary",
    )
    level_results: list[DataFrame] = []
    while True:
        ranked_parts = materialize(_rank_parts(parts), "block-names")
        content_ids = _merge_boundary_ids(ranked_parts)
        level = F.lit(len(level_results)).alias("level")
        level_results.append(
            content_ids.filter("parts = 1").select(*KEY, level, "name")
        )
        if ranked_parts.filter("parts > 1").isEmpty():
            return reduce(DataFrame.union, level_results).distinct()
        parts = _pair_adjacent_ids(content_ids.filter("parts > 1"))


def _split_into_blocks(batch: pa.RecordBatch, size: int) -> Columns:
    """Split each text into blocks of up to ``size`` bytes; an empty text yields one empty block."""
    data, offsets = to_byte_buffers(batch["text"])
    block_counts = np.maximum(-(-np.diff(offsets) // size), 1)
    row_idx = parent_indices(lengths_to_offsets(block_counts))
    part_idx = concat_ranges(0, block_counts)
    return {
        **{name: batch[name].take(row_idx) for name in KEY},
        "part": part_idx,
        "parts": block_counts[row_idx],
        "content": from_byte_buffers(
            data, np.append(offsets[row_idx] + size * part_idx, len(data))
        ),
    }


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Build the next level's parts by concatenating pairs of adjacent content ids."""
    left, right = (
        f"max(if(part % 2 = {side}, name, {_NO_CONTENT_ID}))" for side in (0, 1)
    )
    return (
        content_ids.groupBy(*KEY, F.expr("part DIV 2 AS pair"), "parts")
        .agg(F.expr(f"binary(concat({left}, ' ', {right})) AS content"))
        .selectExpr(*KEY, "pair AS part", "(parts + 1) DIV 2 AS parts", "content")
    )


def _sort_prefix() -> Column:
    """Hash the content to keep range partition bounds small. The hash never decides equality."""
    return F.xxhash64("content")


def _rank_parts(parts: DataFrame) -> DataFrame:
    """Sort the parts and assign an id to each distinct content value within each partition.

    The range partition key includes the position to avoid skew: a value that makes up a third of
    the corpus is spread over a third of the partitions.
    """
    return (
        parts.withColumn("prefix", _sort_prefix())
        .repartitionByRange("prefix", "tag", "part")
        .sortWithinPartitions("prefix", "content")
        .mapInArrow(_assign_run_ids, f"{_POSITION_SCHEMA}, name long, seam binary")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of equal content. Runs that may span partitions emit their content as ``seam``."""
    last_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
    last_content = None
    for batch in batches:
        content = batch["content"]
        prefix = batch["prefix"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(content[0].as_py() != last_content, content_changed)
        run_ids = last_id + np.cumsum(is_run_start)
        is_boundary = is_run_start & ((prefix == prefix[0]) | (prefix == prefix[-1]))
        boundary_content = content.take(
            pa.array(np.arange(len(batch)), mask=~is_boundary)
        )
        yield batch.select(_POSITION_COLUMNS).append_column(
            "name", run_ids
        ).append_column("seam", boundary_content)
        last_id = run_ids[-1]
        last_content = content[-1].as_py()


def _merge_boundary_ids(ranked_parts: DataFrame) -> DataFrame:
    """Remap content that spans several partitions to the smallest of its ids."""
    boundary_ids = ranked_parts.filter("seam IS NOT NULL").select(
        "name", F.min("name").over(Window.partitionBy("seam")).alias("least")
    )
    id_mapping = materialize(boundary_ids.filter("least < name"), "seams")
    return ranked_parts.join(id_mapping, "name", "left").selectExpr(
        *_POSITION_COLUMNS, "coalesce(least, name) AS name"
    )
