"""Find documents that contain benchmark items, even with substituted numbers, names or units.

Both sides are normalised to templates (:mod:`sunsieve.llm.question_templates`) and joined on the
hashes of their token windows. Windows that match an item at the same offset form an alignment. An
alignment is accepted if its slots are consistent: each value in the item maps to a single value in
the document, and distinct names map to distinct names.

Null ids, long texts, duplicate rows, empty tables and column collisions: see :mod:`sunsieve.llm`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    hash_to_bucket,
)
from sunsieve.llm.batches import Columns, map_texts
from sunsieve.llm.corpus import KEY, join_results, select_keyed_docs, materialize
from sunsieve.llm.question_templates import NAME, WORD, TokenizedTemplates

# A fixed-size Bloom filter drops most windows pre-join. Larger benchmarks only add false positives.
_BLOOM_FILTER_CELLS = 1 << 18
_ITEM_COLUMNS = ["item_id", "form", "length"]
_WINDOW_SCHEMA = "start long, hash long, values array<long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    shortest_item: int = 5,
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` (sorted), ``matched_tokens`` and ``reparameterised``.

    A document matches an item of ``benchmark`` (``item_id``, ``text``) if its windows cover at
    least ``min_tokens`` of the item's tokens, or a ``min_coverage`` fraction of them. Case and
    punctuation are ignored. Windows with the item's original values always count; others count only
    in a consistent alignment. Items shorter than ``window`` must match in full. Items with fewer
    than ``shortest_item`` tokens are too generic and never match, nor do null items or null or
    empty documents. An item with a null id flags the document but is omitted from ``item_ids``.

    ``matched_tokens`` is the maximum over the matched items, and ``reparameterised`` is true if any
    of them matched with substituted values.
    """
    if not 1 <= shortest_item <= window:
        raise ValueError("shortest_item must be between 1 and the window")
    item_windows = _item_windows(benchmark, window, shortest_item)
    widths = [
        row[0] for row in item_windows.select(F.size("values")).distinct().collect()
    ]
    find_candidates = partial(
        _find_candidate_windows,
        widths=widths or [window],
        bits=_build_bloom_filter(item_windows),
    )
    texts = select_keyed_docs(docs).withColumn("text", F.make_valid_utf8("text"))
    doc_windows = map_texts(
        texts, find_candidates, f"doc long, tag long, {_WINDOW_SCHEMA}"
    )

    matches = (
        _covered_tokens(doc_windows, item_windows)
        .groupBy(*KEY, *_ITEM_COLUMNS)
        .agg(
            F.count_distinct("place").alias("tokens"),
            F.bool_or("changed").alias("changed"),
        )
        .filter(
            (F.col("tokens") >= min_tokens)
            | (F.col("tokens") >= F.col("length") * min_coverage)
        )
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("ids"),
            F.max("tokens").alias("tokens"),
            F.bool_or("changed").alias("changed"),
        )
    )
    return join_results(
        docs,
        materialize(matches, "contaminated"),
        lambda result: {
            "contaminated": result.isNotNull(),
            "item_ids": F.coalesce(result["ids"], F.array()),
            "matched_tokens": F.zeroifnull(result["tokens"]),
            "reparameterised": F.coalesce(result["changed"], F.lit(False)),
        },
    )


def _item_windows(benchmark: DataFrame, window: int, shortest: int) -> DataFrame:
    """Build each item's windows as written, and lowercased (no name slots) to match other casing."""
    text = F.make_valid_utf8("text")
    variants = benchmark.select(
        "item_id", F.explode(F.array(text, F.lower(text))).alias("text")
    )
    variants = (
        variants.filter("text IS NOT NULL")
        .distinct()
        .withColumn("form", F.xxhash64("text"))
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {id_type}, form long, length long, {_WINDOW_SCHEMA}, kinds array<byte>,"
        " cell long, bits long"
    )
    index_batch = partial(_index, window=window, shortest=shortest)
    return materialize(map_texts(variants, index_batch, schema), "benchmark-windows")


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    cell_masks = (
        item_windows.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bits = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    bits[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bits


def _covered_tokens(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the position (``place``) of each item token covered by a document's accepted windows.

    An item's first and last tokens may merge with adjacent text, so their values are not checked.
    """
    tokens = (
        doc_windows.alias("d")
        .join(item_windows.alias("i"), "hash")
        .selectExpr(
            *KEY,
            *_ITEM_COLUMNS,
            "d.start - i.start AS shift",
            """explode(transform(i.values, (value, n) -> struct(
                i.start + n AS place,
                kinds[n] AS kind,
                value,
                if(i.start + n IN (0, length - 1), NULL, get(d.values, n)) AS found,
                d.values = i.values AS verbatim
            ))) AS token""",
        )
    )

    def all_distinct_sql(condition: str, field: str) -> str:
        values = f"transform(filter(slots, s -> {condition}), s -> s.{field})"
        return f"size({values}) = size(array_distinct({values}))"

    is_name = f"s.kind = {NAME}"
    slots = f"filter(tokens, t -> t.kind <> {WORD} AND t.found IS NOT NULL)"
    return (
        tokens.groupBy(*KEY, *_ITEM_COLUMNS, "shift")
        .agg(F.collect_set("token").alias("tokens"))
        .selectExpr(
            "*",
            f"array_distinct(transform({slots}, t -> (t.kind, t.value, t.found))) AS slots",
        )
        .selectExpr(
            "*",
            f"{all_distinct_sql('true', 'value')} AND {all_distinct_sql(is_name, 'found')} AS fits",
            "exists(slots, s -> s.value <> s.found) AS changed",
        )
        .selectExpr(
            *KEY,
            *_ITEM_COLUMNS,
            "changed",
            "explode(filter(tokens, t -> fits OR t.verbatim).place) place",
        )
    )


def _index(batch: pa.RecordBatch, window: int, shortest: int) -> Columns:
    templates = TokenizedTemplates.of(batch["text"])
    lengths = np.diff(templates.offsets)
    selected_windows = []
    for width in range(shortest, window + 1):
        starts, hashes = templates.windows(width)
        width_mask = np.repeat(np.minimum(lengths, window), lengths)[starts] == width
        selected_windows.append(
            (starts[width_mask], hashes[width_mask], np.full(width_mask.sum(), width))
        )
    starts, hashes, widths = map(np.concatenate, zip(*selected_windows))
    row_idx, columns = _build_window_columns(templates, starts, hashes, widths)
    cell_idx, bits = _bloom_filter_positions(hashes)
    return {
        "item_id": batch["item_id"].take(row_idx),
        "form": batch["form"].take(row_idx),
        "length": lengths[row_idx],
        **columns,
        "kinds": to_list_array(
            templates.kinds[concat_ranges(starts, widths)], lengths_to_offsets(widths)
        ),
        "cell": cell_idx,
        "bits": bits,
    }


def _find_candidate_windows(
    batch: pa.RecordBatch, widths: Sequence[int], bits: np.ndarray
) -> Columns:
    templates = TokenizedTemplates.of(batch["text"])
    candidates = []
    for width in widths:
        starts, hashes = templates.windows(width)
        cell_idx, masks = _bloom_filter_positions(hashes)
        hits = np.flatnonzero(bits[cell_idx] & masks == masks)
        candidates.append((starts[hits], hashes[hits], np.full(len(hits), width)))
    row_idx, columns = _build_window_columns(
        templates, *map(np.concatenate, zip(*candidates))
    )
    return {**{name: batch[name].take(row_idx) for name in KEY}, **columns}


def _build_window_columns(
    templates: TokenizedTemplates,
    starts: np.ndarray,
    hashes: np.ndarray,
    widths: np.ndarray,
) -> tuple[np.ndarray, Columns]:
    """Return each window's source row index, and its ``start``, ``hash`` and ``values`` columns."""
    row_idx = np.searchsorted(templates.offsets, starts, "right") - 1
    values = templates.values[concat_ranges(starts, widths)].view(np.int64)
    return row_idx, {
        "start": starts - templates.offsets[row_idx],
        "hash": hashes.view(np.int64),
        "values": to_list_array(values, lengths_to_offsets(widths)),
    }


def _bloom_filter_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter cell and a mask of the two bits it sets in that cell."""
    first_bit, second_bit = (
        np.uint64(1) << (hashes >> shift & 63) for shift in (20, 26)
    )
    return hash_to_bucket(hashes, _BLOOM_FILTER_CELLS), (first_bit | second_bit).view(
        np.int64
    )
