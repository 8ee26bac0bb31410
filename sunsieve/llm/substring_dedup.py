"""Remove duplicate passages from a corpus by hashing sliding windows of words.

See :mod:`sunsieve.llm` for the handling of null ids, long texts, duplicate rows, empty tables and
column name conflicts.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.llm.arrays import (
    to_list_array,
    to_struct_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    hash_to_bucket,
)
from sunsieve.llm.batches import Columns, chunked_udf
from sunsieve.llm.corpus import (
    KEY,
    join_results,
    select_keyed_docs,
    materialize,
    with_struct_fields,
)
from sunsieve.llm.repeats import Entries, find_duplicate_entries
from sunsieve.llm.words import (
    from_byte_buffers,
    to_byte_buffers,
    rolling_hashes,
    split_words,
)

_SECOND_HASH_BASE = 0xF1357AEA2E62A9C5
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>,"
    " kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within a single document and those in duplicate rows. Texts shorter
    than the window are unchanged, and a null text yields an empty string.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal ranges of removed words, zero-based,
    ``stop`` exclusive) and ``kept_text`` (the remaining text, with whitespace outside the spans
    preserved).

    Windows are compared by a 64-bit Rabin-Karp hash, within the pass and partition assigned by a
    second hash. Each of the ``passes`` scans all texts and counts its share of the hashes, so more
    passes give the same result with less shuffle space.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    pass_dfs = [
        _find_repeated_window_starts(select_keyed_docs(docs), window, i, passes)
        for i in range(passes)
    ]
    marks = (
        reduce(DataFrame.union, pass_dfs)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("block", "starts")).alias("removed_spans"))
    )
    remove_spans_udf = chunked_udf(partial(_cut, window=window), _RESULT_SCHEMA)
    return with_struct_fields(
        join_results(docs, marks), remove_spans_udf("text", "removed_spans")
    )


def _find_repeated_window_starts(
    texts: DataFrame, window: int, share: int, passes: int
) -> DataFrame:
    """Return the start positions of repeated windows as one bitmask per 64-word block."""
    hash_fn = partial(_hash_windows, window=window, share=share, passes=passes)
    repeated = find_duplicate_entries(
        texts, hash_fn, {"doc": "long", "tag": "long", "start": "int"}
    )
    masks = repeated.groupBy(*KEY, F.expr("start DIV 64 AS block")).agg(
        F.expr("bit_or(shiftleft(1L, start % 64)) AS starts")
    )
    return materialize(masks, "repeated-windows")


def _hash_windows(
    batch: pa.RecordBatch, window: int, share: int, passes: int
) -> Entries:
    words = split_words(batch["text"])
    word_hashes = words.hashes()
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    partition_hashes = rolling_hashes(word_hashes, starts, window, _SECOND_HASH_BASE)
    selected = np.flatnonzero(hash_to_bucket(partition_hashes << 32, passes) == share)
    starts = starts[selected]
    row = parent_indices(words.offsets)[starts]
    origin = {name: batch[name].to_numpy()[row] for name in KEY}
    origin["start"] = (starts - words.offsets[row]).astype(np.int32)
    return Entries(
        rolling_hashes(word_hashes, starts, window), partition_hashes[selected], origin
    )


def _cut(texts: pa.Array, marks: pa.ListArray, window: int) -> Columns:
    """Merge the marked windows into maximal spans and remove them from the texts."""
    words = split_words(texts)
    block, masks = (field.to_numpy() for field in marks.flatten().flatten())
    mask_idx, bit = (
        np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(-1, 64).nonzero()
    )
    mask_rows = parent_indices(
        lengths_to_offsets(marks.value_lengths().fill_null(0).to_numpy())
    )
    starts = np.sort((words.offsets[mask_rows] + 64 * block)[mask_idx] + bit)

    row = parent_indices(words.offsets)[starts]
    is_start = (np.diff(row, prepend=-1) > 0) | (np.diff(starts, prepend=0) > window)
    first = starts[is_start]
    stop = starts[np.roll(is_start, -1)] + window
    row = row[is_start]
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))

    data, bounds = to_byte_buffers(texts)
    sizes = words.ends[stop - 1] - words.starts[first]
    # Subtract the row index because words.data appends a newline to each preceding text.
    kept_bytes = np.delete(data, concat_ranges(words.starts[first] - row, sizes))
    spans = to_struct_array(
        start=first - words.offsets[row], stop=stop - words.offsets[row]
    )
    return {
        "n_words": words.counts,
        "n_removed": list_sums(stop - first, span_offsets),
        "removed_spans": to_list_array(spans, span_offsets),
        "kept_text": from_byte_buffers(
            kept_bytes, bounds - lengths_to_offsets(sizes)[span_offsets]
        ).view(pa.string()),
    }
