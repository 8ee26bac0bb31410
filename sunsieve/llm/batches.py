"""Apply NumPy functions to a DataFrame in size-bounded chunks, and pack the results for shuffling.

Unless the session sets ``spark.sql.execution.arrow.maxBytesPerBatch``, these functions lower it
from Spark's 64 MB default, because executors and their Python workers each buffer several batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    chunk_ranges,
    run_start_mask,
)
from sunsieve.llm.corpus import materialize

Columns = Mapping[str, np.ndarray | pa.Array]

# Small enough for a chunk's working arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20
_REDUCE_SLICE_LENGTH = 1 << 14


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in _release_memory_between_batches(batches):
        for start, end in _chunk_bounds(batch["text"], max_bytes):
            yield batch[start:end]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return the output as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, max_bytes):
            yield pa.record_batch(dict(func(chunk)))

    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def chunked_udf(
    func: Callable[..., Columns], schema: str, max_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func``, which returns one result per row of a chunk, in a struct-valued Arrow UDF.

    Chunk size is measured on the first argument: in bytes for text, or in elements for arrays.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in _release_memory_between_batches(batches):
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, end in _chunk_bounds(columns[0], max_size):
                yield to_struct_array(
                    **func(*(column[start:end] for column in columns))
                )

    _set_default_batch_limit(SparkSession.active())
    return F.arrow_udf(run, schema)


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero: np.ndarray,
) -> np.ndarray:
    """Apply ``func`` to each partition and sum the results, which match ``zero`` in shape and dtype.

    The arrays are summed slice by slice on the executors, so only the total reaches the driver.
    """
    dtype = zero.dtype

    def serialize_slices(slices: Mapping[int, np.ndarray]) -> pa.RecordBatch:
        payloads = pa.array(
            [values.tobytes() for values in slices.values()], pa.binary()
        )
        return pa.record_batch(
            {"start": pa.array(list(slices), pa.int64()), "piece": payloads}
        )

    def deserialize_slices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, payload in zip(batch["start"], batch["piece"]):
                yield start.as_py(), np.frombuffer(payload.as_py(), dtype)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = func(batches).astype(dtype, copy=False).ravel()
        starts = range(0, len(flat), _REDUCE_SLICE_LENGTH)
        slices = {start: flat[start : start + _REDUCE_SLICE_LENGTH] for start in starts}
        yield serialize_slices(
            {start: values for start, values in slices.items() if values.any()}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for start, values in deserialize_slices(batches):
            sums[start] = sums.get(start, 0) + values
        yield serialize_slices(sums)

    _set_default_batch_limit(df.sparkSession)
    schema = "start long, piece binary"
    sums_df = (
        df.mapInArrow(compute_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    total = zero.flatten()
    for start, values in deserialize_slices(
        materialize(sums_df, "sums").toArrow().to_batches()
    ):
        total[start : start + len(values)] = values
    return total.reshape(zero.shape)


def pack_by_bucket(
    bucket_ids: np.ndarray, columns: Mapping[str, np.ndarray]
) -> Columns:
    """Pack entries into one row of arrays per bucket, far cheaper to shuffle than a row per entry."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(downcast_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order[bucket_starts]].astype(np.int32), **list_columns}


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory_between_batches(batches: Iterable) -> Iterator:
    """Release unused memory after each batch, so reused workers do not stay at peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _chunk_bounds(column: pa.Array, max_size: int) -> Iterator[tuple[int, int]]:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return chunk_ranges(
        lengths_to_offsets(length_func(column).fill_null(0).to_numpy()), max_size
    )
