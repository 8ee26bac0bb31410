"""Find entries with duplicate 64-bit keys, at a scale of roughly one entry per corpus word.

Tasks pack their entries into one row of arrays per shuffle partition. After the shuffle, Spark
explodes and counts them, spilling to disk if needed, without a second shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.llm.arrays import mix64, run_start_mask, hash_to_bucket
from sunsieve.llm.batches import Columns, map_texts, pack_by_bucket

_CHUNK_BYTES = 1 << 21


class Entries(NamedTuple):
    """Keys and the columns that identify their source locations.

    ``route`` is the partitioning hash. If independent of the key, it effectively widens the key,
    so the per-entry collision rate stays constant when the partition count scales with the data.
    """

    key: np.ndarray
    route: np.ndarray
    origin: Mapping[str, np.ndarray]


def find_duplicate_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    origin: Mapping[str, str],
) -> DataFrame:
    """Return the ``origin`` columns (name to type) of every entry with a duplicated key."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payload_types = {"known": "boolean", **origin}
    payload_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in payload_types.items()
    )
    packed = map_texts(
        df,
        lambda batch: _salt_and_pack(extract_entries(batch), buckets),
        f"bucket int, keys array<long>, {payload_schema}",
        _CHUNK_BYTES,
    )
    return (
        packed.repartitionById(buckets, "bucket")
        .select("bucket", *payload_types, F.posexplode("keys").alias("entry", "key"))
        .select(
            "bucket",
            "key",
            *(F.get(name, "entry").alias(name) for name in payload_types),
        )
        .withColumn(
            "occurrences", F.count("*").over(Window.partitionBy("key", "bucket"))
        )
        .filter("known OR occurrences > 1")
        .select(*origin)
    )


def _salt_and_pack(entries: Entries, buckets: int) -> Columns:
    """Flag keys duplicated within the batch, salt all but one entry of each, and pack by bucket.

    This limits skew: even a hot key reaches its partition only once per batch.
    """
    key = entries.key.copy()
    bucket = hash_to_bucket(entries.route, buckets)
    order = np.argsort(key)
    repeat_pos = np.flatnonzero(~run_start_mask(key[order], entries.route[order]))
    to_salt = order[repeat_pos]
    is_dup = np.zeros(len(key), bool)
    is_dup[to_salt] = is_dup[order[repeat_pos - 1]] = True
    key[to_salt] = mix64(key[to_salt] + mix64(to_salt))
    bucket[to_salt] = hash_to_bucket(key[to_salt], buckets)
    return pack_by_bucket(
        bucket, {"keys": key.view(np.int64), "known": is_dup, **entries.origin}
    )
