"""Persist rows as state between micro-batches.

Streaming aggregations manage their own state. Steps that need multiple aggregations or an ordered
window function per batch are not supported in a streaming plan, so they run as batch code and
persist their pending rows as a small Parquet table in the checkpoint directory.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from sunsieve import files
from sunsieve.streaming.job import MicroBatch, StreamJob

# A version's commit marker file also stores its schema.
_MARKER_PATTERN = re.compile(r"(?P<folder>.*/batch-(?P<number>\d+)-\w+)/_columns")


class BatchStateStore:
    """Stores one state version per batch, so a retried batch starts from the same state."""

    def __init__(self, job: StreamJob, name: str) -> None:
        self._spark = job.spark
        self._root = f"{job.checkpoint}/{name}-carried"
        self._written: list[files.ManagedFolder] = []

    def load(self, batch: MicroBatch) -> DataFrame | None:
        """Return the latest state saved before this batch, or ``None`` if there is none."""
        markers = files.glob(self._spark, f"{self._root}/batch-*/_columns")
        versions = {
            int(match["number"]): match
            for match in map(_MARKER_PATTERN.fullmatch, markers)
        }
        previous_ids = [batch_id for batch_id in versions if batch_id < batch.number]
        if not previous_ids:
            return None
        latest_match = versions[max(previous_ids)]
        ddl = files.read_text(self._spark, latest_match[0])
        return self._spark.read.schema(ddl).parquet(latest_match["folder"])

    def plus(
        self, batch: MicroBatch, df: DataFrame, condition: str = "true"
    ) -> DataFrame:
        """Union ``df`` with the state rows matching ``condition``, using the columns of ``df``."""
        state_df = self.load(batch)
        if state_df is None:
            return df
        return df.union(state_df.filter(condition).select(df.columns))

    def save(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Write this batch's state version and return it as read back from storage."""
        version_dir = files.ManagedFolder(
            self._spark, self._root, f"batch-{batch.number}"
        )
        df.write.parquet(version_dir.path)
        files.write_new_file(
            self._spark, version_dir.path, "_columns", df.schema.toDDL()
        )
        self._written.append(version_dir)
        # Retain the previous version in case this batch fails later and is retried.
        while len(self._written) > 2:
            self._written.pop(0).discard()
        return self._spark.read.schema(df.schema).parquet(version_dir.path)
