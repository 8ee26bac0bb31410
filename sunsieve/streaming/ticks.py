"""Ticks: marker files in a job's checkpoint directory that advance its clock without new data.

A tick asserts that everything published before its timestamp has been *read*. Releasing one too
early would advance the clock past unread input and make that input late, so only the job itself
releases ticks. Other callers may only request them.
"""

from __future__ import annotations

import uuid
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from sunsieve import files
from sunsieve.streaming.ledger import MAX_TIMESTAMP_MICROS

_DRAIN_TICK = "drain"
# A long-running job emits one tick per batch, so older ticks have already been processed.
_RETAINED_TICKS = 20


class TickCoordinator:
    """Manages the requested and released ticks of one job."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self._spark = spark
        self._released = f"{checkpoint}/ticks"
        self._requested = f"{checkpoint}/requested-ticks"
        self._own: list[files.ManagedFile] = []
        files.make_folder(spark, self._released)

    def request(self, tick_micros: int) -> None:
        """Request a tick. All earlier input must have arrived, but need not have been read yet."""
        files.write_new_file(
            self._spark, self._requested, uuid.uuid4().hex, str(tick_micros)
        )

    def waiting(self, drain: bool = False) -> dict[str, int]:
        """Return pending tick timestamps by name, including the drain tick if ``drain`` is set."""
        pending_ticks = {
            basename(path): int(files.read_text(self._spark, path))
            for path in files.glob(self._spark, f"{self._requested}/[0-9a-f]*")
            if not files.exists(self._spark, f"{self._released}/{basename(path)}")
        }
        return pending_ticks | (
            {_DRAIN_TICK: MAX_TIMESTAMP_MICROS} if drain and not self.drained() else {}
        )

    def release(self, pending_ticks: dict[str, int]) -> None:
        """Make pending ticks visible to the job's queries."""
        for name, tick_micros in pending_ticks.items():
            files.write_new_file(self._spark, self._released, name, str(tick_micros))

    def advance(self, tick_micros: int) -> None:
        """Release a job-generated tick, deleting the oldest one beyond the retention limit."""
        name = uuid.uuid4().hex
        self._own.append(
            files.write_new_file(self._spark, self._released, name, str(tick_micros))
        )
        if len(self._own) > _RETAINED_TICKS:
            self._own.pop(0).discard()

    def drained(self) -> bool:
        """Return whether the drain tick, at the maximum timestamp, has been released."""
        return files.exists(self._spark, f"{self._released}/{_DRAIN_TICK}")

    def among(self, stream_df: DataFrame, arrival_col: str) -> DataFrame:
        """Union the stream with tick rows, which populate only ``arrival_col`` and ``_tick``."""
        ticks_df = self._spark.readStream.text(self._released).selectExpr(
            f"timestamp_micros(bigint(value)) AS {arrival_col}", "true AS _tick"
        )
        return stream_df.unionByName(ticks_df, allowMissingColumns=True)

    @staticmethod
    def is_source(description: str) -> bool:
        """Return whether a source in a query's progress report is the tick source."""
        return description.endswith("/ticks]")
