"""Replay a stored table through a streaming job in arrival order.

A stored table's files are unordered, so a job cannot simply read a few files per trigger.
A table that fits in one micro-batch is streamed in place. A larger one is first partitioned into
slices by arrival time, which are released one at a time so that the job's state and cache never
hold more than one slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sunsieve import files, workspace
from sunsieve.functions.times import from_epoch_micros, to_epoch_micros
from sunsieve.sources.feeds import ParquetFeed
from sunsieve.streaming.job import Until

SLICE_BYTES_CONF = "spark.sunsieve.replaySliceBytes"
SLICE_BYTES_PER_CORE = 256 * 2**20


class StreamReplay:
    """Provides a job's source (``feed``) and the :meth:`runs` needed to consume all of it.

    The table is split at the ``cuts`` timestamps, or by default into slices of roughly the
    configured size.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: ParquetFeed,
        arrival_col: str = "publish_ts",
        cuts: Sequence[datetime] | None = None,
    ) -> None:
        self._spark = spark
        self.cuts = sorted(
            compute_slice_boundaries(spark, source, arrival_col)
            if cuts is None
            else cuts
        )
        self.feed = source
        if self.cuts:
            self._folder = workspace.make_unique_path(spark, "replay")
            boundaries_sql = ", ".join(
                f"{to_epoch_micros(boundary)}L" for boundary in self.cuts
            )
            slice_index = F.expr(
                f"size(filter(array({boundaries_sql}), cut -> cut <= unix_micros({arrival_col})))"
            )
            sliced_df = (
                source.read(spark)
                .withColumn("slice", slice_index)
                .hint("rebalance", "slice")
            )
            sliced_df.write.parquet(f"{self._folder}/waiting", partitionBy="slice")
            self.feed = ParquetFeed(f"{self._folder}/released-*", source.columns)

    def runs(self) -> Iterator[Until]:
        """Release each slice in order and yield the stop condition for the run that reads it."""
        for slice_index in range(len(self.cuts) + 1):
            if self.cuts:
                for staged_path in files.glob(
                    self._spark, f"{self._folder}/waiting/slice={slice_index}"
                ):
                    files.rename(
                        self._spark,
                        staged_path,
                        f"{self._folder}/released-{slice_index}",
                    )
            yield Until.CAUGHT_UP if slice_index < len(self.cuts) else Until.DRAINED


def compute_slice_boundaries(
    spark: SparkSession, source: ParquetFeed, arrival_col: str
) -> set[datetime]:
    """Return the arrival times that split the table into slices of the configured size.

    The result is empty if the table fits in one slice.
    """
    default_bytes = SLICE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    slice_bytes = int(spark.conf.get(SLICE_BYTES_CONF, str(default_bytes)))
    num_slices = math.ceil(files.size(spark, source.path) / slice_bytes)
    if num_slices <= 1:
        return set()
    arrivals_df = source.read(spark).select(F.unix_micros(arrival_col).alias("time"))
    quantiles = arrivals_df.approxQuantile(
        "time", [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
    )
    return {from_epoch_micros(int(micros)) for micros in quantiles}
