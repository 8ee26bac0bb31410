"""Run a job's streaming queries with a shared checkpoint directory and clock.

The job clock is the latest arrival time seen, minus the allowed out-of-order delay. Sensor
timestamps do not affect it, so a sensor with clock skew cannot close another sensor's window.
While a source is idle, ticks (heartbeat rows) advance the clock to the current time; a final tick
drains the job.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sunsieve import files, workspace
from sunsieve.functions.times import (
    MINUTE,
    from_epoch_micros,
    to_micros,
    to_epoch_micros,
)
from sunsieve.sources.feeds import Feed
from sunsieve.streaming.ledger import BatchLog, QueryProgress
from sunsieve.streaming.ticks import TickCoordinator

log = logging.getLogger(__name__)

# Counter names: all rows in a batch, and rows dropped because their window had expired.
ROW_COUNTER = "rows"
TOO_LATE_COUNTER = "too_late"

_POLL_SECONDS = 5
_STARTUP_LOCK = threading.Lock()
_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Until(StrEnum):
    """When a run terminates."""

    STOPPED = "stopped"
    """Wait for new input indefinitely."""
    CAUGHT_UP = "caught-up"
    """Process the available input and keep open windows for the next run."""
    DRAINED = "drained"
    """Process the available input, flush all open state and end the job permanently."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its metadata. After a crash it is replayed with identical values.

    ``counts`` covers this batch only; ``tally`` is the cumulative progress including it. ``since``
    is the job clock before the batch and ``oldest`` is the batch's earliest arrival time, both in
    microseconds.
    """

    rows: DataFrame
    number: int
    load_id: str
    started: datetime
    counts: Mapping[str, int]
    tally: QueryProgress
    since: int
    oldest: int | None

    @property
    def clock(self) -> int:
        """The job clock after the batch."""
        return self.tally.clock


class StreamJob:
    """A group of streaming queries, registered by this package's functions and run together."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        max_disorder: timedelta = timedelta(0),
    ) -> None:
        self.spark = spark
        self.checkpoint = checkpoint
        self.max_disorder = max_disorder
        self.paced = False
        self.run_number = 0
        self._ticks = TickCoordinator(spark, checkpoint)
        self._writers: list[DataStreamWriter] = []
        self._ledgers: list[BatchLog] = []
        self._behind_watermark = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> StreamJob:
        """Create a job with a new checkpoint in the shared workspace."""
        return cls(spark, workspace.make_unique_path(spark, "checkpoint"))

    def read(self, source: Feed) -> DataFrame:
        """Read the source as a stream."""
        self.paced |= source.batch_limit is not None
        return source.stream(self.spark)

    def watermarked(
        self, stream: DataFrame, arrival_col: str = "publish_ts"
    ) -> DataFrame:
        """Add a watermark on ``arrival_col`` that follows the job clock."""
        delay = f"{to_micros(self.max_disorder)} microseconds"
        return (
            self._ticks.among(stream, arrival_col)
            .withWatermark(arrival_col, delay)
            # observe() blocks predicate pushdown, so ticks always reach the watermark operator.
            .observe(
                f"latest_{arrival_col}",
                F.max(F.unix_micros(arrival_col)).alias("micros"),
            )
            .filter("_tick IS NULL")
            .drop("_tick")
        )

    def without_late(self, stream: DataFrame, condition: str) -> DataFrame:
        """Filter out the rows matching ``condition`` and count them as too late."""
        observed_df = stream.observe(TOO_LATE_COUNTER, F.expr(f"count_if({condition})"))
        return observed_df.filter(f"NOT ({condition})")

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
        clocked_by: str | None = None,
        counted: Mapping[str, Column] | None = None,
    ) -> BatchLog:
        """Register a query that passes cached micro-batches to ``handler``; return its batch log.

        Empty batches are skipped. The pass that populates the cache also counts the rows matching
        each condition in ``counted``. If ``clocked_by`` names the arrival time column, both rows
        and ticks advance the clock, and a tick alone triggers a batch. Rows then also get an
        ``arrived`` column: the later of their arrival time and the clock before the batch.
        """
        batch_log = BatchLog(self.spark, f"{self.checkpoint}/{name}-ledger")
        is_data = F.expr("_tick IS NULL" if clocked_by else "true")
        arrival_micros = (
            F.unix_micros(clocked_by) if clocked_by else F.lit(None).cast("long")
        )
        conditions = {ROW_COUNTER: F.lit(True), **(counted or {})}
        aggregates = {
            "size": F.count("*"),
            "started": F.max("_started"),
            "seen": F.max(arrival_micros) - to_micros(self.max_disorder),
            "oldest": F.min(F.when(is_data, arrival_micros)),
            "latest": F.max(F.when(is_data, arrival_micros)),
            **{
                key: F.count_if(is_data & condition)
                for key, condition in conditions.items()
            },
        }

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            previous = batch_log.before(batch_id)
            with self._cached(batch_df) as cached_df:
                if clocked_by:
                    start_clock = F.timestamp_micros(F.lit(previous.clock))
                    cached_df = cached_df.withColumn(
                        "arrived", F.greatest(clocked_by, start_clock)
                    )
                metrics = collect_aggregates(cached_df, aggregates)
                counts = {key: metrics[key] for key in conditions} | self._dropped(
                    query_id
                )
                clock = previous.clock if metrics["seen"] is None else metrics["seen"]
                progress = previous.plus(
                    self.run_number, clock, metrics["latest"], counts
                )
                progress = batch_log.enter(batch_id, progress)
                if metrics["size"]:
                    batch = MicroBatch(
                        rows=cached_df.filter(is_data).drop("_tick", "_started"),
                        number=batch_id,
                        load_id=f"{query_id}-{batch_id}",
                        started=from_epoch_micros(metrics["started"]),
                        counts=counts,
                        tally=progress,
                        since=previous.clock,
                        oldest=metrics["oldest"],
                    )
                    handler(batch)

        if clocked_by:
            stream = self._ticks.among(stream, clocked_by)
        stream = stream.withColumn("_started", F.unix_micros(F.current_timestamp()))
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        self._writers.append(
            writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        )
        self._ledgers.append(batch_log)
        return batch_log

    def tick(self, now: datetime) -> None:
        """Signal that all data published before ``now`` has arrived. Any process may call this.

        The next bounded run advances its clock to ``now`` after reading all of that data.
        """
        self._ticks.request(to_epoch_micros(now))

    def run(
        self, until: Until = Until.DRAINED, every: timedelta = MINUTE
    ) -> Counter[str]:
        """Resume from the checkpoint and return the dropped row counts by reason.

        ``too_late`` is cumulative across all runs on the checkpoint. A job that runs until stopped
        uses ``every`` as its trigger interval and automatically keeps its clock up to date.
        """
        if until != Until.DRAINED and self._ticks.drained():
            raise RuntimeError(
                f"{self.checkpoint} was drained; a new job needs a new checkpoint"
            )
        self.run_number = 1 + len(files.glob(self.spark, f"{self.checkpoint}/runs/*"))
        files.make_folder(self.spark, f"{self.checkpoint}/runs/{self.run_number}")
        if until == Until.STOPPED:
            self._run_until_stopped(every)
        else:
            pending_ticks = self._ticks.waiting(drain=until == Until.DRAINED)
            # Without a rate limit, the batch that reads a tick also reads all earlier input.
            if pending_ticks and self.paced:
                self._catch_up()
            self._ticks.release(pending_ticks)
            self._catch_up()

        too_late = sum(
            batch_log.before().overall.get(TOO_LATE_COUNTER, 0)
            for batch_log in self._ledgers
        )
        dropped = Counter(
            {TOO_LATE_COUNTER: too_late, "behind_watermark": self._behind_watermark}
        )
        log.info("run ended", extra={"checkpoint": self.checkpoint, **dropped})
        for reason, count in (+dropped).items():
            log.warning("%d rows were dropped as %s", count, reason)
        return dropped

    def _catch_up(self) -> None:
        with self._started(availableNow=True) as last_logged:
            while any(
                [
                    self._goes_on(query, _POLL_SECONDS, last_logged)
                    for query in last_logged
                ]
            ):
                continue

    def _run_until_stopped(self, every: timedelta) -> None:
        """Emit a tick shortly before each trigger; triggers fire at multiples of the interval."""
        interval = every.total_seconds()
        lead_time, last_tick = min(interval / 4, 1), None
        with self._started(
            processingTime=f"{to_micros(every)} microseconds"
        ) as last_logged:
            while any(
                [self._goes_on(query, 0.001, last_logged) for query in last_logged]
            ):
                delay = interval - (time.time() + lead_time) % interval
                time.sleep(min(delay, _POLL_SECONDS))
                next_tick = (
                    self._read_until(last_logged) if delay <= _POLL_SECONDS else None
                )
                if next_tick and (last_tick is None or next_tick > last_tick):
                    self._ticks.advance(to_epoch_micros(last_tick := next_tick))

    def _read_until(self, queries: Collection[StreamingQuery]) -> datetime | None:
        """Return a tick time that would not advance the clock past unread input, if known."""
        now = datetime.now(UTC)
        if not self.paced and not any(
            query.status["isTriggerActive"] for query in queries
        ):
            return now
        # Skip the first batch: it may be replayed from an earlier run without polling for input.
        histories = [query.recentProgress[1:] for query in queries]
        if not all(histories):
            return None
        latest_progress = [history[-1] for history in histories]
        sources = (
            source for progress in latest_progress for source in progress.sources
        )
        data_sources = (
            source
            for source in sources
            if not TickCoordinator.is_source(source.description)
        )
        if self.paced and any(source.numInputRows for source in data_sources):
            return None
        return min(
            datetime.fromisoformat(progress.timestamp) for progress in latest_progress
        )

    @contextmanager
    def _started(self, **trigger: str | bool) -> Iterator[dict[StreamingQuery, int]]:
        """Start all queries and stop them on exit. Yield the last logged batch ID per query."""
        last_logged: dict[StreamingQuery, int] = {}
        try:
            with _state_store_defaults(self.spark):
                for writer in self._writers:
                    last_logged[writer.trigger(**trigger).start()] = -1
            yield last_logged
        finally:
            for query in last_logged:
                query.stop()

    def _goes_on(
        self, query: StreamingQuery, timeout: float, last_logged: dict
    ) -> bool:
        """Poll a query, log completed batches and return whether it is active. Raise on failure."""
        terminated = query.awaitTermination(timeout)
        for progress in query.recentProgress:
            if (
                progress.batchId > last_logged[query]
                and "addBatch" in progress.durationMs
            ):
                last_logged[query] = progress.batchId
                operators = progress.stateOperators
                self._behind_watermark += sum(
                    op.numRowsDroppedByWatermark for op in operators
                )
                metrics = {
                    "query": str(progress.id),
                    "batch": progress.batchId,
                    "input_rows": progress.numInputRows,
                    "watermark": progress.eventTime.get("watermark"),
                    "state_rows": sum(op.numRowsTotal for op in operators),
                }
                log.info("batch done", extra=metrics)
        return not terminated

    def _dropped(self, query_id: str) -> dict[str, int]:
        """Return the late-row count that :meth:`without_late` observed in the batch just computed.

        Progress reports only expose it after the commit, when a crash would lose the count.
        """
        execution = (
            self.spark.streams.get(query_id)._jsq.streamingQuery().lastExecution()
        )
        observed = execution.observedMetrics().get(TOO_LATE_COUNTER)
        return (
            {TOO_LATE_COUNTER: observed.get().getLong(0)}
            if observed.isDefined()
            else {}
        )

    @contextmanager
    def _cached(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Cache a micro-batch and expose it in the job's own Spark session.

        Stateful queries run in a session with adaptive query execution disabled, which also
        disables skew join handling and partition coalescing.
        """
        view = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view)
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        # Spark 4.1 fails to read a cached micro-batch that declares an output ordering, as some
        # aggregations do. Adding a column clears that ordering.
        unordered_df = self.spark.table(f"{database}.{view}").withColumn(
            "_unordered", F.lit(True)
        )
        try:
            with workspace.cached(unordered_df):
                yield unordered_df.drop("_unordered")
        finally:
            self.spark.catalog.dropGlobalTempView(view)


def collect_aggregates(df: DataFrame, aggregates: Mapping[str, Column]) -> dict:
    """Compute global aggregates in a single pass without a shuffle."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    observed_df.select().write.save(format="noop", mode="append")
    return observation.get


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options while queries start.

    State is stored in RocksDB, off the executor heap. Local mode uses one shuffle partition per
    core instead of 200, since each partition commits files in every micro-batch.
    """
    defaults = dict(_ROCKSDB_CONFIG)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STARTUP_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
