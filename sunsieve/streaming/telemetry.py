"""The telemetry job: validate messages, aggregate per plant, score anomalies, dead-letter failures.

:func:`run_telemetry_job` is the entry point. Live and bounded modes use the same operators.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve import workspace
from sunsieve.contract import MESSAGE_CONTRACT, Contract
from sunsieve.functions.times import seconds_between
from sunsieve.operators import dead_letters, parsing
from sunsieve.operators.detection import detect, build_alerts
from sunsieve.operators.formatting import format_windows, is_invalid_window
from sunsieve.operators.prediction import PowerModel, default_model
from sunsieve.operators.rules import Rule
from sunsieve.operators.windows import Windowing, window_metrics, with_window_key
from sunsieve.schemas import READING
from sunsieve.sinks.table import Table
from sunsieve.sources.feeds import Feed
from sunsieve.streaming import windows
from sunsieve.streaming.job import (
    ROW_COUNTER,
    TOO_LATE_COUNTER,
    MicroBatch,
    StreamJob,
    Until,
    collect_aggregates,
)
from sunsieve.streaming.progress import REJECTED_COUNTER, Monitor

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Processing:
    """Validation, windowing and scoring settings.

    ``lookback`` sets how much history is available to a model that uses a plant's earlier windows.
    """

    windowing: Windowing = Windowing()
    model: PowerModel = default_model
    rules: Sequence[Rule] = ()
    contract: Contract = MESSAGE_CONTRACT
    strict: bool = False
    lookback: timedelta = timedelta(0)


@dataclass(frozen=True)
class Live:
    """Read the source as a stream and append to the output tables.

    With ``panes`` enabled, a window is written incrementally as its readings arrive; otherwise it
    is written once, on expiry. Optionally, ``alerts`` receives a message for every rule that fires,
    ``late_readings`` receives readings dropped as too late, and ``monitor`` records job progress.
    """

    telemetry: Table
    dead_letters: Table
    checkpoint: str
    until: Until = Until.STOPPED
    panes: bool = True
    max_disorder: timedelta = timedelta(0)
    alerts: Table | None = None
    late_readings: Table | None = None
    monitor: Monitor | None = None


@dataclass(frozen=True)
class Bounded:
    """Read the source as a batch, without writing to tables or dropping late readings.

    If ``failure_report`` is set, failures are written as JSON Lines to a new directory there.
    """

    failure_report: str | None = None


class RunResult(NamedTuple):
    """The scored windows and dead letters after a run, and dropped-reading counts by reason."""

    windows: DataFrame
    dead_letters: DataFrame
    dropped: Counter[str]


def run_telemetry_job(
    spark: SparkSession,
    feed: Feed,
    mode: Live | Bounded,
    processing: Processing = Processing(),
) -> RunResult:
    """Run the telemetry job on a source of raw messages."""
    if isinstance(mode, Bounded):
        return _run_bounded(
            _validate_and_project(feed.read(spark), processing), mode, processing
        )
    return _run_live(
        StreamJob(spark, mode.checkpoint, mode.max_disorder), feed, mode, processing
    )


def store_rejected_messages(
    job: StreamJob, rejected_df: DataFrame, table: Table
) -> None:
    """Append a stream of rejected messages to a dead-letter table."""

    def process_batch(batch: MicroBatch) -> None:
        dead_letters_df = dead_letters.from_rejected(batch.rows)
        append_dead_letters(
            table, dead_letters_df, batch, "messages", batch.counts[ROW_COUNTER]
        )

    job.for_each_batch("rejected", rejected_df, process_batch)


def append_dead_letters(
    table: Table,
    dead_letters_df: DataFrame,
    batch: MicroBatch,
    category: str,
    max_rows: int,
) -> None:
    """Append one category of a batch's dead letters; ``max_rows`` is an upper bound on their count.

    ``failure_timestamp`` is set to the batch start time, which is stable across retries.
    """
    timestamped_df = dead_letters_df.withColumn(
        "failure_timestamp", F.lit(batch.started)
    )
    table.append(timestamped_df, f"{batch.load_id}-{category}", max_rows)


def _validate_and_project(
    messages_df: DataFrame,
    processing: Processing,
    columns: Sequence[str] = windows.WINDOW_INPUT_COLUMNS,
) -> DataFrame:
    """Validate messages and select the downstream columns. Only rejected rows keep their payload."""
    validated_df = parsing.validate(
        messages_df, contract=processing.contract, strict=processing.strict
    )
    return validated_df.selectExpr(
        "message_id",
        *columns,
        "is_valid",
        "faults",
        "if(is_valid, NULL, payload) AS payload",
    )


def _run_bounded(
    validated_df: DataFrame, mode: Bounded, processing: Processing
) -> RunResult:
    valid_df, rejected_df = parsing.split_validated(
        workspace.checkpoint_dataframe(validated_df)
    )
    metrics_df = window_metrics(valid_df, size=processing.windowing.size)
    scored_df = workspace.checkpoint_dataframe(
        detect(metrics_df, processing.model, processing.rules)
    )
    formatted = format_windows(scored_df)
    dead_letters_df = dead_letters.union(
        dead_letters.from_rejected(rejected_df), formatted.dead_letters
    )
    if mode.failure_report:
        dead_letters_df.write.json(mode.failure_report)
        log.info("failures reported", extra={"failure_report": mode.failure_report})
    return RunResult(formatted.rows, dead_letters_df, Counter())


def _run_live(
    job: StreamJob, feed: Feed, mode: Live, processing: Processing
) -> RunResult:
    """Write all tables from one streaming query, so each message is read and parsed only once."""
    windowing = processing.windowing
    finalize_windows = (windows.pane_cutter if mode.panes else windows.window_closer)(
        job, windowing
    )
    with_lookback = windows.make_lookback_transform(job, windowing, processing.lookback)
    is_late = F.col("is_valid") & windows.too_late(windowing)

    def process_batch(batch: MicroBatch) -> None:
        valid_df, rejected_df = parsing.split_validated(batch.rows)
        if mode.monitor:
            mode.monitor.batch_started(job, batch)
        if batch.counts[REJECTED_COUNTER]:
            dead_letters_df = dead_letters.from_rejected(rejected_df)
            append_dead_letters(
                mode.dead_letters,
                dead_letters_df,
                batch,
                "messages",
                batch.counts[ROW_COUNTER],
            )
        if batch.counts[TOO_LATE_COUNTER] and mode.late_readings:
            late_df = batch.rows.filter(is_late).withColumn("slot_end", windowing.end())
            late_df = late_df.withColumn(
                "late_seconds", seconds_between("slot_end", "publish_ts")
            )
            mode.late_readings.append(late_df, batch.load_id, batch.counts[ROW_COUNTER])
        metrics_df = with_lookback(batch, finalize_windows(batch, valid_df))
        scored_df = detect(metrics_df, processing.model, processing.rules).filter(
            "is_new"
        )
        _store(scored_df, batch, mode, processing.rules)

    columns = (
        ["publish_ts", *READING] if mode.late_readings else windows.WINDOW_INPUT_COLUMNS
    )
    ledger = job.for_each_batch(
        "panes" if mode.panes else "windows",
        with_window_key(
            _validate_and_project(job.read(feed), processing, columns), windowing.size
        ),
        process_batch,
        clocked_by="publish_ts",
        counted={REJECTED_COUNTER: ~F.col("is_valid"), TOO_LATE_COUNTER: is_late},
    )
    dropped_counts = job.run(mode.until, every=windowing.firing_period)
    if mode.monitor and mode.until != Until.STOPPED:
        mode.monitor.caught_up(job, ledger.before())
    return RunResult(mode.telemetry.read(), mode.dead_letters.read(), dropped_counts)


def _store(
    scored_df: DataFrame, batch: MicroBatch, mode: Live, rules: Sequence[Rule]
) -> None:
    count_exprs = {
        "all": F.count("*"),
        "unfit": F.count_if(is_invalid_window()),
        "fired": F.count_if(F.size("fired_rules") > 0),
    }
    with workspace.cached(scored_df):
        counts = collect_aggregates(scored_df, count_exprs)
        if not counts["all"]:
            return
        valid_df, dead_letters_df = format_windows(scored_df)
        mode.telemetry.append(valid_df, batch.load_id, counts["all"])
        if counts["unfit"]:
            append_dead_letters(
                mode.dead_letters, dead_letters_df, batch, "windows", counts["all"]
            )
        if counts["fired"] and mode.alerts:
            mode.alerts.append(
                build_alerts(valid_df, rules), batch.load_id, counts["all"]
            )
