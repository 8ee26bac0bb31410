"""The telemetry job over raw messages, in live and bounded mode, and its individual steps."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve import workspace
from sunsieve.functions.times import MINUTE, SLOT, as_utc
from sunsieve.operators import parsing, windows
from sunsieve.operators.prediction import data_sheet_model
from sunsieve.operators.windows import WINDOW_KEY
from sunsieve.plans.dates import PLANNED_STOP
from sunsieve.schemas import METRICS, SCORES
from sunsieve.sinks.layouts import (
    ALERTS,
    LATE_READINGS,
    LIVE_DEAD_LETTERS,
    LIVE_TELEMETRY,
)
from sunsieve.sinks.table import Table
from sunsieve.sources.tables import read_table, get_table_source
from sunsieve.streaming.job import StreamJob, Until
from sunsieve.streaming.progress import LAG_ALERTS, PROGRESS, Monitor
from sunsieve.streaming.replay import StreamReplay, compute_slice_boundaries
from sunsieve.streaming.telemetry import (
    Bounded,
    Live,
    Processing,
    store_rejected_messages,
    run_telemetry_job,
)

SCORED_WINDOW_COLUMNS = [*WINDOW_KEY, *METRICS, *SCORES]


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the messages that pass contract validation into typed readings."""
    return parsing.parse_messages(read_table(spark, data_dir, "raw_messages")).readings


def window_metrics(
    spark: SparkSession, data_dir: str, size: timedelta = SLOT
) -> DataFrame:
    """Aggregate the archived readings per plant and tumbling window."""
    return windows.window_metrics(
        read_table(spark, data_dir, "sensor_readings"), size=size
    )


def sliding_window_metrics(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = SLOT,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Aggregate the archived readings per plant and sliding window."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return windows.sliding_window_metrics(readings, size, slide)


def bounded_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, aggregate and score all messages in one batch, without writing to a table."""
    mode = Bounded(failure_report=workspace.make_unique_path(spark, "failures"))
    result = run_telemetry_job(spark, get_table_source(data_dir, "raw_messages"), mode)
    return result.windows.select(*SCORED_WINDOW_COLUMNS)


def live_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through the live job, drain it and return the stored panes."""
    return replay_live(
        spark, StreamReplay(spark, get_table_source(data_dir, "raw_messages"))
    ).select(
        "event_id", *WINDOW_KEY, "pane_index", *METRICS, *SCORES, "ingestion_timestamp"
    )


def live_dead_letter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through the live job's error path and return the dead letters."""
    table = Table.scratch(spark, "dead_letters", LIVE_DEAD_LETTERS)
    job = StreamJob.scratch(spark)
    replay = StreamReplay(spark, get_table_source(data_dir, "raw_messages"))
    store_rejected_messages(
        job, parsing.parse_messages(job.read(replay.feed)).rejected, table
    )
    for stop_condition in replay.runs():
        job.run(stop_condition)
    return table.read().select(
        "event_id",
        "message_id",
        "original_payload",
        "error_message",
        "failure_timestamp",
        "failed_step",
    )


def resume_telemetry_job(
    spark: SparkSession, data_dir: str, stop_at: datetime = PLANNED_STOP
) -> DataFrame:
    """Exercise checkpoint recovery: stop the live job with windows open, restart and drain it."""
    source = get_table_source(data_dir, "raw_messages")
    boundaries = [
        as_utc(stop_at),
        *compute_slice_boundaries(spark, source, "publish_ts"),
    ]
    telemetry = replay_live(
        spark, StreamReplay(spark, source, cuts=boundaries), panes=False
    )
    return telemetry.select(*SCORED_WINDOW_COLUMNS)


def live_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through the live job and return an alert for each triggered rule."""
    alerts = Table.scratch(spark, "alerts", ALERTS)
    replay_live(
        spark,
        StreamReplay(spark, get_table_source(data_dir, "raw_messages")),
        alerts=alerts,
    )
    return alerts.content()


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through the live job and return readings too late for their window."""
    late_readings = Table.scratch(spark, "late_readings", LATE_READINGS)
    replay_live(
        spark,
        StreamReplay(spark, get_table_source(data_dir, "raw_messages")),
        late_readings=late_readings,
    )
    return late_readings.content()


def live_progress_job(
    spark: SparkSession, data_dir: str, stop_at: datetime = PLANNED_STOP
) -> DataFrame:
    """Run the live job with a restart at ``stop_at``; return each run's latest progress sample."""
    samples = Table.scratch(spark, "progress", PROGRESS)
    replay = StreamReplay(
        spark, get_table_source(data_dir, "raw_messages"), cuts=[as_utc(stop_at)]
    )
    replay_live(
        spark, replay, monitor=Monitor(samples, Table.scratch(spark, "lag", LAG_ALERTS))
    )
    latest_sample = F.max_by(F.struct(*PROGRESS.columns), "sampled_at").alias("last")
    return samples.read().groupBy("run_number").agg(latest_sample).select("last.*")


def dead_letter_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bounded job with per-plant models and combine the dead letters from all steps."""
    table = Table.scratch(spark, "dead_letters", LIVE_DEAD_LETTERS)
    result = run_telemetry_job(
        spark,
        get_table_source(data_dir, "raw_messages"),
        Bounded(),
        Processing(model=data_sheet_model(read_table(spark, data_dir, "plants"))),
    )
    table.append(result.dead_letters, "bounded")
    return table.read().select(
        "failed_step", "message_id", *WINDOW_KEY, "original_payload", "error_message"
    )


def replay_live(
    spark: SparkSession,
    replay: StreamReplay,
    processing: Processing = Processing(),
    **options,
) -> DataFrame:
    """Restart the live job for each slice of stored messages and return its telemetry table.

    ``options`` override the fields of :class:`Live`.
    """
    mode = replace(create_live_run(spark), **options)
    for stop_condition in replay.runs():
        run_telemetry_job(
            spark, replay.feed, replace(mode, until=stop_condition), processing
        )
    return mode.telemetry.read()


def create_live_run(spark: SparkSession, panes: bool = True) -> Live:
    """Set up empty tables and a checkpoint for a live run that drains at the end of its input."""
    return Live(
        telemetry=Table.scratch(spark, "telemetry", LIVE_TELEMETRY),
        dead_letters=Table.scratch(spark, "dead_letters", LIVE_DEAD_LETTERS),
        checkpoint=workspace.make_unique_path(spark, "checkpoint"),
        until=Until.DRAINED,
        panes=panes,
    )
