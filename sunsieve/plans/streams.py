"""Streaming jobs over stored tables. Each replays its input, drains and returns its output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunsieve.plans.dates import ARCHIVE_END
from sunsieve.sinks.layouts import LIVE_DEAD_LETTERS
from sunsieve.sinks.table import TableLayout, Table
from sunsieve.sources.tables import read_table, get_table_source
from sunsieve.streaming import alert_jobs, sensor_jobs, window_jobs
from sunsieve.streaming.job import StreamJob
from sunsieve.streaming.replay import StreamReplay


def stream_final_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each plant's windows once, after waiting for late readings."""
    return _replay(
        spark, data_dir, window_jobs.store_final_windows, window_jobs.FINAL_WINDOWS
    )


def stream_window_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the early, on-time and late panes of each window."""
    return _replay(spark, data_dir, window_jobs.store_panes, window_jobs.PANES)


def stream_sliding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in 15-minute windows that slide every 5 minutes."""
    store = window_jobs.store_sliding_anomalies
    return _replay(spark, data_dir, store, window_jobs.SLIDING_ANOMALIES)


def stream_forecast_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window with its latest forecast."""
    readings = StreamReplay(spark, get_table_source(data_dir, "sensor_readings"))
    forecasts = StreamReplay(
        spark, get_table_source(data_dir, "power_forecasts"), "issued_at", readings.cuts
    )
    job = StreamJob.scratch(spark)
    table = Table.scratch(spark, "replayed", window_jobs.FORECAST_DEVIATIONS)
    streams = job.read(readings.feed), job.read(forecasts.feed)
    window_jobs.store_forecast_deviations(job, *streams, table)
    for stop_condition, _ in zip(readings.runs(), forecasts.runs()):
        job.run(stop_condition)
    return table.content()


def stream_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window with the thresholds in effect for its plant at that time."""

    def store_scored_windows(job: StreamJob, readings: DataFrame, table: Table) -> None:
        load_settings = partial(read_table, spark, data_dir, "rule_settings")
        dead_letters = Table.scratch(spark, "dead_letters", LIVE_DEAD_LETTERS)
        window_jobs.store_with_changing_rules(
            job, readings, load_settings, table, dead_letters
        )

    return _replay(spark, data_dir, store_scored_windows, window_jobs.RULE_OUTCOMES)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by event id."""
    return _replay(
        spark, data_dir, sensor_jobs.store_unique_readings, sensor_jobs.UNIQUE_READINGS
    )


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor."""
    return _replay(
        spark, data_dir, sensor_jobs.store_sensor_status, sensor_jobs.SENSOR_STATUS
    )


def stream_sensor_outages(
    spark: SparkSession, data_dir: str, watch_until: datetime = ARCHIVE_END
) -> DataFrame:
    """Detect outages in which a sensor sent no readings for more than an hour."""
    store = partial(sensor_jobs.store_outages, watch_until=watch_until)
    return _replay(spark, data_dir, store, sensor_jobs.OUTAGES)


def stream_sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alerts for plants with sustained anomalies and close them on recovery."""
    return _replay(
        spark, data_dir, alert_jobs.store_sustained_alerts, alert_jobs.SUSTAINED_ALERTS
    )


def stream_dead_letter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters per minute and alert when the count exceeds 100."""
    layout = alert_jobs.DEAD_LETTER_RATES
    alerts = Table.scratch(spark, "alerts", layout)
    store = partial(alert_jobs.store_dead_letter_rates, alerts=alerts)
    return _replay(
        spark, data_dir, store, layout, "dead_letter_queue", "failure_timestamp"
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    store: Callable[[StreamJob, DataFrame, Table], None],
    layout: TableLayout,
    source: str = "sensor_readings",
    arrival: str = "publish_ts",
) -> DataFrame:
    replay = StreamReplay(spark, get_table_source(data_dir, source), arrival)
    job = StreamJob.scratch(spark)
    table = Table.scratch(spark, "replayed", layout)
    store(job, job.read(replay.feed), table)
    for stop_condition in replay.runs():
        job.run(stop_condition)
    return table.content()
