"""Operational reports, job monitoring and energy metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunsieve.analytics import energy, monitoring, reports
from sunsieve.operators import windows
from sunsieve.plans.dates import HISTORY_FROM, HISTORY_TO, NOW
from sunsieve.sources.tables import read_table


def report_plant_arrivals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the row count and mean power per plant over the last hour."""
    return reports.plant_arrivals(_read_telemetry(spark, data_dir), now)


def report_plants_alive(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the plants that reported telemetry in the last hour."""
    return reports.plants_alive(_read_telemetry(spark, data_dir), now)


def silent_plants(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the plants that reported no telemetry in the last hour."""
    plants = read_table(spark, data_dir, "plants")
    return reports.silent_plants(_read_telemetry(spark, data_dir), plants, now)


def report_anomaly_summary(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarise anomalies by type over the last 24 hours."""
    return reports.anomaly_summary(_read_telemetry(spark, data_dir), now)


def report_anomalies_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarise today's anomalies by type."""
    return reports.anomalies_today(_read_telemetry(spark, data_dir), now)


def report_dead_letter_summary(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the last hour's dead-letter count, time range and three sample errors per step."""
    return reports.dead_letter_summary(
        read_table(spark, data_dir, "dead_letter_queue"), now
    )


def report_dead_letter_samples(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the last hour's dead-letter count and three sample errors per step."""
    return reports.dead_letter_examples(
        read_table(spark, data_dir, "dead_letter_queue"), now
    )


def report_station_power(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_FROM,
    end: datetime = HISTORY_TO,
) -> DataFrame:
    """Compute mean power per station over a date range."""
    return reports.station_power(
        read_table(spark, data_dir, "station_history"), start, end
    )


def lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples where a streaming job's lag, watermark or backlog breaches its threshold."""
    return monitoring.lag_alerts(read_table(spark, data_dir, "job_progress"))


def lag_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of high system lag with their duration and peak lag."""
    return monitoring.lag_incidents(read_table(spark, data_dir, "job_progress"))


def job_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and restarts per streaming job and hour."""
    return monitoring.job_throughput(read_table(spark, data_dir, "job_progress"))


def window_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report window trigger frequency and write latency per hour."""
    return monitoring.write_latency(_read_telemetry(spark, data_dir))


def merge_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored panes into one row per plant and slot."""
    return windows.merge_panes(_read_telemetry(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, insolation and performance ratio per plant and local day."""
    return energy.daily_energy(
        _read_telemetry(spark, data_dir), read_table(spark, data_dir, "plants")
    )


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily energy and anomaly counts at plant, region and fleet level."""
    return energy.fleet_rollup(
        _read_telemetry(spark, data_dir), read_table(spark, data_dir, "plants")
    )


def lost_energy_ranking(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the ``top`` plants per region by energy shortfall against the prediction."""
    plants = read_table(spark, data_dir, "plants")
    return energy.lost_energy_ranking(_read_telemetry(spark, data_dir), plants, top)


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's measured power by irradiance level."""
    return energy.power_curve(read_table(spark, data_dir, "sensor_readings"))


def _read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_validated")
