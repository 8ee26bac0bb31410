"""Rescore stored windows with alternative models and rules, and evaluate rules and forecasts."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve.analytics import anomalies
from sunsieve.analytics import fault_clusters as clusters
from sunsieve.operators import dead_letters
from sunsieve.operators.detection import alerts, detect
from sunsieve.operators.prediction import PowerModel, data_sheet_model, default_model
from sunsieve.operators.rules import build_rules
from sunsieve.operators.windows import deduplicate_panes
from sunsieve.schemas import SCORES
from sunsieve.sinks.layouts import LIVE_DEAD_LETTERS
from sunsieve.sinks.table import Table
from sunsieve.sources.tables import read_table

# A more sensitive rule set than the default, in order of precedence.
SENSITIVE_THRESHOLDS = {
    "inverter_failure": 0.15,
    "power_deviation": 0.18,
    "thermal_anomaly": 70,
    "irradiance_drop": 50,
}


def detect_anomalies(
    spark: SparkSession, data_dir: str, failures: str = ""
) -> DataFrame:
    """Rescore the stored windows with the default model and rules.

    Failed windows are written to the dead-letter table ``failures``, or a scratch table if unset.
    """
    scored_df = _rescore_windows(spark, data_dir, default_model, failures)
    return scored_df.filter("failure IS NULL").select(
        "event_id", "plant_id", "window_start", *SCORES
    )


def plant_model_inference(
    spark: SparkSession,
    data_dir: str,
    failures: str = "",
    model: PowerModel | None = None,
) -> DataFrame:
    """Score the stored windows with each plant's data-sheet model and flag failures.

    Failures are also written to the dead-letter table ``failures``, or a scratch table if unset.
    """
    model = model or data_sheet_model(read_table(spark, data_dir, "plants"))
    scored_df = _rescore_windows(spark, data_dir, model, failures)
    return scored_df.select(
        "event_id", "plant_id", F.isnotnull("failure").alias("failed"), *SCORES
    )


def custom_rule_list(
    spark: SparkSession,
    data_dir: str,
    thresholds: Mapping[str, float] = SENSITIVE_THRESHOLDS,
) -> DataFrame:
    """Score the stored windows with an ordered rule list, or the default rules if it is empty."""
    scored_df = detect(
        _read_stored_windows(spark, data_dir), rules=build_rules(thresholds)
    )
    return scored_df.select("event_id", "fired_rules", "anomaly_type", "anomaly_score")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert message for every rule that fires on a stored window."""
    return alerts(_read_stored_windows(spark, data_dir)).select(
        "event_id", "rule_name", "plant_id", "score", "is_strongest", "message"
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous slots into episodes, each representing one maintenance item."""
    return anomalies.anomaly_episodes(
        read_table(spark, data_dir, "telemetry_validated")
    )


def underperformance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small but sustained underperformance from each plant's cumulative power shortfall."""
    return anomalies.detect_underperformance_drift(
        read_table(spark, data_dir, "sensor_readings")
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how quickly the rules detected each fault reported by crews."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return anomalies.backtest_rules(
        readings_df, read_table(spark, data_dir, "fault_reports")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall over a range of thresholds."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return anomalies.sweep_thresholds(
        readings_df, read_table(spark, data_dir, "fault_reports")
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for published forecasts by model version and lead time in hours."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return anomalies.forecast_accuracy(
        readings_df, read_table(spark, data_dir, "power_forecasts")
    )


def fault_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Cluster fault reports that overlap in time at neighbouring plants."""
    reports_df = read_table(spark, data_dir, "fault_reports")
    return clusters.fault_clusters(
        reports_df, read_table(spark, data_dir, "plants"), radius_km
    )


def _read_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_panes(read_table(spark, data_dir, "telemetry_validated"))


def _rescore_windows(
    spark: SparkSession, data_dir: str, model: PowerModel, failures: str
) -> DataFrame:
    """Eagerly write failures to the dead-letter table and return the lazily evaluated scores.

    The failure scan deduplicates only the failed rows, which avoids shuffling the rest.
    """
    telemetry_df = read_table(spark, data_dir, "telemetry_validated")
    failed_df = detect(telemetry_df, model).filter("failure IS NOT NULL")
    if not failed_df.isEmpty():
        if failures:
            table = Table(spark, failures, LIVE_DEAD_LETTERS)
        else:
            table = Table.scratch(spark, "dead_letters", LIVE_DEAD_LETTERS)
        dead_letters_df = dead_letters.from_failed_windows(
            deduplicate_panes(failed_df), dead_letters.DETECT_STEP
        )
        table.append(dead_letters_df, f"rescored-{uuid.uuid4().hex}")
    return detect(deduplicate_panes(telemetry_df), model)
