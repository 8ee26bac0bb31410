"""Standard operational reports over the stored tables.

Lookback periods start a fixed interval before ``now`` and have no upper bound. Rows are not
deduplicated, so duplicates written by retries are counted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.numbers import finite_or_null
from sunsieve.functions.times import DAY, HOUR, MINUTE, as_utc, to_micros
from sunsieve.operators.rules import NO_ANOMALY
from sunsieve.sinks.layouts import DEAD_LETTERS, TELEMETRY
from sunsieve.sinks.table import TableLayout


def since(df: DataFrame, layout: TableLayout, start: datetime) -> DataFrame:
    """Filter to rows at or after ``start``, with partition pruning if the table is partitioned."""
    start = as_utc(start)
    if layout.partition_column in df.columns:
        df = df.filter(F.col(layout.partition_column) >= start.date())
    return df.filter(F.col(layout.day_of) >= start)


def plant_arrivals(
    telemetry: DataFrame, now: datetime, period: timedelta = HOUR
) -> DataFrame:
    """Return row count, first and last window and mean power per plant, highest count first."""
    return (
        since(telemetry, TELEMETRY, now - period)
        .groupBy("plant_id")
        .agg(
            F.count("*").alias("total_records"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.avg("avg_power_mw").alias("avg_power"),
        )
        .orderBy(F.desc("total_records"), "plant_id")
    )


def plants_alive(
    telemetry: DataFrame, now: datetime, period: timedelta = HOUR
) -> DataFrame:
    """Return plants that reported within ``period``, with their row count and latest window."""
    return (
        since(telemetry, TELEMETRY, now - period)
        .groupBy("plant_id")
        .agg(
            F.count("*").alias("window_count"),
            F.max("window_start").alias("last_window"),
        )
    )


def silent_plants(
    telemetry: DataFrame, plants: DataFrame, now: datetime, period: timedelta = HOUR
) -> DataFrame:
    """Return plants with no data in ``period``, including registered ones that never reported."""
    now = as_utc(now)
    latest_windows = telemetry.groupBy("plant_id").agg(
        F.max("window_start").alias("last_window")
    )
    registry = plants.selectExpr("plant_id", "grid_region", "true AS registered")
    inactive_micros = F.unix_micros(F.lit(now)) - F.unix_micros("last_window")
    return (
        latest_windows.join(registry, "plant_id", "full")
        .filter(F.isnull("last_window") | (F.col("last_window") < now - period))
        .select(
            "plant_id",
            F.isnotnull("registered").alias("registered"),
            "grid_region",
            "last_window",
            F.floor(inactive_micros / to_micros(MINUTE)).alias("silent_minutes"),
        )
    )


def anomaly_summary(
    telemetry: DataFrame, now: datetime, period: timedelta = DAY
) -> DataFrame:
    """Count anomalies by type with their mean and maximum score, most frequent first."""
    return (
        since(telemetry, TELEMETRY, now - period)
        .filter(F.col("anomaly_type") != NO_ANOMALY)
        .groupBy("anomaly_type")
        .agg(
            F.count("*").alias("total"),
            F.avg("anomaly_score").alias("avg_score"),
            F.max("anomaly_score").alias("max_score"),
        )
        .orderBy(F.desc("total"), "anomaly_type")
    )


def anomalies_today(telemetry: DataFrame, now: datetime) -> DataFrame:
    """Count anomalies since UTC midnight by type with their mean score, most frequent first."""
    midnight = as_utc(now).replace(hour=0, minute=0, second=0, microsecond=0)
    return anomaly_summary(telemetry, midnight, timedelta(0)).drop("max_score")


def dead_letter_summary(
    dead_letters: DataFrame, now: datetime, period: timedelta = HOUR, samples: int = 3
) -> DataFrame:
    """Return the dead-letter count, time range and latest errors per step, highest count first."""
    recent = since(dead_letters, DEAD_LETTERS, now - period)
    counts = recent.groupBy("failed_step").agg(
        F.count("*").alias("errors"),
        F.min("failure_timestamp").alias("first_error"),
        F.max("failure_timestamp").alias("last_error"),
    )
    # Spark pushes the row_number limit below the shuffle, so each task shuffles only a few rows.
    recency_window = Window.partitionBy("failed_step").orderBy(
        F.desc("failure_timestamp"), "error_message"
    )
    sample_errors = (
        recent.withColumn("position", F.row_number().over(recency_window))
        .filter(F.col("position") <= samples)
        .groupBy("failed_step")
        .agg(F.sort_array(F.collect_list("error_message")).alias("sample_errors"))
    )
    return counts.join(sample_errors, "failed_step").orderBy(
        F.desc("errors"), "failed_step"
    )


def dead_letter_examples(dead_letters: DataFrame, now: datetime) -> DataFrame:
    """Return only the counts and sample errors from :func:`dead_letter_summary`."""
    summary = dead_letter_summary(dead_letters, now)
    return summary.selectExpr("failed_step", "errors", "sample_errors AS examples")


def station_power(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Average finite power per station from ``start`` to ``end`` inclusive, ordered by station."""
    return (
        history.filter(F.col("date_time").between(as_utc(start), as_utc(end)))
        .groupBy("station_id")
        .agg(F.avg(finite_or_null("local_power_output")).alias("avg_power"))
        .orderBy("station_id")
    )
