"""Anomaly episodes, drift detection, and evaluation of rules and forecasts against ground truth.

Window functions partitioned by plant are safe here: they run on slot-level aggregates, so even the
busiest plant has at most 96 rows per day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.numbers import finite_or_null
from sunsieve.functions.times import (
    HOUR,
    SLOT,
    floor_to,
    to_micros,
    period_number,
    seconds_between,
    shift_time,
)
from sunsieve.operators import coverage
from sunsieve.operators.detection import detect
from sunsieve.operators.prediction import DAYLIGHT_GHI, default_model, expected_power
from sunsieve.operators.rules import DEFAULT_THRESHOLDS, NO_ANOMALY, RULE_BUILDERS
from sunsieve.operators.windows import WINDOW_KEY, window_metrics

SWEEP_THRESHOLDS = {
    "thermal_anomaly": range(60, 101, 5),
    "irradiance_drop": range(10, 101, 10),
    "inverter_failure": [percent / 100 for percent in range(5, 51, 5)],
}


def anomaly_episodes(telemetry: DataFrame) -> DataFrame:
    """Return one row per run of consecutive slots with the same plant and stored anomaly type."""
    keys = ["plant_id", "anomaly_type"]
    # Negate the score so that min() picks the highest one, breaking ties by earliest time.
    peak = F.expr("struct(-anomaly_score AS negated_score, window_start)")
    slots = (
        telemetry.filter(F.col("anomaly_type") != NO_ANOMALY)
        .groupBy(*keys, floor_to("window_start", SLOT).alias("slot_start"))
        .agg(F.min(peak).alias("peak"))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("slot_start"))
    return (
        slots.withColumn("episode", period_number("slot_start", SLOT) - row_number)
        .groupBy(*keys, "episode")
        .agg(
            F.min("slot_start").alias("episode_start"),
            shift_time("max(slot_start)", SLOT).alias("episode_end"),
            F.count("*").alias("slot_count"),
            F.expr("-min(peak).negated_score AS peak_score"),
            F.expr("min(peak).window_start AS peak_at"),
        )
        .drop("episode")
    )


def detect_underperformance_drift(
    readings: DataFrame, expected_ratio: float = 0.9, alarm_threshold: float = 2
) -> DataFrame:
    """Compute a one-sided CUSUM of each plant's daytime shortfall against predicted power.

    A cumulative sum clamped at 0 equals the unclamped sum minus its running minimum.
    """
    running_window = Window.partitionBy("plant_id").orderBy("slot_start")
    return (
        window_metrics(readings)
        .filter(F.col("avg_ghi") >= DAYLIGHT_GHI)
        .select(
            *WINDOW_KEY, (F.col("avg_power_mw") / expected_power()).alias("power_ratio")
        )
        .withColumn(
            "free", F.sum(expected_ratio - F.col("power_ratio")).over(running_window)
        )
        .withColumn(
            "drift",
            F.col("free") - F.least(F.min("free").over(running_window), F.lit(0)),
        )
        .withColumn("alarm", F.col("drift") > alarm_threshold)
        .drop("free")
    )


def backtest_rules(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the covered and flagged window counts and the detection delay per fault report.

    Window counts are computed as suffix sums per plant. A report's counts are the sums at its first
    slot minus those at its end slot, which avoids a range join between reports and windows.
    """
    report_ranges = coverage.with_slot_range(reports)
    endpoints = report_ranges.selectExpr(
        "report_id",
        "plant_id",
        "fault_type",
        "started_at",
        "stack(2, first_slot, 1, greatest(first_slot, end_slot), -1) AS (slot, sign)",
    )
    labels = detect(window_metrics(readings)).select(
        "plant_id",
        period_number("slot_start", SLOT).alias("slot"),
        shift_time("slot_start", SLOT).alias("slot_end"),
        "anomaly_type",
    )
    suffix_window = "OVER (PARTITION BY plant_id ORDER BY slot DESC)"
    label_entries_sql = ", ".join(
        f"""'{label}', struct(
            count_if(anomaly_type = '{label}') {suffix_window} AS windows,
            min(if(anomaly_type = '{label}', slot_end, NULL)) {suffix_window} AS next_end)"""
        for label in (*DEFAULT_THRESHOLDS, NO_ANOMALY)
    )
    suffix_counts = (
        labels.unionByName(
            endpoints.select("plant_id", "slot").distinct(), allowMissingColumns=True
        )
        .selectExpr(
            "*",
            f"count(slot_end) {suffix_window} AS windows",
            f"map({label_entries_sql}) AS by_label",
        )
        .filter("slot_end IS NULL")
    )
    matching_sql = "coalesce(sum(sign * by_label[fault_type].windows), 0)"
    return (
        endpoints.join(suffix_counts, ["plant_id", "slot"])
        .groupBy("report_id", "plant_id", "fault_type", "started_at")
        .agg(
            F.expr("sum(sign * windows) AS window_count"),
            F.expr(
                f"sum(sign * (windows - by_label['{NO_ANOMALY}'].windows)) AS flagged_count"
            ),
            F.expr(f"{matching_sql} AS matching_count"),
            F.expr(
                f"if({matching_sql} > 0, min(by_label[fault_type].next_end), NULL) AS detected_at"
            ),
        )
        .withColumn("delay_minutes", seconds_between("started_at", "detected_at") / 60)
        .drop("started_at")
    )


def sweep_thresholds(
    readings: DataFrame,
    reports: DataFrame,
    thresholds: Mapping[str, Sequence[float]] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall against fault reports per rule and threshold, in one pass."""
    fault_conditions = {name: f"fault_type = '{name}'" for name in thresholds}
    trials = [
        (name, threshold) for name, values in thresholds.items() for threshold in values
    ]
    fired_cols = {
        f"fires{i}": RULE_BUILDERS[name](threshold).fires
        for i, (name, threshold) in enumerate(trials)
    }
    counts_sql = ", ".join(
        f"""struct(
            '{name}' AS rule_name,
            cast({threshold} AS decimal(5, 2)) AS threshold,
            count_if(fires{i}) AS fired_count,
            count_if({name}) AS faulty_count,
            count_if(fires{i} AND {name}) AS hit_count)"""
        for i, (name, threshold) in enumerate(trials)
    )
    return (
        default_model(
            coverage.with_coverage_flags(
                window_metrics(readings), reports, fault_conditions
            )
        )
        .withColumns(fired_cols)
        .selectExpr(f"array({counts_sql}) AS trials")
        .selectExpr("inline(trials)")
        .withColumn("precision_rate", F.try_divide("hit_count", "fired_count"))
        .withColumn("recall_rate", F.try_divide("hit_count", "faulty_count"))
    )


def forecast_accuracy(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute forecast MAE, RMSE and bias per model version and lead time in hours."""
    valid_forecasts = (
        forecasts.filter(finite_or_null("forecast_power_mw").isNotNull())
        .filter("issued_at <= slot_start")
        .distinct()
    )
    lead_hours = F.expr(
        f"int((unix_micros(slot_start) - unix_micros(issued_at)) div {to_micros(HOUR)})"
    )
    error = F.expr("forecast_power_mw - avg_power_mw")
    return (
        valid_forecasts.join(window_metrics(readings), WINDOW_KEY)
        .groupBy("model_version", lead_hours.alias("lead_hours"))
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(F.abs(error)).alias("mae_mw"),
            F.sqrt(F.avg(error * error)).alias("rmse_mw"),
            F.avg(error).alias("bias_mw"),
        )
    )
