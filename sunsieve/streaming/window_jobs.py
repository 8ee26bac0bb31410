"""Streaming jobs that write windowed aggregates of validated readings, optionally scored.

Each function registers its query on a :class:`StreamJob` and writes to a table with the layout
declared above the function.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.functions.numbers import finite_or_null
from sunsieve.functions.times import MINUTE
from sunsieve.operators import dead_letters
from sunsieve.operators.detection import THRESHOLD_COLUMNS, detect, with_thresholds
from sunsieve.operators.rules import (
    DEFAULT_THRESHOLDS,
    NO_ANOMALY,
    build_rules,
    relative_deviation_sql,
)
from sunsieve.operators.windows import WINDOW_KEY, Windowing, with_window_key
from sunsieve.schemas import METRICS, SCORES
from sunsieve.sinks.table import TableLayout, Table
from sunsieve.streaming import windows
from sunsieve.streaming.job import ROW_COUNTER, TOO_LATE_COUNTER, MicroBatch, StreamJob
from sunsieve.streaming.telemetry import append_dead_letters
from sunsieve.workspace import cached


def window_layout(start: str = "slot_start", **columns: str) -> TableLayout:
    """Build the layout of a table with one or more rows per plant and window."""
    all_columns = {"plant_id": "string", start: "timestamp", **columns}
    return TableLayout(all_columns, "window_date", start, ("plant_id",))


def _append_batch(table: Table, batch: MicroBatch) -> None:
    table.append(batch.rows, batch.load_id, batch.counts[ROW_COUNTER])


FINAL_WINDOWS = window_layout(**METRICS, late_count="bigint")


def store_final_windows(
    job: StreamJob,
    readings: DataFrame,
    table: Table,
    windowing: Windowing = Windowing(),
) -> None:
    """Append each window once, after its allowed lateness has elapsed."""
    finalized_df = windows.final_windows(job, readings, windowing)
    job.for_each_batch("windows", finalized_df, partial(_append_batch, table))


PANES = window_layout(pane_index="int", timing="string", **METRICS)


def store_panes(
    job: StreamJob,
    readings: DataFrame,
    table: Table,
    windowing: Windowing = Windowing(),
) -> None:
    """Append each early, on-time and late pane once, as soon as it closes."""
    finalize_panes = windows.pane_cutter(job, windowing)
    job.for_each_batch(
        "panes",
        with_window_key(readings.select(*windows.WINDOW_INPUT_COLUMNS), windowing.size),
        lambda batch: table.append(finalize_panes(batch, batch.rows), batch.load_id),
        clocked_by="publish_ts",
        counted={TOO_LATE_COUNTER: windows.too_late(windowing)},
    )


SLIDING_ANOMALIES = window_layout(
    "frame_start",
    avg_ghi="double",
    avg_power_mw="double",
    avg_module_temp_c="double",
    reading_count="bigint",
    **SCORES,
)


def store_sliding_anomalies(
    job: StreamJob,
    readings: DataFrame,
    table: Table,
    slide: timedelta = 5 * MINUTE,
    windowing: Windowing = Windowing(),
) -> None:
    """Append anomalous sliding windows, which catch faults that span tumbling window boundaries."""

    def process_batch(batch: MicroBatch) -> None:
        table.append(
            detect(batch.rows).filter(F.col("anomaly_type") != NO_ANOMALY),
            batch.load_id,
        )

    job.for_each_batch(
        "frames",
        windows.sliding_windows(job, readings, slide, windowing),
        process_batch,
    )


FORECAST_DEVIATIONS = window_layout(
    avg_power_mw="double",
    forecast_id="bigint",
    forecast_power_mw="double",
    deviation="double",
    inverter_failure="boolean",
)


def store_forecast_deviations(
    job: StreamJob,
    readings: DataFrame,
    forecasts: DataFrame,
    table: Table,
    threshold: float = DEFAULT_THRESHOLDS["inverter_failure"],
    windowing: Windowing = Windowing(),
) -> None:
    """Compare each finalized window with the latest valid forecast issued before the window end.

    The streams are unioned into one aggregation, so the state holds one row per open window; a
    stream-stream join would retain every forecast. The job's watermark follows the slower stream.
    """
    keyed_df = with_window_key(
        job.watermarked(readings.select(*windows.WINDOW_INPUT_COLUMNS)), windowing.size
    )
    valid_forecasts_df = (
        job.watermarked(forecasts, "issued_at")
        .filter(finite_or_null("forecast_power_mw").isNotNull())
        .filter(F.col("issued_at") < windowing.end())
        .select(
            *WINDOW_KEY,
            windowing.expiry().alias("expiry"),
            F.expr(
                "struct(unix_micros(issued_at), forecast_id, forecast_power_mw) AS forecast"
            ),
        )
    )
    combined_df = windows.drop_expired_readings(
        job, keyed_df, windowing, "slot_start"
    ).unionByName(valid_forecasts_df, allowMissingColumns=True)
    deviations_df = (
        windows.aggregate_until_expiry(
            combined_df, WINDOW_KEY, F.max("forecast").alias("forecast")
        )
        .filter("reading_count > 0")
        .select(
            *WINDOW_KEY,
            "avg_power_mw",
            "forecast.forecast_id",
            "forecast.forecast_power_mw",
        )
        .withColumn("deviation", F.expr(relative_deviation_sql("forecast_power_mw")))
        .withColumn(
            "inverter_failure", F.coalesce(F.col("deviation") > threshold, F.lit(False))
        )
    )
    job.for_each_batch("compared", deviations_df, partial(_append_batch, table))


RULE_OUTCOMES = window_layout(
    **dict.fromkeys(THRESHOLD_COLUMNS.values(), "double"),
    failed="boolean",
    anomaly_type="string",
    anomaly_score="double",
)


def store_with_changing_rules(
    job: StreamJob,
    readings: DataFrame,
    load_settings: Callable[[], DataFrame],
    table: Table,
    dead_letter_table: Table,
    windowing: Windowing = Windowing(),
) -> None:
    """Score finalized windows with the per-plant thresholds in effect for each window.

    Settings are reloaded for every micro-batch, so changes apply without a restart. A window
    that cannot be scored is marked as failed and also written to the dead-letter table.
    """
    rules = build_rules(THRESHOLD_COLUMNS)

    def process_batch(batch: MicroBatch) -> None:
        enriched_df = with_thresholds(batch.rows, load_settings(), windowing.size)
        with cached(detect(enriched_df, rules=rules)) as scored_df:
            table.append(
                scored_df.withColumn("failed", F.isnotnull("failure")), batch.load_id
            )
            dead_letters_df = dead_letters.from_failed_windows(
                scored_df, dead_letters.DETECT_STEP
            )
            append_dead_letters(
                dead_letter_table,
                dead_letters_df,
                batch,
                "windows",
                batch.counts[ROW_COUNTER],
            )

    job.for_each_batch(
        "scored", windows.final_windows(job, readings, windowing), process_batch
    )
