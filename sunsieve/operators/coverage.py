"""Match readings and windows to the fault reports that cover them, without a many-to-many join.

A report covers the half-open interval ``[started_at, ended_at)``, and is open-ended if ``ended_at``
is null. It covers a window if it covers the midpoint of the window's slot.

Joining on the plant alone would produce the cross product of a hot plant's rows and reports. These
functions sweep along the time axis instead, so their cost scales with the sum of the input sizes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.times import DAY, MICROSECOND, SLOT, period_number
from sunsieve.operators.ordered import preceding_rows_window

OPEN_END_SENTINEL = 2**62

# Radix and digit count for slot numbers, enough for 30,000 years in either direction.
_BASE, _DIGITS = 32, 6


def with_slot_range(reports: DataFrame) -> DataFrame:
    """Add the half-open range of slots each report covers, ``[first_slot, end_slot)``."""
    midpoint_offset = SLOT / 2 - MICROSECOND
    first_slot = period_number("started_at", SLOT, midpoint_offset)
    end_slot = period_number("ended_at", SLOT, midpoint_offset)
    return reports.withColumns(
        {
            "first_slot": first_slot,
            "end_slot": F.coalesce(end_slot, F.lit(_BASE**_DIGITS)),
        }
    )


def filter_uncovered_rows(
    df: DataFrame, reports: DataFrame, time_col: str
) -> DataFrame:
    """Return the rows whose ``time_col`` is not covered by any report for their plant.

    Each row joins to a single array of the disjoint intervals for its plant and day. Open-ended
    intervals cannot be exploded by day, so they are joined by plant alone.
    """
    intervals = _merge_overlapping_intervals(reports)
    open_ended = intervals.filter(f"until = {OPEN_END_SENTINEL}").selectExpr(
        "plant_id", "since AS _endless"
    )
    first_day, last_day = (
        period_number(f"timestamp_micros({bound})", DAY)
        for bound in ("since", "until - 1")
    )
    daily_intervals = (
        intervals.filter(f"until < {OPEN_END_SENTINEL}")
        .withColumn("_day", F.explode(F.sequence(first_day, last_day)))
        .groupBy("plant_id", "_day")
        .agg(F.collect_list(F.struct("since", "until")).alias("_spans"))
    )
    micros = f"unix_micros({time_col})"
    is_covered = f"_endless <= {micros} OR exists(_spans, it -> it.since <= {micros} AND {micros} < it.until)"
    return (
        df.withColumn("_day", period_number(time_col, DAY))
        .join(daily_intervals, ["plant_id", "_day"], "left")
        .join(open_ended, "plant_id", "left")
        .filter(f"({is_covered}) IS NOT TRUE")
        .select(*df.columns)
    )


def _merge_overlapping_intervals(reports: DataFrame) -> DataFrame:
    """Merge each plant's overlapping reports into ``[since, until)`` intervals in microseconds."""
    plant_window = Window.partitionBy("plant_id").orderBy("since")
    previous_max_end = F.max("until").over(
        preceding_rows_window(["plant_id"], ["since"])
    )
    return (
        reports.groupBy("plant_id", F.unix_micros("started_at").alias("since"))
        .agg(
            F.expr(
                f"max(coalesce(unix_micros(ended_at), {OPEN_END_SENTINEL})) AS until"
            )
        )
        .filter("since < until")
        .withColumn("after_gap", previous_max_end < F.col("since"))
        .withColumn("span", F.count_if("after_gap").over(plant_window))
        .groupBy("plant_id", "span")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )


def with_coverage_flags(
    windows: DataFrame, reports: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Add a column per flag that is true if a report matching its predicate covers the window."""
    report_starts = (
        with_slot_range(reports)
        .groupBy("plant_id", F.col("first_slot").alias("_slot"))
        .agg(
            *(
                F.expr(f"max(if({predicate}, end_slot, NULL)) AS {flag}")
                for flag, predicate in flags.items()
            )
        )
    )
    running_window = Window.partitionBy("plant_id").orderBy("_slot")
    return (
        windows.withColumn("_slot", period_number("slot_start", SLOT))
        .unionByName(report_starts, allowMissingColumns=True)
        .withColumns({flag: F.max(flag).over(running_window) for flag in flags})
        .filter("slot_start IS NOT NULL")
        .selectExpr(
            *windows.columns, *(f"({flag} > _slot) IS TRUE AS {flag}" for flag in flags)
        )
    )


def with_first_report_fault_type(windows: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the ``fault_type`` of the covering report with the smallest id, or null if there is none.

    A sweep does not work here because a running minimum cannot be retracted when a report ends.
    Instead, as in a segment tree, slots are grouped into aligned spans of 1, 32, 1024 and so on.
    Each report is exploded into a few spans that make up its range, and each window joins to the
    one span per width that contains it.
    """
    widths = f"array({', '.join(f'{_BASE**level}L' for level in range(_DIGITS))})"
    boundary_spans = f"""array_union(
        sequence(low, least(low + {_BASE} - 1, high)),
        sequence(greatest(high - {_BASE} + 1, low), high))"""
    spans = (
        with_slot_range(reports)
        .selectExpr("*", f"explode({widths}) AS width")
        .selectExpr(
            "*",
            "ceil(first_slot / width) AS low",
            "floor(end_slot / width) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr("*", f"explode({boundary_spans}) AS span")
        .groupBy("plant_id", "width", "span")
        .agg(F.min("report_id").alias("report_id"))
    )
    first_reports = (
        windows.select(
            "plant_id", "slot_start", F.explode(F.expr(widths)).alias("width")
        )
        .withColumn("span", F.floor(period_number("slot_start", SLOT) / F.col("width")))
        .join(spans, ["plant_id", "width", "span"])
        .groupBy("plant_id", "slot_start")
        .agg(F.min("report_id").alias("report_id"))
        .join(reports.select("report_id", "fault_type"), "report_id")
    )
    return windows.join(
        first_reports.drop("report_id"), ["plant_id", "slot_start"], "left"
    )
