"""Per-plant metrics over event-time windows.

Readings are first reduced to *partial aggregates*: counts, minima, maxima and exact sums. Merging
them is associative and commutative, so Spark can combine them before the shuffle, sliding windows
can share work, and streams need only a few numbers of state per open window.
:func:`finalize_metrics` converts them to metrics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunsieve.functions import rounding
from sunsieve.functions.times import MINUTE, SLOT, floor_to, to_micros, shift_time
from sunsieve.schemas import METRICS

WINDOW_KEY = ["plant_id", "slot_start"]
UNKNOWN_PLANT = "unknown"

# Mean metric -> (source column, decimal places).
MEAN_METRICS = {
    "avg_ghi": ("lmd_ghi", 2),
    "avg_power_mw": ("power_mw", 4),
    "avg_module_temp_c": ("module_temp_c", 1),
}
POWER_DECIMALS = 4
MEASURES = [measure for measure, _ in MEAN_METRICS.values()]

# Partial column -> (aggregate function that builds and merges it, expression for one reading).
_PARTIAL_AGG_SPECS = {
    "window_start": ("min", "event_ts"),
    "window_end": ("max", "event_ts"),
    "max_power_mw": ("max", "power_mw"),
    "min_power_mw": ("min", "power_mw"),
    "reading_count": ("sum", "bigint(event_ts IS NOT NULL)"),
    **{
        f"{measure}_units": ("sum", rounding.to_fixed_point(measure))
        for measure in MEASURES
    },
    **{
        f"{measure}_remainder": ("sum", rounding.fixed_point_remainder(measure))
        for measure in MEASURES
    },
}
PARTIAL_COLUMNS = list(_PARTIAL_AGG_SPECS)
SINGLE_READING_PARTIAL_EXPRS = [
    f"{expr} AS {name}" for name, (_, expr) in _PARTIAL_AGG_SPECS.items()
]


@dataclass(frozen=True)
class Windowing:
    """Windowing configuration for a stream.

    A window of ``size`` accepts readings until ``lateness`` after its end. While open, it emits
    new data at most once per ``firing_period``.
    """

    size: timedelta = SLOT
    lateness: timedelta = 5 * MINUTE
    firing_period: timedelta = MINUTE

    def __post_init__(self) -> None:
        if min(self.size, self.firing_period) <= timedelta(
            0
        ) or self.lateness < timedelta(0):
            raise ValueError(
                f"periods must be positive and lateness not negative: {self}"
            )

    def end(self, start_col: str = "slot_start") -> Column:
        """Return the end of the window in event time."""
        return shift_time(start_col, self.size)

    def expiry(self, start_col: str = "slot_start") -> Column:
        """Return the earliest publish time at which a reading is too late for the window."""
        return shift_time(start_col, self.size + self.lateness)


def with_window_key(readings_df: DataFrame, size: timedelta = SLOT) -> DataFrame:
    """Add each reading's window key: its plant and the start of its epoch-aligned slot."""
    plant_id = F.expr(f"if(plant_id <> '', plant_id, '{UNKNOWN_PLANT}')")
    return readings_df.withColumns(
        {"plant_id": plant_id, "slot_start": floor_to("event_ts", size)}
    )


def partial_aggregates() -> list[Column]:
    """Return the expressions that reduce readings to a partial aggregate."""
    return [
        F.expr(f"{agg_fn}({expr}) AS {name}")
        for name, (agg_fn, expr) in _PARTIAL_AGG_SPECS.items()
    ]


def partial_merge_aggregates() -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    return [
        F.expr(f"{agg_fn}({name}) AS {name}")
        for name, (agg_fn, _) in _PARTIAL_AGG_SPECS.items()
    ]


def finalize_metrics(partials_df: DataFrame) -> DataFrame:
    """Replace the partial aggregates with rounded metrics, placed after the other columns."""
    metric_exprs = {
        name: rounding.mean(
            f"{measure}_units", f"{measure}_remainder", "reading_count", decimals
        )
        for name, (measure, decimals) in MEAN_METRICS.items()
    }
    for name in ("max_power_mw", "min_power_mw"):
        metric_exprs[name] = f"bround({name}, {POWER_DECIMALS})"
    return partials_df.selectExpr(
        f"* EXCEPT ({', '.join(PARTIAL_COLUMNS)})",
        *(f"{metric_exprs.get(name, name)} AS {name}" for name in METRICS),
    )


def window_metrics(
    readings_df: DataFrame, *extra_aggs: Column, size: timedelta = SLOT
) -> DataFrame:
    """Compute metrics and any ``extra_aggs`` per plant and tumbling window."""
    grouped = with_window_key(readings_df, size).groupBy(*WINDOW_KEY)
    return finalize_metrics(grouped.agg(*partial_aggregates(), *extra_aggs))


def sliding_window_metrics(
    readings_df: DataFrame, size: timedelta = SLOT, slide: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute metrics per plant and sliding window; windows of ``size`` start every ``slide``.

    Readings are pre-aggregated once into slices that never cross a window boundary, so only the
    slices are replicated across overlapping windows.
    """
    slice_size = timedelta(microseconds=math.gcd(to_micros(size), to_micros(slide)))
    slices_df = (
        with_window_key(readings_df, slice_size)
        .groupBy(*WINDOW_KEY)
        .agg(*partial_aggregates())
    )
    exploded_df = explode_sliding_frames(slices_df, "slot_start", size, slide)
    return finalize_metrics(
        exploded_df.groupBy("plant_id", "frame_start").agg(*partial_merge_aggregates())
    )


def explode_sliding_frames(
    df: DataFrame, time_col: str, size: timedelta, slide: timedelta
) -> DataFrame:
    """Repeat each row for every sliding window containing ``time_col``, adding ``frame_start``."""
    frame_starts = [
        floor_to(time_col, slide, -i * slide) for i in range(math.ceil(size / slide))
    ]
    exploded_df = df.withColumn("frame_start", F.explode(F.array(*frame_starts)))
    return (
        exploded_df.filter(F.col(time_col) < shift_time("frame_start", size))
        if size % slide
        else exploded_df
    )


def deduplicate_panes(telemetry_df: DataFrame) -> DataFrame:
    """Deduplicate stored panes and add ``slot_start``.

    Rows with the same ``event_id`` are duplicates. Including the other string columns in the key
    does not change the result, but lets Spark use hash aggregation instead of sort aggregation.
    """
    deduplicated_df = telemetry_df.dropDuplicates(
        ["event_id", "plant_id", "anomaly_type"]
    )
    return deduplicated_df.withColumn("slot_start", floor_to("window_start", SLOT))


def merge_panes(telemetry_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge stored panes into one row per plant and slot, weighting means by reading count.

    Panes are deduplicated first. Results are not rounded.
    """
    total_count_sql = "sum(reading_count)"
    metric_exprs = {
        "window_start": "min(window_start)",
        "window_end": "max(window_end)",
        "max_power_mw": "max(max_power_mw)",
        "min_power_mw": "min(min_power_mw)",
        "reading_count": total_count_sql,
    }
    for name in MEAN_METRICS:
        # Skip weighting when all means are equal: multiplying and dividing by the count could
        # introduce floating-point error into a single pane's mean.
        weighted_mean_sql = f"sum({name} * reading_count) / {total_count_sql}"
        metric_exprs[name] = (
            f"if(min({name}) = max({name}), min({name}), {weighted_mean_sql})"
        )
    return (
        deduplicate_panes(telemetry_df)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.expr("count(*) AS pane_count"),
            *(F.expr(f"{metric_exprs[name]} AS {name}") for name in METRICS),
            *extra_aggs,
        )
    )
