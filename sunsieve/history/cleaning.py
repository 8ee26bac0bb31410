"""Cleaning steps for aligned station history.

Each step takes and returns one row per station and grid time. Windows partitioned only by station
are safe here, because the grid limits each station to 96 rows per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.numbers import array_median
from sunsieve.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SLOT,
    hours_into_day,
    to_micros,
    period_number,
)
from sunsieve.history.grid import GRID_KEY, POWER, zero_nights

# Out-of-range values are sensor faults. Irradiance sensors read slightly below 0 at night.
VALID_RANGES = {
    "nwp_ghi": (0, 1500),
    "lmd_ghi": (-50, 1500),
    "ambient_temp_c": (-50, 65),
    "wind_speed_ms": (0, 100),
}
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
_SPIKE_MARGIN_MW = 0.000001


def blank_impossible_values(grid: DataFrame) -> DataFrame:
    """Set weather values outside their physically possible range to null."""
    return grid.withColumns(
        {
            name: F.when(F.col(name).between(low, high), F.col(name))
            for name, (low, high) in VALID_RANGES.items()
        }
    )


def clip_negative_power(grid: DataFrame) -> DataFrame:
    """Clip negative power (an idle inverter's own consumption) to 0."""
    return grid.withColumn(POWER, F.expr(f"if({POWER} < 0, 0, {POWER})"))


def blank_frozen_values(grid: DataFrame, repeats: int = 4) -> DataFrame:
    """Set daytime irradiance and power to null when both match the previous ``repeats`` rows."""
    station_window = Window.partitionBy("station_id").orderBy("grid_time")
    values = F.struct("lmd_ghi", POWER)
    is_frozen = reduce(
        lambda acc, offset: acc
        & (F.lag(values, offset).over(station_window) == values),
        range(1, repeats + 1),
        F.col("lmd_ghi") > 0,
    )
    masked_cols = {
        name: F.expr(f"if(frozen, NULL, {name})") for name in ("lmd_ghi", POWER)
    }
    return grid.withColumn("frozen", is_frozen).withColumns(masked_cols).drop("frozen")


def with_spike_flags(
    grid: DataFrame, half_window: timedelta = 45 * MINUTE, num_sigmas: float = 3
) -> DataFrame:
    """Add ``is_spike`` and ``filtered_power_mw`` using a centred Hampel filter on power."""
    slots = half_window // SLOT
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy(period_number("grid_time", SLOT))
        .rangeBetween(-slots, slots)
    )
    threshold = num_sigmas * MAD_TO_SIGMA * array_median("distances") + _SPIKE_MARGIN_MW
    return (
        grid.withColumn(
            "nearby",
            F.when(F.isnotnull(POWER), F.collect_list(POWER).over(rolling_window)),
        )
        .withColumn("median", array_median("nearby"))
        .withColumn(
            "distances", F.expr("transform(nearby, power -> abs(power - median))")
        )
        .withColumn(
            "is_spike",
            F.coalesce(F.expr(f"abs({POWER} - median)") > threshold, F.lit(False)),
        )
        .withColumn("filtered_power_mw", F.expr(f"if(is_spike, median, {POWER})"))
        .drop("nearby", "median", "distances")
    )


def replace_spikes(grid: DataFrame) -> DataFrame:
    """Replace power spikes with the rolling median and set ``is_spike``. Night rows stay at 0."""
    return (
        with_spike_flags(grid)
        .withColumn("is_spike", F.expr("is_spike AND lmd_ghi IS DISTINCT FROM 0"))
        .withColumn(POWER, F.expr(f"if(is_spike, filtered_power_mw, {POWER})"))
        .drop("filtered_power_mw")
    )


def fill_gaps(grid: DataFrame, longest: timedelta = 2 * HOUR) -> DataFrame:
    """Insert each station's missing grid times and linearly interpolate power across short gaps.

    ``origin`` is ``measured`` for observed power, ``filled`` if the surrounding measurements are
    at most ``longest`` apart, and ``missing`` otherwise.
    """
    asc_window = Window.partitionBy("station_id").orderBy("slot")
    desc_window = Window.partitionBy("station_id").orderBy(F.desc("slot"))
    last_measured = F.last(
        F.expr(f"nvl2({POWER}, struct(slot, {POWER} AS power), NULL)"), True
    )
    # Explode each row into itself plus the missing grid times before the next row. Generate them
    # in one-day chunks, because a bad clock can leave a gap of decades.
    dense_grid = (
        grid.withColumn("slot", period_number("grid_time", SLOT))
        .withColumns(
            {
                "before": last_measured.over(asc_window),
                "after": last_measured.over(
                    desc_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "absent": F.zeroifnull(
                    F.lead("slot").over(asc_window) - F.col("slot") - 1
                ),
            }
        )
        .selectExpr("*", f"explode(sequence(0, absent, {DAY // SLOT})) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {DAY // SLOT - 1}, absent))) step",
        )
    )
    fraction_expr = "(slot + step - before.slot) / (after.slot - before.slot)"
    origin_expr = f"""
        CASE WHEN before.slot = slot + step THEN 'measured'
             WHEN after.slot - before.slot <= {longest // SLOT} THEN 'filled'
             ELSE 'missing'
        END"""
    power_expr = f"""
        CASE origin WHEN 'measured' THEN before.power
                    WHEN 'filled' THEN before.power + (after.power - before.power) * {fraction_expr}
        END"""
    other_cols = [name for name in grid.columns if name not in (*GRID_KEY, POWER)]
    return dense_grid.withColumn("origin", F.expr(origin_expr)).selectExpr(
        "station_id",
        f"timestamp_micros((slot + step) * {to_micros(SLOT)}) AS grid_time",
        *(f"if(step = 0, {name}, NULL) AS {name}" for name in other_cols),
        f"{power_expr} AS {POWER}",
        "origin",
    )


def impute_weather(grid: DataFrame) -> DataFrame:
    """Impute missing weather values with the station's hour-of-day mean, where available.

    ``ghi_imputed`` flags imputed irradiance and ``weather_imputed`` flags any imputed value. An
    imputed irradiance of 0 implies night, so missing power is set to 0 with origin ``filled``. If
    positive power contradicts that, irradiance stays null.
    """
    hour_window = Window.partitionBy("station_id", F.floor(hours_into_day("grid_time")))
    fill_cols = {
        f"{name}_fill": F.when(F.isnull(name), F.avg(name).over(hour_window))
        for name in VALID_RANGES
    }
    is_inconsistent, is_night = (
        f"lmd_ghi_fill = 0 AND {POWER} {predicate}" for predicate in ("> 0", "IS NULL")
    )
    return (
        grid.withColumns(fill_cols)
        .withColumn(
            "lmd_ghi_fill", F.expr(f"if({is_inconsistent}, NULL, lmd_ghi_fill)")
        )
        .withColumns(
            {
                **{name: F.coalesce(name, f"{name}_fill") for name in VALID_RANGES},
                POWER: F.expr(f"if({is_night}, 0, {POWER})"),
                "origin": F.expr(f"if({is_night}, 'filled', origin)"),
                "ghi_imputed": F.isnotnull("lmd_ghi_fill"),
                "weather_imputed": F.coalesce(*fill_cols).isNotNull(),
            }
        )
        .drop(*fill_cols)
    )


CLEANING_STEPS = (
    blank_impossible_values,
    zero_nights,
    clip_negative_power,
    blank_frozen_values,
    replace_spikes,
    fill_gaps,
    impute_weather,
)


def clean(
    grid: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]] = CLEANING_STEPS
) -> DataFrame:
    """Apply the cleaning steps in order. They share a single shuffle by station."""
    return reduce(DataFrame.transform, steps, grid)


def cleaning_report(grid: DataFrame) -> DataFrame:
    """Summarise :func:`clean` per station, with irradiance-power correlation before and after."""
    raw_grid = grid.selectExpr("*", "lmd_ghi AS raw_ghi", f"{POWER} AS raw_power")

    def correlation_expr(x: str, y: str) -> str:
        return f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"

    return (
        clean(raw_grid)
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS slot_count"),
            F.expr("count_if(is_spike) AS spike_count"),
            F.expr("count_if(origin = 'filled') AS filled_count"),
            F.expr("count_if(origin = 'missing') AS missing_count"),
            F.expr(f"{correlation_expr('raw_ghi', 'raw_power')} AS correlation_before"),
            F.expr(
                f"{correlation_expr('if(ghi_imputed, NULL, lmd_ghi)', POWER)} AS correlation_after"
            ),
        )
    )
