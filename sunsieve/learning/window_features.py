"""Compute features that measure each window's deviation from its plant's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.operators.prediction import DAYLIGHT_GHI, expected_power
from sunsieve.operators.windows import window_metrics

# All are near 0 in a normal window. The 0.05 MW offset stabilises ratios around dawn and dusk.
DEVIATIONS = {
    "yield_gap": "ln((avg_power_mw / usual_yield + 0.05) / (expected_mw + 0.05))",
    "heat_gap": "(avg_module_temp_c - avg_ambient_temp_c - usual_heating * avg_ghi) / 50",
    "voltage_gap": "if(avg_power_mw > 0, coalesce(avg_dc_voltage - usual_voltage, 0) / 500, 0)",
    "power_swing": "(max_power_mw - min_power_mw) / (max_power_mw + usual_yield)",
}
# Fallback for plants without daytime windows: the default formula and a 30 C rise in full sun.
_DEFAULT_BASELINE = {"usual_yield": 1.0, "usual_heating": 0.03}


def compute_window_features(readings: DataFrame) -> DataFrame:
    """Compute window metrics plus mean ambient temperature, mean DC voltage and expected power."""
    windows = window_metrics(
        readings,
        F.avg("ambient_temp_c").alias("avg_ambient_temp_c"),
        F.avg("dc_voltage").alias("avg_dc_voltage"),
    )
    return windows.withColumn("expected_mw", expected_power())


def plant_baselines(windows: DataFrame) -> DataFrame:
    """Compute plant medians over daytime windows with output. Faults are too rare to skew them."""
    return (
        windows.filter(f"avg_ghi >= {DAYLIGHT_GHI} AND avg_power_mw > 0")
        .groupBy("plant_id")
        .agg(
            F.expr("median(avg_power_mw / expected_mw) AS usual_yield"),
            F.expr(
                "median((avg_module_temp_c - avg_ambient_temp_c) / avg_ghi) AS usual_heating"
            ),
            F.expr("median(avg_dc_voltage) AS usual_voltage"),
        )
    )


def with_deviations(windows: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the :data:`DEVIATIONS`, rounded to four decimals to remove summation-order noise."""
    return (
        windows.join(baselines, "plant_id", "left")
        .fillna(_DEFAULT_BASELINE)
        .withColumns(
            {
                name: F.expr(f"rint(1e4 * {expr}) / 1e4")
                for name, expr in DEVIATIONS.items()
            }
        )
    )
