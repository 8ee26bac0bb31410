"""Fit a per-plant power model on archived readings for use in the telemetry job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve.learning.store import load_model
from sunsieve.operators.prediction import (
    DAYLIGHT_GHI,
    RATED_TEMP_C,
    PowerModel,
    expected_power,
)
from sunsieve.operators.windows import window_metrics
from sunsieve.workspace import checkpoint_dataframe

MIN_WINDOWS = 4
# Windows that deviate from the plant's median yield by this fraction or more are treated as faults.
_NORMAL_RELATIVE_TOLERANCE = 0.15
# Ridge penalty in squared degrees C. Shrinks the heat slope of plants with low temperature variance.
_HEAT_RIDGE = 500
_EXCESS_TEMP_EXPR = f"greatest(avg_module_temp_c - {RATED_TEMP_C}, 0)"


def fit_plant_power(readings: DataFrame) -> DataFrame:
    """Regress each plant's power, relative to the default formula, on excess module temperature.

    The row with a null ``plant_id`` holds the fleet medians, the fallback for unknown plants.
    """
    daytime_windows = (
        window_metrics(readings)
        .filter(F.col("avg_ghi") >= DAYLIGHT_GHI)
        .withColumns(
            {
                "ratio": F.col("avg_power_mw") / expected_power(),
                "heat": F.expr(_EXCESS_TEMP_EXPR),
            }
        )
        .withColumn("usual", F.expr("median(ratio) OVER (PARTITION BY plant_id)"))
    )
    slope_expr = f"regr_sxy(ratio, heat) / (regr_sxx(ratio, heat) + {_HEAT_RIDGE})"
    plant_params = checkpoint_dataframe(
        daytime_windows.filter(
            f"abs(ratio - usual) < {_NORMAL_RELATIVE_TOLERANCE} * usual"
        )
        .groupBy("plant_id")
        .agg(
            F.expr(f"avg(ratio) - {slope_expr} * avg(heat) AS yield"),
            F.expr(f"{slope_expr} AS heat_slope"),
            F.expr("count(*) AS windows"),
        )
        .filter(F.col("windows") >= MIN_WINDOWS)
        .drop("windows")
    )
    fleet_params = plant_params.selectExpr(
        "string(NULL) AS plant_id",
        "coalesce(percentile_approx(yield, 0.5), 1) AS yield",
        "coalesce(percentile_approx(heat_slope, 0.5), 0) AS heat_slope",
    )
    return plant_params.union(fleet_params)


def load_plant_power(spark: SparkSession, path: str) -> PowerModel:
    """Load a power model from the :func:`fit_plant_power` parameters saved at ``path``."""
    params = load_model(spark, path)
    _, fleet_yield, fleet_slope = params.filter("plant_id IS NULL").first()
    predicted_power = F.greatest(
        expected_power() * F.expr(f"yield + heat_slope * {_EXCESS_TEMP_EXPR}"), F.lit(0)
    )

    def predict(windows: DataFrame) -> DataFrame:
        return (
            windows.join(params, "plant_id", "left")
            .fillna({"yield": fleet_yield, "heat_slope": fleet_slope})
            .withColumn("predicted_power_mw", predicted_power)
            .drop("yield", "heat_slope")
        )

    return predict
