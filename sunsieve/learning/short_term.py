"""Forecast each station's power an hour ahead from its recent history and the weather forecast.

As in :mod:`sunsieve.learning.station_power`, the model is a table with one row per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.numbers import clamp
from sunsieve.functions.times import HOUR, SLOT, hours_into_day, period_number
from sunsieve.history.grid import POWER
from sunsieve.operators.regression import fit_robust_linear, linear_prediction

HORIZON = HOUR

# "_then" columns are lagged by one horizon. Only the weather forecast is known for the target time.
_FEATURE_EXPRS = {
    "trend": "output_then * brightening",
    "forecast": "expected",
    "forecast_then": "expected_then * is_lit",
    "persistence": "output_then * is_lit",
    "light_then": "coalesce(sun_then, expected_then) * is_lit",
    "clearness": "expected * least(coalesce((sun_then + 0.05) / (expected_then + 0.05), 1), 2)",
    "morning": "output_then * sin(day_angle)",
    "noon": "output_then * cos(day_angle)",
}
_RIDGE = 0.05
_TOLERANCE = 0.05


def build_forecast_examples(grid: DataFrame) -> DataFrame:
    """Build lagged features for rows with known power at the target time and a horizon earlier."""
    lag_slots = HORIZON // SLOT
    station_window = Window.partitionBy("station_id").orderBy(
        period_number("grid_time", SLOT)
    )
    lag_window = station_window.rangeBetween(-lag_slots, -lag_slots)
    latest_forecast = F.last(clamp("nwp_ghi / 1000", 0, 1.5), ignorenulls=True)
    current_forecast = latest_forecast.over(station_window.rangeBetween(-lag_slots, 0))
    lagged_forecast = latest_forecast.over(
        station_window.rangeBetween(-2 * lag_slots, -lag_slots)
    )
    return (
        grid.select(
            "station_id",
            "grid_time",
            F.col(POWER).alias("actual_mw"),
            F.max(POWER).over(lag_window).alias("persistence_mw"),
            F.max(clamp("lmd_ghi / 1000", 0, 1.5)).over(lag_window).alias("sun_then"),
            F.coalesce(current_forecast, lagged_forecast, F.lit(0)).alias("expected"),
            F.coalesce(lagged_forecast, current_forecast, F.lit(0)).alias(
                "expected_then"
            ),
            F.coalesce(F.signum(current_forecast), F.lit(1)).alias("is_lit"),
            F.radians(hours_into_day("grid_time") * 15).alias("day_angle"),
        )
        .dropna(subset=["actual_mw", "persistence_mw"])
        .withColumn(
            "brightening",
            F.expr("least((expected + 0.05) / (expected_then + 0.05), 4)"),
        )
    )


def fit_forecast_model(examples: DataFrame) -> DataFrame:
    """Fit a robust linear model per station, with ``scale`` set to twice its mean positive power."""
    mean_positive_power = F.avg(F.expr("if(actual_mw > 0, actual_mw, NULL)"))
    scale = F.coalesce(
        2 * mean_positive_power.over(Window.partitionBy("station_id")), F.lit(1)
    )
    scaled = _with_features(examples.withColumn("scale", scale))
    scaled = scaled.withColumn("target", clamp("actual_mw / scale", 0, 3))
    params = fit_robust_linear(
        scaled, "station_id", list(_FEATURE_EXPRS), "target", _RIDGE, _TOLERANCE
    )
    return params.join(
        scaled.groupBy("station_id").agg(F.max("scale").alias("scale")), "station_id"
    )


def forecast(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``forecast_mw``. Unknown stations use persistence scaled by the forecast irradiance."""
    model_prediction = F.col("scale") * linear_prediction(list(_FEATURE_EXPRS))
    predicted_power = F.coalesce(
        model_prediction, F.expr("persistence_mw * brightening")
    )
    features = _with_features(examples.join(model, "station_id", "left"))
    return features.withColumn("forecast_mw", F.greatest(predicted_power, F.lit(0)))


def _with_features(df: DataFrame) -> DataFrame:
    df = df.withColumn("output_then", clamp("persistence_mw / scale", 0, 1.5))
    return df.withColumns({name: F.expr(expr) for name, expr in _FEATURE_EXPRS.items()})
