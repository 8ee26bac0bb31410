"""Power models that predict a plant's expected output for each window.

A model is a function that takes a DataFrame of windows and adds ``predicted_power_mw``. It may
also add ``model_error`` with the reason a row failed; such rows become dead letters. A null
prediction without an error only prevents the inverter rule from firing.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunsieve.functions import literals
from sunsieve.schemas import METRICS

PowerModel = Callable[[DataFrame], DataFrame]

# Default parameters: MW per W/m^2, and fractional loss per degree C above rated module temperature.
POWER_FACTOR = 0.005
TEMP_COEFFICIENT = 0.004
RATED_TEMP_C = 25
# Minimum irradiance, in W/m^2, at which power is informative enough to evaluate or model a plant.
DAYLIGHT_GHI = 50


def expected_power(
    power_factor: float | str = POWER_FACTOR,
    temp_coefficient: float | str = TEMP_COEFFICIENT,
    ghi: str = "avg_ghi",
    temperature: str = "avg_module_temp_c",
) -> Column:
    """Compute power proportional to irradiance, derated for module temperature.

    ``power_factor`` and ``temp_coefficient`` may be numbers or column names.
    """
    factor, coefficient = map(
        literals.double_or_column, (power_factor, temp_coefficient)
    )
    excess_temp = f"greatest({temperature} - {RATED_TEMP_C}, 0)"
    return F.expr(
        f"greatest({ghi} * {factor} * (1 - {excess_temp} * {coefficient}), 0)"
    )


def default_model(windows: DataFrame) -> DataFrame:
    """Predict power using the default parameters for every plant."""
    return windows.withColumn("predicted_power_mw", expected_power())


def data_sheet_model(plants_df: DataFrame) -> PowerModel:
    """Build a model from per-plant parameters that sets ``model_error`` where they are missing."""
    plant_params_df = plants_df.selectExpr(
        "plant_id", "power_factor", "temp_coefficient", "true AS registered"
    )
    error = F.expr("""
        CASE WHEN registered IS NULL THEN 'the plant is not in the register'
             WHEN power_factor IS NULL THEN 'the plant has no power_factor'
             WHEN temp_coefficient IS NULL THEN 'the plant has no temp_coefficient'
        END""")
    power = F.when(error.isNull(), expected_power("power_factor", "temp_coefficient"))

    def predict(windows: DataFrame) -> DataFrame:
        return (
            windows.join(plant_params_df, "plant_id", "left")
            .withColumns({"predicted_power_mw": power, "model_error": error})
            .drop("power_factor", "temp_coefficient", "registered")
        )

    return predict


def python_model(predict_fn: Callable[[Any], float | None]) -> PowerModel:
    """Wrap a Python function as a model that runs on the executors in a pandas UDF.

    The function receives one window as a named tuple of ``plant_id`` and the metrics. If it raises
    or returns anything other than a finite number or ``None``, only that window fails.
    """

    def try_predict(window: Any) -> tuple[float | None, str | None]:
        try:
            power = predict_fn(window)
            if power is not None and not math.isfinite(power):
                raise ValueError(f"the model gave {power}")
            return (None if power is None else float(power)), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    @F.pandas_udf("predicted_power_mw double, model_error string")
    def predict_batch(batch: pd.DataFrame) -> pd.DataFrame:
        results = [
            try_predict(window)
            for window in batch.itertuples(index=False, name="Window")
        ]
        return pd.DataFrame(results, columns=["predicted_power_mw", "model_error"])

    def predict(windows: DataFrame) -> DataFrame:
        # Mark the UDF nondeterministic so a downstream filter on its result cannot re-evaluate it.
        result = predict_batch.asNondeterministic()(F.struct("plant_id", *METRICS))
        return windows.withColumn("_outcome", result).select(
            *windows.columns, "_outcome.*"
        )

    return predict
