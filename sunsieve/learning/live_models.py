"""Load a saved plant power model or sequence model for the telemetry job."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sunsieve.learning.plant_power import load_plant_power
from sunsieve.learning.sequence_model import LOOKBACK, SequenceModel
from sunsieve.learning.store import load_model
from sunsieve.schemas import PLANTS, to_ddl
from sunsieve.streaming.telemetry import Processing


def with_saved_model(
    spark: SparkSession,
    path: str,
    plants: DataFrame | None = None,
    config: Processing = Processing(),
) -> Processing:
    """Return a copy of ``config`` that uses the model saved at ``path``.

    The sequence model looks up each plant's size in ``plants``, falling back to the default size.
    """
    if "weights" not in load_model(spark, path).columns:
        return replace(config, model=load_plant_power(spark, path))
    plant_registry = (
        spark.createDataFrame([], to_ddl(PLANTS)) if plants is None else plants
    )
    model = SequenceModel.load(spark, path).for_plants(plant_registry)
    return replace(config, model=model, lookback=LOOKBACK)
