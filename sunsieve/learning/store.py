"""Save and load models stored as parameter tables, with one row per station or plant."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def save_model(model: DataFrame, path: str) -> None:
    """Write the parameters to a new directory. An existing model is never overwritten."""
    model.write.parquet(path)
    log.info("model saved", extra={"path": path})


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load the parameters written by :func:`save_model`."""
    return spark.read.parquet(path)
