"""Spark session setup and default configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code for reuse across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    ``settings`` take highest precedence, and cluster settings override ``DEFAULT_CONFIG``.
    """
    builder = SparkSession.builder.appName("sunsieve").config(map=STARTUP_CONFIG)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
