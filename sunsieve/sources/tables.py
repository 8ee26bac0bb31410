"""Readers for the input tables, each stored as a Parquet file or directory under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunsieve.schemas import INPUT_TABLES
from sunsieve.sources.feeds import ParquetFeed


def get_table_source(data_dir: str, name: str) -> ParquetFeed:
    """Return a source for reading table ``name`` as a batch or replaying it as a stream."""
    return ParquetFeed(f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return get_table_source(data_dir, name).read(spark)
