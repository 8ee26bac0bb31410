"""The history job: read logger CSV files, align and clean them, export them and load the table."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sunsieve import files, workspace
from sunsieve.history.cleaning import clean
from sunsieve.history.grid import HISTORY_GRID, align
from sunsieve.schemas import STATION_HISTORY, to_ddl
from sunsieve.sinks.table import Table
from sunsieve.sources.station_csv import read_station_csv

log = logging.getLogger(__name__)

_FLAGS = dict.fromkeys(("is_spike", "ghi_imputed", "weather_imputed"), "boolean")
CLEAN_HISTORY = replace(
    HISTORY_GRID, columns=HISTORY_GRID.columns | _FLAGS | {"origin": "string"}
)

_VALID_ROW_FILTER = (
    "bad_line IS NULL AND station_id IS NOT NULL AND date_time IS NOT NULL"
)
_COMPLETION_MARKER = "_COMPLETE"


def run_history_job(
    spark: SparkSession, csv_path: str, export_folder: str, table: Table
) -> str:
    """Read the CSV files under ``csv_path`` and pass them to :func:`load_history`."""
    return load_history(read_station_csv(spark, csv_path), export_folder, table)


def load_history(parsed_df: DataFrame, export_folder: str, table: Table) -> str:
    """Clean and export the parsed history, overwrite ``table`` and return the export path.

    The export contains ``clean``, as Zstandard Parquet, and ``rejected`` if any rows were invalid.
    It is named after a fingerprint of the input, so the same input is exported only once.
    """
    spark = parsed_df.sparkSession
    input_stats = Observation()
    invalid_count = F.expr(f"count_if(NOT ({_VALID_ROW_FILTER})) AS unusable")
    observed_df = parsed_df.observe(input_stats, _fingerprint(parsed_df), invalid_count)
    staged_df = workspace.stage_as_parquet(observed_df, "station-records")
    prefix = f"history-{input_stats.get['fingerprint']}"
    if markers := files.glob(spark, f"{export_folder}/{prefix}-*/{_COMPLETION_MARKER}"):
        path = markers[0].removesuffix(f"/{_COMPLETION_MARKER}")
    else:
        path = files.ManagedFolder(spark, export_folder, prefix).path
        output_stats = Observation()
        clean_df = clean(
            align(staged_df.filter(_VALID_ROW_FILTER).select(*STATION_HISTORY))
        )
        clean_df = clean_df.fillna({"record_count": 0, "is_spike": False})
        clean_df = clean_df.select(*CLEAN_HISTORY.columns).observe(
            output_stats, F.expr("count(*) rows")
        )
        clean_df.write.parquet(f"{path}/clean", compression="zstd")
        if input_stats.get["unusable"]:
            staged_df.filter(f"NOT ({_VALID_ROW_FILTER})").write.json(
                f"{path}/rejected"
            )
        files.write_new_file(
            spark, path, _COMPLETION_MARKER, str(output_stats.get["rows"])
        )

    table.replace(
        spark.read.schema(to_ddl(CLEAN_HISTORY.columns)).parquet(f"{path}/clean")
    )
    table.expect_rows(int(files.read_text(spark, f"{path}/{_COMPLETION_MARKER}")))
    log.info("history loaded", extra={"table": table.name, "export": path})
    return path


def _fingerprint(df: DataFrame) -> Column:
    """Compute a short digest of the rows that is independent of row order and file names."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    totals = F.concat_ws(" ", F.count("*"), F.sum(row_hash.cast("decimal(38)")))
    return F.substring(F.sha2(totals, 256), 1, 16).alias("fingerprint")
