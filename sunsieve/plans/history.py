"""Station history queries: time grid alignment, spike filtering and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve import workspace
from sunsieve.history import cleaning, grid
from sunsieve.history.batch_job import CLEAN_HISTORY, load_history
from sunsieve.history.grid import GRID_KEY, HISTORY_GRID, POWER
from sunsieve.sinks.table import Table
from sunsieve.sources.station_csv import parse_station_lines
from sunsieve.sources.tables import read_table


def history_grid_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the history to the 15-minute grid, zero night-time values and load it into a table."""
    table = Table.scratch(spark, "history_grid", HISTORY_GRID)
    grid.load_history_grid(read_table(spark, data_dir, "station_history"), table)
    return table.content()


def history_spike_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured power alongside filtered power, with spikes replaced by the local median."""
    measured_df = _load_history_grid(spark, data_dir).dropna(subset=POWER)
    return cleaning.with_spike_flags(measured_df).selectExpr(
        *GRID_KEY, f"{POWER} AS power_mw", "is_spike", "filtered_power_mw"
    )


def history_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station power at 15-minute intervals, filling short gaps and flagging long ones."""
    filled_df = cleaning.fill_gaps(_load_history_grid(spark, data_dir))
    return filled_df.selectExpr(*GRID_KEY, f"{POWER} AS power_mw", "origin")


def history_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes made by the seven cleaning steps for each station."""
    return cleaning.cleaning_report(
        grid.align(read_table(spark, data_dir, "station_history"))
    )


def history_from_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history job on raw logger lines, including malformed ones, and return the table."""
    table = Table.scratch(spark, "clean_history", CLEAN_HISTORY)
    parsed_df = parse_station_lines(read_table(spark, data_dir, "station_csv_lines"))
    load_history(parsed_df, workspace.make_unique_path(spark, "exports"), table)
    return table.content()


def station_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logger file's time range, valid and malformed counts, and first malformed line."""
    lines_df = read_table(spark, data_dir, "station_csv_lines")
    return (
        parse_station_lines(lines_df, "file_name", "line_number")
        .groupBy("file_name")
        .agg(
            F.count("date_time").alias("record_count"),
            F.count("bad_line").alias("broken_count"),
            F.expr("min(nvl2(bad_line, line_number, NULL)) AS first_broken_line"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
    )


def _load_history_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.history_grid(read_table(spark, data_dir, "station_history"))
