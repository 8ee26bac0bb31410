"""Table maintenance jobs, run on scratch copies of the stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve import workspace
from sunsieve.functions.times import SLOT, floor_to
from sunsieve.plans.dates import NOW
from sunsieve.schemas import METRICS, SCORES
from sunsieve.sinks import maintenance
from sunsieve.sinks.layouts import DEAD_LETTERS, TELEMETRY
from sunsieve.sinks.table import LOAD_ID_COLUMN, TableLayout, Table
from sunsieve.sources.tables import read_table


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the stored dead letters, recovering the valid ones and retaining the rest."""
    return maintenance.replay_dead_letters(
        read_table(spark, data_dir, "dead_letter_queue"),
        recovered=Table.scratch(spark, "recovered", maintenance.RECOVERED_READINGS),
        remaining=Table.scratch(spark, "remaining", DEAD_LETTERS),
    )


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored panes with complete windows from the archive and return the telemetry."""
    table = _copy_input_table(spark, data_dir, "telemetry_validated", TELEMETRY)
    maintenance.backfill(read_table(spark, data_dir, "sensor_readings"), table)
    return table.read().select(
        "plant_id",
        floor_to("window_start", SLOT).alias("slot_start"),
        F.expr(
            f"if({LOAD_ID_COLUMN} = '{maintenance.BACKFILL_LOAD_ID}', 'backfill', 'stored') AS origin"
        ),
        *METRICS,
        *SCORES,
    )


def consolidate_telemetry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the telemetry, then summarise it per day and anomaly type."""
    table = Table.scratch(spark, "consolidated", TELEMETRY)
    maintenance.consolidate(read_table(spark, data_dir, "telemetry_validated"), table)
    return (
        table.read()
        .groupBy("window_date", "anomaly_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("plant_id").alias("plant_count"),
            F.count_if(F.isnull("predicted_power_mw")).alias("unpredicted_count"),
            F.sum("reading_count").alias("reading_count"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )


def expire_partitions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    telemetry_retention: timedelta = maintenance.TELEMETRY_RETENTION,
    dead_letter_retention: timedelta = maintenance.DEAD_LETTER_RETENTION,
) -> DataFrame:
    """Apply retention to both tables and return per-partition row counts before and after."""

    def apply_retention(
        name: str, layout: TableLayout, retention: timedelta
    ) -> DataFrame:
        table = _copy_input_table(spark, data_dir, name, layout)
        counts_before = workspace.checkpoint_dataframe(
            _count_rows_per_day(table, "rows_before")
        )
        expired_days = maintenance.drop_expired_partitions(table, now, retention)
        table.purge()
        return counts_before.join(
            _count_rows_per_day(table, "rows_after"), "partition_date", "left"
        ).select(
            F.lit(name).alias("table_name"),
            "partition_date",
            F.col("partition_date").cast("string").isin(expired_days).alias("expired"),
            "rows_before",
            F.zeroifnull("rows_after").alias("rows_after"),
        )

    telemetry_report = apply_retention(
        "telemetry_validated", TELEMETRY, telemetry_retention
    )
    return telemetry_report.union(
        apply_retention("dead_letter_queue", DEAD_LETTERS, dead_letter_retention)
    )


def reclaim_table_storage(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    telemetry_retention: timedelta = maintenance.TELEMETRY_RETENTION,
    dead_letter_retention: timedelta = maintenance.DEAD_LETTER_RETENTION,
    appends: int = 3,
) -> DataFrame:
    """Expire, compact and purge both tables; return daily row and byte counts before and after."""

    def reclaim_storage(
        name: str, layout: TableLayout, retention: timedelta
    ) -> DataFrame:
        table = Table.scratch(spark, name, layout)
        source_df = read_table(spark, data_dir, name)
        for batch_index in range(appends):
            batch_df = source_df.filter(
                f"pmod(xxhash64(event_id), {appends}) = {batch_index}"
            )
            table.append(batch_df, f"copy-{batch_index}")
        storage_before = workspace.stage_as_parquet(
            maintenance.storage_by_day(table), "storage"
        )
        expired_days = maintenance.run_table_maintenance(
            table, now, retention, purge=True
        )
        storage_after = maintenance.storage_by_day(table).toDF(
            "partition_date", "on_disk", "bytes_after"
        )
        return (
            storage_before.toDF("partition_date", "rows_before", "bytes_before")
            .join(_count_rows_per_day(table, "rows_after"), "partition_date", "left")
            .join(storage_after, "partition_date", "left")
            .select(
                F.lit(name).alias("table_name"),
                "partition_date",
                F.col("partition_date")
                .cast("string")
                .isin(expired_days)
                .alias("expired"),
                "rows_before",
                F.zeroifnull("rows_after").alias("rows_after"),
                F.zeroifnull("on_disk").alias("rows_on_disk"),
                "bytes_before",
                F.zeroifnull("bytes_after").alias("bytes_after"),
            )
        )

    telemetry_report = reclaim_storage(
        "telemetry_validated", TELEMETRY, telemetry_retention
    )
    return telemetry_report.union(
        reclaim_storage("dead_letter_queue", DEAD_LETTERS, dead_letter_retention)
    )


def _copy_input_table(
    spark: SparkSession, data_dir: str, name: str, layout: TableLayout
) -> Table:
    table = Table.scratch(spark, name, layout)
    table.replace(read_table(spark, data_dir, name))
    return table


def _count_rows_per_day(table: Table, name: str) -> DataFrame:
    partition_date = F.col(table.layout.partition_column).alias("partition_date")
    return table.read().groupBy(partition_date).agg(F.count("*").alias(name))
