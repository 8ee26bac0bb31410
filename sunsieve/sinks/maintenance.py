"""Table maintenance jobs. Each is safe to interrupt at any point and rerun."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve import schemas, workspace
from sunsieve.contract import MESSAGE_CONTRACT, Contract
from sunsieve.functions.times import SLOT, as_utc, floor_to
from sunsieve.operators import parsing
from sunsieve.operators.dead_letters import PARSE_STEP
from sunsieve.operators.detection import detect
from sunsieve.operators.formatting import format_windows
from sunsieve.operators.windows import deduplicate_panes, window_metrics
from sunsieve.sinks.table import (
    FULL_LOAD_ID,
    LOAD_ID_COLUMN,
    TableLayout,
    Table,
    TableError,
)

TELEMETRY_RETENTION = timedelta(days=90)
DEAD_LETTER_RETENTION = timedelta(days=30)
BACKFILL_LOAD_ID = "backfill"

RECOVERED_READINGS = TableLayout(
    {"dead_letter_id": "string", **schemas.READING}, "event_date", "event_ts"
)


def consolidate(
    telemetry: DataFrame, table: Table, days: Collection[str] | None = None
) -> None:
    """Overwrite ``table``, or only the partitions in ``days``, with deduplicated ``telemetry``.

    Each partition is written as a single load. The input may be read from ``table`` itself,
    provided that no job is still writing to those partitions.
    """
    columns = table.layout.columns
    if {name: dtype for name, dtype in telemetry.dtypes if name in columns} != columns:
        raise TableError(f"telemetry must have the columns {schemas.to_ddl(columns)}")
    required_columns = [
        name for name in schemas.TELEMETRY if name != "predicted_power_mw"
    ]
    is_incomplete = F.expr(" OR ".join(f"{name} IS NULL" for name in required_columns))
    expected_count, incomplete_count = telemetry.agg(
        F.count_distinct("event_id"), F.count_if(is_incomplete)
    ).first()
    if incomplete_count:
        raise TableError(
            f"{incomplete_count} rows lack a value in one of {', '.join(required_columns)}"
        )
    table.replace(deduplicate_panes(telemetry), days)
    table.expect_rows(expected_count, days)


def backfill(readings: DataFrame, table: Table) -> None:
    """Recompute complete windows from archived readings and upsert them over the stored panes.

    The new rows have the load id ``backfill``. Partitions with no new rows are left unchanged.
    """
    windows = workspace.checkpoint_dataframe(
        format_windows(detect(window_metrics(readings))).rows
    )
    upsert_key = ["plant_id", floor_to("window_start", SLOT)]
    table.upsert(windows, upsert_key, table.partitions_of(windows), BACKFILL_LOAD_ID)


def drop_expired_partitions(
    table: Table, now: datetime, retention: timedelta
) -> set[str]:
    """Drop partitions whose day ended at least ``retention`` before ``now``; return their dates.

    No rows are read and no other partitions are rewritten.
    """
    cutoff_date = (as_utc(now) - retention).date().isoformat()
    # Years beyond 9999, from a faulty clock, are written with a plus sign and would sort first.
    expired_days = {
        day
        for day in table.partitions()
        if day < cutoff_date and not day.startswith("+")
    }
    table.drop(expired_days)
    return expired_days


def compact(
    table: Table, dedup_key: Sequence[str] = (), days: Collection[str] | None = None
) -> set[str]:
    """Compact the partitions appended to since their last full rewrite and return their dates.

    Rows are deduplicated by ``dedup_key``, if given. The partitions must have no concurrent writers.
    """
    partition_date = F.col(table.layout.partition_column).cast("string")
    appended_days = (
        table.read(days)
        .filter(F.col(LOAD_ID_COLUMN) != FULL_LOAD_ID)
        .select(partition_date)
        .distinct()
    )
    target_days = {row[0] for row in appended_days.collect()}
    if target_days:
        table.replace(
            (
                table.read(target_days).dropDuplicates(list(dedup_key))
                if dedup_key
                else table.read(target_days)
            ),
            target_days,
        )
    return target_days


def run_table_maintenance(
    table: Table, now: datetime, retention: timedelta, purge: bool = False
) -> set[str]:
    """Expire and compact the telemetry or dead-letter table; return the expired partition dates.

    Files are deleted only if ``purge`` is set, and only if they were written through ``table``.
    """
    expired_days = drop_expired_partitions(table, now, retention)
    compact(table, ["event_id"])
    if purge:
        table.purge()
    return expired_days


def storage_by_day(table: Table) -> DataFrame:
    """Return ``rows`` and ``bytes`` per ``day`` for all data files, including unreferenced ones."""
    partition_column = table.layout.partition_column
    stored_rows = table.spark.read.schema(
        f"{LOAD_ID_COLUMN} string, {partition_column} date"
    ).parquet(table.location)
    return (
        stored_rows.groupBy(
            F.col(partition_column).alias("day"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .count()
        .groupBy("day")
        .agg(F.sum("count").alias("rows"), F.sum("file_size").alias("bytes"))
    )


def replay_dead_letters(
    dead_letters: DataFrame,
    recovered: Table,
    remaining: Table,
    contract: Contract = MESSAGE_CONTRACT,
    strict: bool = False,
) -> DataFrame:
    """Revalidate stored payloads and return each dead letter's ``outcome`` and reading.

    Readings that now pass validation are appended to ``recovered``. Dead letters that are still
    ``rejected``, or ``skipped`` because they contain no raw message, are appended to ``remaining``.
    Both writes are idempotent: rows written by an earlier replay are not appended again.
    """
    deduplicated = dead_letters.select(*schemas.DEAD_LETTERS).distinct()
    payload_expr = (
        f"if(failed_step = '{PARSE_STEP}', original_payload, NULL) AS payload"
    )
    outcome_expr = "nvl2(payload, if(is_valid, 'recovered', 'rejected'), 'skipped')"
    messages = deduplicated.selectExpr("struct(*) AS letter", payload_expr)
    validated = workspace.stage_as_parquet(
        parsing.validate(messages, contract=contract, strict=strict).selectExpr(
            "letter",
            "letter.event_id AS dead_letter_id",
            f"{outcome_expr} AS outcome",
            *(f"if(is_valid, {name}, NULL) AS {name}" for name in schemas.READING),
        ),
        "replayed",
    )
    _append_new_rows(
        recovered, validated.filter("outcome = 'recovered'"), "dead_letter_id"
    )
    _append_new_rows(
        remaining,
        validated.filter("outcome <> 'recovered'").select("letter.*"),
        "event_id",
    )
    return validated.drop("letter")


def _append_new_rows(table: Table, df: DataFrame, join_key: str) -> None:
    table.append(
        df.join(table.read().select(join_key), join_key, "left_anti"), uuid.uuid4().hex
    )
