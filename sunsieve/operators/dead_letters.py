"""Convert failures from each pipeline step to a common dead-letter schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from sunsieve.schemas import METRICS

# Stored dead letters and their dashboards depend on these failed_step values.
PARSE_STEP = "ParseSensorReadingDoFn"
DETECT_STEP = "AnomalyDetectionDoFn"
FORMAT_STEP = "FormatMetricsDoFn"

# Maximum lengths of the dead-letter table's text columns, in code points.
MAX_PAYLOAD_LENGTH = 10_000
MAX_ERROR_LENGTH = 500

# Source record identifiers: message_id for messages, plant_id and slot_start for windows.
ORIGIN_COLUMNS = {
    "message_id": "bigint",
    "plant_id": "string",
    "slot_start": "timestamp",
}


def from_rejected(rejected: DataFrame) -> DataFrame:
    """Build one dead letter per rejected message, listing all its validation errors."""
    return _build_dead_letters(
        rejected,
        PARSE_STEP,
        payload="make_valid_utf8(string(payload))",
        error="array_join(transform(faults, it -> concat(it.field_name, ': ', it.reason)), '; ')",
        origin=["message_id"],
    )


def from_failed_windows(windows: DataFrame, step: str) -> DataFrame:
    """Build one dead letter per window with a non-null ``failure``, with its metrics as JSON."""
    return _build_dead_letters(
        windows.filter("failure IS NOT NULL"),
        step,
        payload=f"to_json(struct(plant_id, {', '.join(METRICS)}), map('timeZone', 'UTC'))",
        error="failure",
        origin=["plant_id", "slot_start"],
    )


def union(*dead_letters: DataFrame) -> DataFrame:
    """Union the dead letters from multiple steps."""
    return reduce(DataFrame.unionByName, dead_letters)


def _build_dead_letters(
    df: DataFrame, step: str, payload: str, error: str, origin: list[str]
) -> DataFrame:
    available = set(origin) & set(df.columns)
    return df.selectExpr(
        "uuid() AS event_id",
        f"left(coalesce({payload}, ''), {MAX_PAYLOAD_LENGTH}) AS original_payload",
        f"left({error}, {MAX_ERROR_LENGTH}) AS error_message",
        "current_timestamp() AS failure_timestamp",
        f"'{step}' AS failed_step",
        *(
            name if name in available else f"{dtype}(NULL) AS {name}"
            for name, dtype in ORIGIN_COLUMNS.items()
        ),
    )
