"""Table layouts shared by several jobs. Job-specific layouts are declared with their job."""

from __future__ import annotations

from dataclasses import replace

from sunsieve import schemas
from sunsieve.operators.dead_letters import ORIGIN_COLUMNS
from sunsieve.sinks.table import TableLayout

TELEMETRY = TableLayout(
    schemas.TELEMETRY, "window_date", "window_start", ("plant_id", "anomaly_type")
)
DEAD_LETTERS = TableLayout(schemas.DEAD_LETTERS, "failure_date", "failure_timestamp")

# Streaming output layouts: the base columns plus window/pane identifiers or lineage columns.
LIVE_TELEMETRY = replace(
    TELEMETRY,
    columns={**schemas.TELEMETRY, "slot_start": "timestamp", "pane_index": "int"},
)
LIVE_DEAD_LETTERS = replace(
    DEAD_LETTERS, columns={**schemas.DEAD_LETTERS, **ORIGIN_COLUMNS}
)

ALERTS = TableLayout(
    {
        "plant_id": "string",
        "slot_start": "timestamp",
        "pane_index": "int",
        "rule_name": "string",
        "score": "double",
        "is_strongest": "boolean",
        "message": "string",
    },
    "window_date",
    "slot_start",
    ("plant_id",),
)
LATE_READINGS = TableLayout(
    {
        "message_id": "bigint",
        "publish_ts": "timestamp",
        **schemas.READING,
        "slot_start": "timestamp",
        "late_seconds": "double",
    },
    "event_date",
    "event_ts",
)
