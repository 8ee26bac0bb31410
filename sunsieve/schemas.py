"""Input table schemas. Schemas are always declared, never inferred."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

RAW_MESSAGES = {"message_id": "bigint", "publish_ts": "timestamp", "payload": "binary"}

READING = {
    "event_id": "string",
    "plant_id": "string",
    "sensor_id": "string",
    "sensor_type": "string",
    "event_ts": "timestamp",
    "lmd_ghi": "double",
    "power_mw": "double",
    "module_temp_c": "double",
    "ambient_temp_c": "double",
    "dc_voltage": "double",
    "dc_current": "double",
    "wind_speed_ms": "double",
    "humidity_pct": "double",
}

SENSOR_READINGS = {**READING, "publish_ts": "timestamp"}

# Sensor ids are not unique across plants, so a sensor needs a composite key.
SENSOR_KEY = ["plant_id", "sensor_id"]

# window_start and window_end are the first and last reading times, not the bounds of the slot.
METRICS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "avg_ghi": "double",
    "avg_power_mw": "double",
    "max_power_mw": "double",
    "min_power_mw": "double",
    "avg_module_temp_c": "double",
    "reading_count": "bigint",
}

SCORES = {
    "predicted_power_mw": "double",
    "anomaly_type": "string",
    "anomaly_score": "double",
}

TELEMETRY = {
    "event_id": "string",
    "plant_id": "string",
    **METRICS,
    **SCORES,
    "ingestion_timestamp": "timestamp",
}

DEAD_LETTERS = {
    "event_id": "string",
    "original_payload": "string",
    "error_message": "string",
    "failure_timestamp": "timestamp",
    "failed_step": "string",
}

JOB_PROGRESS = {
    "job_id": "bigint",
    "sampled_at": "timestamp",
    "oldest_pending_ts": "timestamp",
    "watermark_ts": "timestamp",
    "backlog_messages": "bigint",
    "messages_total": "bigint",
}

STATION_MEASURES = {
    "nwp_ghi": "double",
    "lmd_ghi": "double",
    "ambient_temp_c": "double",
    "wind_speed_ms": "double",
    "local_power_output": "double",
}

STATION_HISTORY = {"station_id": "bigint", "date_time": "timestamp", **STATION_MEASURES}

STATION_CSV_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_number": "bigint",
    "line": "string",
}

POWER_FORECASTS = {
    "forecast_id": "bigint",
    "plant_id": "string",
    "slot_start": "timestamp",
    "issued_at": "timestamp",
    "model_version": "string",
    "forecast_power_mw": "double",
}

PLANTS = {
    "plant_id": "string",
    "grid_region": "string",
    "latitude": "double",
    "longitude": "double",
    "utc_offset_minutes": "int",
    "capacity_mw": "double",
    "power_factor": "double",
    "temp_coefficient": "double",
}

RULE_SETTINGS = {
    "setting_id": "bigint",
    "plant_id": "string",
    "rule_name": "string",
    "threshold": "double",
    "valid_from": "timestamp",
}

FAULT_REPORTS = {
    "report_id": "bigint",
    "plant_id": "string",
    "fault_type": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "remarks": "string",
}

CONTRACT_FIELDS = {
    "field_id": "bigint",
    "contract_version": "string",
    "field_name": "string",
    "is_required": "boolean",
    "min_value": "double",
    "max_value": "double",
}

INPUT_TABLES: Mapping[str, Columns] = {
    "raw_messages": RAW_MESSAGES,
    "sensor_readings": SENSOR_READINGS,
    "telemetry_validated": TELEMETRY,
    "dead_letter_queue": DEAD_LETTERS,
    "job_progress": JOB_PROGRESS,
    "station_history": STATION_HISTORY,
    "station_csv_lines": STATION_CSV_LINES,
    "power_forecasts": POWER_FORECASTS,
    "plants": PLANTS,
    "rule_settings": RULE_SETTINGS,
    "fault_reports": FAULT_REPORTS,
    "contract_fields": CONTRACT_FIELDS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
