"""Test data builders and result comparison helpers. All values here are synthetic."""

from __future__ import annotations

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sunsieve import schemas
from sunsieve.plans import sql

NOON = datetime(2025, 6, 12, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

VALID_MESSAGE = {
    "event_id": "00000000-0000-4000-8000-000000000001",
    "plant_id": "north",
    "sensor_id": "s1",
    "sensor_type": "inverter",
    "timestamp": "2025-06-12T12:00:00Z",
    "lmd_ghi": 800.0,
    "power_mw": 4.0,
    "module_temp_c": 25.0,
    "ambient_temp_c": 20.0,
    "dc_voltage": 600.0,
    "dc_current": 8.0,
}


def after_noon(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def make_payload(**changes) -> bytes:
    """Serialize ``VALID_MESSAGE`` with field overrides; pass ``...`` to omit a field."""
    fields = {
        key: value
        for key, value in {**VALID_MESSAGE, **changes}.items()
        if value is not ...
    }
    return json.dumps(fields, ensure_ascii=False).encode()


def reading(event_ts: datetime = NOON, **changes) -> dict:
    """Build a sensor reading that defaults to normal values and no publish delay."""
    fields = {key: value for key, value in VALID_MESSAGE.items() if key != "timestamp"}
    return {**fields, "event_ts": event_ts, "publish_ts": event_ts, **changes}


def window(**changes) -> dict:
    """Build a telemetry table row that defaults to normal values."""
    start = changes.get("window_start", NOON)
    return {
        "event_id": "w1",
        "plant_id": "north",
        "window_start": start,
        "window_end": start,
        "avg_ghi": 800.0,
        "avg_power_mw": 4.0,
        "max_power_mw": 4.0,
        "min_power_mw": 4.0,
        "avg_module_temp_c": 25.0,
        "reading_count": 1,
        "anomaly_type": "none",
        "anomaly_score": 0.0,
        "ingestion_timestamp": start,
        **changes,
    }


def create_arrow_table(columns: schemas.Columns, rows) -> pa.Table:
    """Create an Arrow table from dicts or from tuples in column order."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, columns: schemas.Columns, rows):
    """Create a DataFrame from dicts or from tuples in column order."""
    return spark.createDataFrame(create_arrow_table(columns, rows))


def records(result) -> list[dict]:
    """Collect a DataFrame or DuckDB relation as dicts, with timestamps in UTC."""
    table = (
        result.toArrow()
        if hasattr(type(result), "toArrow")
        else result.to_arrow_table()
    )
    utc_fields = [
        (
            field.with_type(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in records(result)), key=_sort_key
    )


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in schemas.INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def land(folder: Path, columns: schemas.Columns, rows) -> None:
    """Write a Parquet file to a landing directory, with a later mtime than the previous files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index}.parquet"
    pq.write_table(create_arrow_table(columns, rows), path)
    os.utime(path, (1e9 + file_index, 1e9 + file_index))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return records(connection.sql(sql.get_query_sql(query_name)))


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order, with doubles within ``tolerance``."""
    assert len(actual) == len(expected)
    ordered = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for left, right in zip(*ordered):
        assert list(left) == list(right)
        assert all(
            _is_close(left[name], right[name], tolerance) for name in left
        ), f"{left}\n{right}"


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return left == right


def _sort_key(values) -> list:
    """Sort nulls first; round doubles and compare them last so float error cannot reorder rows."""
    exact_keys = [
        (value is not None, 0 if isinstance(value, float) else value)
        for value in values
    ]
    return exact_keys + [
        round(value, 7) for value in values if isinstance(value, float)
    ]
