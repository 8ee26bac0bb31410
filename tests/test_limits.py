"""Boundary tests with hand-computed results and rows on both sides of each query threshold."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import pytest

from sunsieve import catalog
from sunsieve.functions.times import DAY, HOUR, MICROSECOND
from sunsieve.operators.dead_letters import DETECT_STEP
from sunsieve.plans import detection
from sunsieve.plans.dates import HISTORY_TO, NOW
from sunsieve.sinks.layouts import LIVE_DEAD_LETTERS
from sunsieve.sinks.table import Table
from tests.support import (
    NOON,
    after_noon,
    reading,
    collect_sorted_tuples,
    window,
    write_tables,
)


class BoundaryCase(NamedTuple):
    """Input tables and the expected values of ``columns`` for rows matching ``condition``."""

    tables: dict[str, list]
    columns: str
    expected: list[tuple]
    condition: str = "true"


def just_before(minutes: float):
    return after_noon(minutes) - MICROSECOND


def windows(*overrides: dict) -> list[dict]:
    return [window(event_id=str(i), **fields) for i, fields in enumerate(overrides)]


def make_dead_letter(
    event_id: str, payload: str = "", error: str = "", time=NOON
) -> tuple:
    return event_id, payload, error, time, "step"


def sample(
    minute: int, oldest_age_s=None, watermark_lag_s=None, backlog=None, total=None
) -> tuple:
    oldest_ts, watermark = (
        None if lag is None else after_noon(minute, -lag)
        for lag in (oldest_age_s, watermark_lag_s)
    )
    return 1, after_noon(minute), oldest_ts, watermark, backlog, total


def messages(*payloads: bytes) -> list[tuple]:
    return [(message_id, NOON, payload) for message_id, payload in enumerate(payloads)]


NORTH = {
    "plant_id": "north",
    "grid_region": "coast",
    "utc_offset_minutes": 60,
    "capacity_mw": 10,
}
MIDNIGHT = NOW.replace(hour=0)

# One row exactly at the start of each report's time range, and one just before it.
RECENT_ANOMALY_TABLES = {
    "telemetry_validated": windows(
        *(
            {"window_start": time, "anomaly_type": "hot", "anomaly_score": score}
            for cutoff, score in ((NOW - HOUR, 0.1), (MIDNIGHT, 0.4), (NOW - DAY, 1.0))
            for time in (cutoff, cutoff - MICROSECOND)
        ),
        {"window_start": NOW + DAY, "avg_power_mw": 1},
    ),
    "dead_letter_queue": [
        make_dead_letter("a", error="kept", time=NOW - HOUR),
        make_dead_letter("b", error="too old", time=NOW - HOUR - MICROSECOND),
    ],
}
JOB_LAG_TABLES = {
    "job_progress": [
        sample(0, 300, 600, 10_000),
        sample(1, 300.5, 600.5, 10_001),
        sample(5, 400),
        sample(6, 300),
        sample(7, 301),
    ]
}
# The fault report starts at the first slot's midpoint and ends at the third slot's midpoint.
SENSOR_READING_TABLES = {
    "sensor_readings": [
        reading(after_noon(15 * slot), module_temp_c=temp_c, power_mw=3)
        for slot, temp_c in enumerate((85, 85.1, 90))
    ],
    "fault_reports": [
        (1, "north", "thermal_anomaly", after_noon(7.5), after_noon(37.5), None)
    ],
}


def test_model_failure_writes_one_dead_letter_per_window(spark, tmp_path):
    registered_plant = {**NORTH, "power_factor": 0.01, "temp_coefficient": 0}
    telemetry_rows = windows({}, {"plant_id": "new"}) * 2
    data_dir = write_tables(
        tmp_path, plants=[registered_plant], telemetry_validated=telemetry_rows
    )
    dlq_table = Table.scratch(spark, "failures", LIVE_DEAD_LETTERS)
    result = detection.plant_model_inference(spark, data_dir, dlq_table.name)
    assert collect_sorted_tuples(result, "plant_id", "anomaly_score") == [
        ("new", None),
        ("north", 0.5),
    ]
    assert collect_sorted_tuples(
        dlq_table.read(), "plant_id", "slot_start", "failed_step", "error_message"
    ) == [("new", NOON, DETECT_STEP, "the plant is not in the register")]
