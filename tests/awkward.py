"""Small synthetic input tables with many ties and edge cases.

Values are sampled from short lists to produce duplicate rows, timestamps on boundaries, values
exactly at thresholds, and fault reports with empty, inverted or open-ended intervals. Some
payloads are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from sunsieve.operators.dead_letters import DETECT_STEP, PARSE_STEP
from sunsieve.plans import dates
from tests.support import after_noon, make_payload, reading, window

PLANTS = ["hot", "hot", "hot", "HOT", "ALL", "ñandú 🔆", "unregistered"]
RULES = ["thermal_anomaly", "irradiance_drop", "inverter_failure"]
NAN, INFINITY = float("nan"), float("inf")


def tables(seed: int = 5) -> dict[str, list]:
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)

    def one_of(*choices):
        return rng.choice(choices)

    def jitter(
        base_ts: datetime, max_steps: int, step_seconds: float = 150
    ) -> datetime:
        boundary_offset = timedelta(microseconds=one_of(-1, 0, 0, 0, 1))
        return (
            base_ts
            + rng.randint(-max_steps, max_steps) * timedelta(seconds=step_seconds)
            + boundary_offset
        )

    def generate_with_duplicates(count: int, make_row) -> list:
        rows = [make_row(row_id) for row_id in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def make_random_payload(event_ts: datetime) -> bytes:
        overrides = one_of(
            *[{}] * 8,
            {"power_mw": one_of(True, "61", -0.25, NAN, INFINITY, None, ..., [1])},
            {
                one_of("firmware", "", " plant_id"): one_of(
                    "1", 2, None, NAN, False, [], {"a": 1}
                )
            },
            {"sensor_id": one_of(" s1", 7), "event_id": "x"},
        )
        iso_timestamp = event_ts.isoformat(one_of("T", " "))
        payload = make_payload(
            plant_id=one_of(*PLANTS), timestamp=iso_timestamp, **overrides
        )
        duplicate_key_payload = b'{"power_mw": 500, "firmware": true, ' + payload[1:]
        return one_of(
            *[payload] * 20,
            duplicate_key_payload,
            payload[:-1],
            b"\xff" + payload,
            b"[]",
            b"",
        )

    def make_raw_message(row_id: int) -> tuple:
        event_ts = jitter(dates.PLANNED_STOP - timedelta(minutes=7), 20)
        return row_id, jitter(event_ts, 8), make_random_payload(event_ts)

    def make_sensor_reading(_: int) -> dict:
        event_ts = jitter(after_noon(720), 60)
        measurements = {
            "lmd_ghi": one_of(0, 49.995, 50, 800, 1500),
            "power_mw": one_of(0, 0.00005, 3, 4.1),
            "module_temp_c": one_of(-40, 25, 85, 85.1, 120),
        }
        sensor_id = one_of("frozen", "s1", "s2", "S2")
        return reading(
            event_ts,
            event_id=str(rng.randrange(2000)),
            plant_id=one_of(*PLANTS),
            sensor_id=sensor_id,
            humidity_pct=one_of(None, 0),
            publish_ts=jitter(event_ts, 9),
            **({} if sensor_id == "frozen" and rng.random() < 0.85 else measurements),
        )

    def make_pane(row_id: int) -> dict:
        start = jitter(dates.NOW - timedelta(hours=one_of(2, 18, 24, 90 * 24 + 18)), 25)
        return window(
            event_id=str(row_id),
            plant_id=one_of(*PLANTS),
            window_start=start,
            avg_ghi=one_of(0, 0.25, 50, 800),
            avg_power_mw=one_of(0, 0.125, 2.675, 3),
            max_power_mw=one_of(0, 4),
            min_power_mw=one_of(0, 3.28, 4),
            avg_module_temp_c=one_of(25, 70, 85, 85.25),
            reading_count=one_of(1, 3, 1000),
            predicted_power_mw=one_of(None, 1),
            anomaly_type=one_of("none", "None", *RULES),
            anomaly_score=one_of(0, 0.5, 1),
            ingestion_timestamp=jitter(start, 3),
        )

    def make_dead_letter(row_id: int) -> tuple:
        error = one_of("", " Line 12\r\n\tbad ", "line 7 BAD", "É٣\v")
        failed_at = jitter(dates.NOW - timedelta(hours=one_of(1, 30 * 24 + 18)), 2, 30)
        payload_text = make_random_payload(after_noon()).decode(errors="replace")
        return (
            str(row_id),
            payload_text,
            error,
            failed_at,
            one_of(PARSE_STEP, PARSE_STEP, DETECT_STEP),
        )

    def make_progress_sample(_: int) -> tuple:
        sampled_at = jitter(dates.NOW, 100, 60)
        earlier_times = [
            sampled_at - timedelta(seconds=seconds) for seconds in (300, 300.5, 601)
        ]
        lagged_times = (one_of(None, *earlier_times) for _ in range(2))
        return (
            one_of(1, 1, 2),
            sampled_at,
            *lagged_times,
            one_of(None, 10_000, 10_001),
            one_of(None, 0, 5, 9),
        )

    def make_station_record(_: int) -> tuple:
        irradiance = one_of(None, NAN, -1, 0, 512)
        power = one_of(None, -INFINITY, -0.5, 2, 2, 2.5, 90)
        station_id = one_of(1, 1, 1, 1, 1, 2)
        return (
            station_id,
            jitter(dates.HISTORY_TO, 200, 450),
            None,
            irradiance,
            9,
            NAN,
            power,
        )

    def make_forecast(row_id: int) -> tuple:
        slot_start = jitter(after_noon(720), 8, 900)
        power = one_of(None, NAN, INFINITY, -1, 0, 3.2, 4)
        return (
            row_id,
            one_of(*PLANTS),
            slot_start,
            jitter(slot_start, 5, 900),
            one_of("v1", "v2"),
            power,
        )

    def make_rule_setting(row_id: int) -> tuple:
        rule = one_of(*RULES, "soiling")
        threshold = one_of(None, -5, 0, 0.5, 60)
        return (
            row_id,
            one_of(*PLANTS),
            rule,
            threshold,
            jitter(after_noon(720), 10, 900),
        )

    def make_fault_report(row_id: int) -> tuple:
        start = jitter(after_noon(720), 70)
        end = one_of(
            None, start, jitter(start, 3), jitter(start + timedelta(hours=1), 12)
        )
        return row_id, one_of(*PLANTS), one_of(*RULES, "none", "hail"), start, end, None

    return {
        "raw_messages": generate_with_duplicates(600, make_raw_message),
        "sensor_readings": generate_with_duplicates(700, make_sensor_reading),
        "telemetry_validated": generate_with_duplicates(500, make_pane),
        "dead_letter_queue": generate_with_duplicates(300, make_dead_letter),
        "job_progress": generate_with_duplicates(400, make_progress_sample),
        "station_history": generate_with_duplicates(300, make_station_record),
        "power_forecasts": generate_with_duplicates(400, make_forecast),
        "rule_settings": [make_rule_setting(row_id) for row_id in range(80)],
        "fault_reports": [make_fault_report(row_id) for row_id in range(40)],
        "plants": [
            ("hot", "ALL", 0, 0, -570, 5, 0.004, 0.02),
            ("HOT", None, None, 0, None, 0, None, 0.004),
            ("ALL", "unknown", 0, 0.05, 840, None, 0.005, 0.004),
            ("never heard", "east", 1, 1, 0, 1, 0.005, None),
        ],
        "contract_fields": [
            (1, "1", "power_mw", True, 0, 0.5),
            (2, "2", "power_mw", False, None, 100),
            (3, "2", "firmware", True, 1, None),
            (4, "2", "never sent", True, None, None),
        ],
    }
