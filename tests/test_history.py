"""End-to-end tests for the history batch job, from CSV ingestion to table load."""

from __future__ import annotations

from pathlib import Path

import pytest
from sunsieve.history.batch_job import CLEAN_HISTORY, run_history_job
from sunsieve.plans import history
from sunsieve.sinks.table import Table
from tests.support import (
    after_noon,
    records,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

HEADER = "station_id,date_time,nwp_ghi,lmd_ghi,ambient_temp_c,wind_speed_ms,local_power_output\n"

# Synthetic test data; the last two lines are deliberately malformed.
LINES = """\
1,2025-06-12 00:00:00,0,-2,10,,0.3
1,2025-06-12 12:01:00,500,500,20,,2.0
1,2025-06-12 12:01:00,500,500,20,,2.0
1,2025-06-12T14:07:30+02:00,500,510,999,,2.1
1,2025-06-12 12:30:00,500,520,22,NaN,40
1,2025-06-12 12:45:00,500,530,24,,2.3
1,2025-06-12 13:15:00,500,540,20,,2.5
2,2025-06-12 12:00:00,0,5,20,1,-0.1
station,soon,0,0,0,0,0
1,,0,0,0,0,0
"""


def test_history_job_cleans_data_and_is_idempotent(spark, tmp_path):
    stuck_sensor_lines = "".join(
        f"3,{after_noon(15 * slot).isoformat()},0,300,20,1,1.5\n" for slot in range(6)
    )
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(HEADER + LINES)
    (tmp_path / "csv" / "b.csv").write_text(HEADER + stuck_sensor_lines)
    table = Table.scratch(spark, "history", CLEAN_HISTORY)
    export_names = {
        Path(
            run_history_job(spark, str(tmp_path / "csv"), str(tmp_path / "out"), table)
        ).name
        for _ in range(2)
    }
    assert [path.name for path in (tmp_path / "out").iterdir()] == list(export_names)

    rows_by_time = {
        row["grid_time"]: row for row in records(table.read().filter("station_id = 1"))
    }
    assert len(rows_by_time) == 54
    power_by_offset = {
        minutes: rows_by_time[after_noon(minutes)]["local_power_output"]
        for minutes in (-720, -15, 30, 60)
    }
    assert power_by_offset == pytest.approx({-720: 0, -15: None, 30: 2.3, 60: 2.4})
    assert [rows_by_time[after_noon(m)]["origin"] for m in (-15, 0, 60)] == [
        "missing",
        "measured",
        "filled",
    ]
    assert (
        rows_by_time[after_noon(0)]["record_count"],
        rows_by_time[after_noon(30)]["is_spike"],
    ) == (1, True)
    assert (
        rows_by_time[after_noon(15)]["ambient_temp_c"],
        rows_by_time[after_noon(15)]["wind_speed_ms"],
    ) == (22, None)
    other_station_rows = collect_sorted_tuples(
        table.read().filter("station_id > 1"), "station_id", "local_power_output"
    )
    assert other_station_rows == [(2, 0)] + [(3, None)] * 2 + [(3, 1.5)] * 4
    assert spark.read.json(str(tmp_path / "out" / "*" / "rejected")).count() == 2


def test_history_job_fails_on_csv_header_mismatch(spark, tmp_path):
    swapped_header = HEADER.replace("nwp_ghi,lmd_ghi", "lmd_ghi,nwp_ghi")
    (tmp_path / "a.csv").write_text(swapped_header + LINES)
    table = Table.scratch(spark, "history", CLEAN_HISTORY)
    with pytest.raises(Exception, match="header does not conform"):
        run_history_job(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"), table)


def test_cleaning_improves_power_irradiance_correlation(spark, data_dir):
    report = records(history.history_cleaning_report(spark, data_dir))
    assert sum(row["slot_count"] for row in report) == len(
        run_reference_sql(data_dir, "history_gap_fill")
    )
    low_corr_rows = [row for row in report if row["correlation_before"] < 0.98]
    assert low_corr_rows and all(
        row["correlation_after"] > row["correlation_before"] for row in low_corr_rows
    )


def test_empty_input_returns_empty_table(spark, tmp_path):
    assert history.history_from_csv_lines(spark, write_tables(tmp_path)).isEmpty()
