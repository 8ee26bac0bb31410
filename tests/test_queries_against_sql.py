"""Compare query results with reference SQL on the sample and edge-case tables."""

from __future__ import annotations

import os
import uuid

import pytest

from sunsieve import catalog
from sunsieve.operators import skew
from sunsieve.plans import maintenance, quality, reports, sql, streams, telemetry
from sunsieve.plans.dates import PLANNED_STOP
from tests import awkward
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_payload,
    records,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def compare(spark, tables):
    def assert_matches_reference(query_name: str) -> None:
        assert_same_rows(
            records(catalog.discover_queries()[query_name](spark, tables)),
            run_reference_sql(tables, query_name),
        )

    return assert_matches_reference


def test_treating_all_groups_as_skewed_preserves_results(compare, setting, monkeypatch):
    setting(skew.SKEW_THRESHOLD_CONF, 3)
    monkeypatch.setattr(skew, "_MOST_LISTED", 1)
    compare("power_curve")


def test_plant_arrivals_report_is_sorted_by_total_descending(spark, data_dir):
    rows = records(reports.report_plant_arrivals(spark, data_dir))
    totals = [row["total_records"] for row in rows]
    assert totals == sorted(totals, reverse=True)


def test_live_job_writes_every_pane_with_unique_id(spark, tables):
    rows = records(telemetry.live_telemetry_job(spark, tables))
    assert len({uuid.UUID(row.pop("event_id")) for row in rows}) == len(rows)
    assert all([row.pop("ingestion_timestamp") for row in rows])
    assert_same_rows(rows, run_reference_sql(tables, "_live_panes"))


def test_every_rejected_message_becomes_a_dead_letter(spark, tables):
    accepted_ids = {
        row["message_id"] for row in run_reference_sql(tables, "parse_readings")
    }
    with connect_duckdb(tables) as conn:
        messages = conn.sql("SELECT message_id, payload FROM raw_messages").fetchall()
    rows = records(telemetry.live_dead_letter_job(spark, tables))
    assert sorted(
        (row["message_id"], row["original_payload"]) for row in rows
    ) == sorted(
        (message_id, payload.decode(errors="replace")[:10_000])
        for message_id, payload in messages
        if message_id not in accepted_ids
    )
    assert len({uuid.UUID(row["event_id"]) for row in rows}) == len(rows)


def test_live_job_records_progress_metrics_at_end_of_each_run(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        messages = records(conn.sql("SELECT publish_ts FROM raw_messages"))
    valid_rows, late_rows = (
        run_reference_sql(data_dir, name)
        for name in ("parse_readings", "stream_late_readings")
    )
    samples = records(
        telemetry.live_progress_job(spark, data_dir).orderBy("sampled_at")
    )
    assert len({sample.pop("job_id") for sample in samples}) == 1
    for run_number, sample in zip((1, 2), samples, strict=True):
        input_timestamps, accepted_timestamps, dropped_timestamps = (
            [
                row["publish_ts"]
                for row in rows
                if (row["publish_ts"] < PLANNED_STOP) == (run_number == 1)
            ]
            for rows in (messages, valid_rows, late_rows)
        )
        assert sample == {
            "run_number": run_number,
            "sampled_at": sample["sampled_at"],
            "oldest_pending_ts": None,
            "watermark_ts": max(input_timestamps),
            "backlog_messages": 0,
            "messages_total": len(input_timestamps),
            "rejected_total": len(input_timestamps) - len(accepted_timestamps),
            "too_late_total": len(dropped_timestamps),
        }


def test_maintenance_removes_duplicates_and_expired_partitions_from_disk(
    spark, data_dir
):
    rows = records(maintenance.reclaim_table_storage(spark, data_dir))
    for row in rows:
        assert (
            row.pop("bytes_before") > 0
            and (row.pop("bytes_after") == 0) == row["expired"]
        )
        assert row.pop("rows_on_disk") == row["rows_after"]
    assert_same_rows(rows, run_reference_sql(data_dir, "_reclaimed_rows"))


def test_dead_letter_union_includes_failures_from_all_steps(spark, tables):
    rows = records(telemetry.dead_letter_union(spark, tables))
    for row in rows:
        assert len(row.pop("original_payload")) <= 10_000
        assert 1 <= len(row.pop("error_message")) <= 500
    assert_same_rows(rows, run_reference_sql(tables, "_run_failures"))


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tables):
    with connect_duckdb(tables) as conn:
        delays_by_plant = dict(conn.sql("""
                SELECT plant_id, list_sort(list(epoch_us(publish_ts - event_ts) / 1e6))
                FROM sensor_readings GROUP BY ROLLUP (plant_id)""").fetchall())
    rows = records(quality.approx_delay_quantiles(spark, tables))
    assert len(rows) == len(delays_by_plant)
    for row in rows:
        sorted_delays = delays_by_plant[
            row["plant_id"] if row["scope"] == "plant" else None
        ]
        assert row["reading_count"] == len(sorted_delays)
        for column, quantile in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
            min_rank, max_rank = (
                int((quantile + offset) * len(sorted_delays))
                for offset in (-0.005, 0.005)
            )
            assert (
                sorted_delays[max(min_rank - 1, 0)]
                <= row[column]
                <= sorted_delays[max_rank]
            )


def test_active_sensor_estimates_are_within_five_percent(spark, tables):
    with connect_duckdb(tables) as conn:
        exact_counts = conn.sql(
            """
            SELECT grain, date_trunc(grain, event_ts) AS period_start, count(*) AS reading_count,
                count(DISTINCT (plant_id, sensor_id))::DOUBLE AS sensor_estimate,
                count(DISTINCT event_id)::DOUBLE AS event_estimate
            FROM sensor_readings, (VALUES ('hour'), ('day')) grains(grain) GROUP BY ALL"""
        )
        expected = records(exact_counts)
    rows = records(quality.approx_active_sensors(spark, tables))
    for row in rows:
        row.update(
            {
                column: float(row[column])
                for column in ("sensor_estimate", "event_estimate")
            }
        )
    assert_same_rows(rows, expected, tolerance=0.05)
