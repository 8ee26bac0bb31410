"""Test that streaming output is independent of batch boundaries, restarts and failures."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from sunsieve import schemas
from sunsieve.functions.times import MINUTE
from sunsieve.operators.windows import Windowing
from sunsieve.plans.dates import ARCHIVE_END
from sunsieve.plans.telemetry import create_live_run
from sunsieve.sinks.layouts import ALERTS, LATE_READINGS, LIVE_DEAD_LETTERS
from sunsieve.sinks.table import Table
from sunsieve.sources.feeds import ParquetFeed
from sunsieve.streaming import alert_jobs, sensor_jobs, window_jobs
from sunsieve.streaming.job import StreamJob, Until
from sunsieve.streaming.progress import LAG_ALERTS, PROGRESS, Monitor
from sunsieve.streaming.telemetry import Live, Processing, run_telemetry_job
from tests.support import (
    after_noon,
    create_df,
    land,
    make_payload,
    reading,
    records,
    collect_sorted_tuples,
)


def generate_readings(plants: int) -> list[dict]:
    """Generate eight hours of readings in arrival order, with faults, delays, duplicates and clock skew."""
    rng = random.Random(11)
    rows = []
    for plant in range(plants):
        is_faulty = False
        for slot in range(32):
            is_faulty ^= rng.random() < 0.3
            for _ in range(rng.choice([0, 1, 2, 6])):
                measured_at = after_noon(15 * slot, rng.randrange(0, 900, 30))
                delay = timedelta(
                    seconds=rng.choice([0, 0, 0, 30, 60, 270, 300, 1200, 7200])
                )
                clock_skew = timedelta(days=rng.random() < 0.01)
                row = reading(
                    measured_at + clock_skew,
                    event_id=f"e{rng.randrange(4000)}",
                    plant_id=f"p{plant}",
                    sensor_id=f"s{rng.randrange(4)}",
                    power_mw=round(
                        rng.uniform(0, 2) if is_faulty else rng.uniform(3.9, 4.1), 5
                    ),
                    humidity_pct=rng.choice([None, 50.0]),
                    publish_ts=measured_at + delay,
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
    return sorted(rows, key=lambda row: row["publish_ts"])


READINGS = generate_readings(plants=20)


def split_into_batches(rows: list, num_batches: int) -> list[list]:
    return [
        rows[i * len(rows) // num_batches : (i + 1) * len(rows) // num_batches]
        for i in range(num_batches)
    ]


@contextmanager
def crash_after_writing(table: Table):
    """Inject and expect a job failure after the next table write, before the batch is committed."""

    def write_then_fail(write, *args):
        write(*args)
        raise ConnectionError("the job was killed")

    expect_failure = pytest.raises(StreamingQueryException, match="killed")
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        for method_name in ("append", "upsert"):
            patch.setattr(
                table,
                method_name,
                partial(write_then_fail, getattr(table, method_name)),
            )
        yield


class StreamingHarness:
    """Run streaming jobs that share a landing directory, checkpoint and output table.

    Each run creates a new job to simulate a restart.
    """

    def __init__(
        self,
        spark,
        base_dir,
        store,
        layout,
        columns=schemas.SENSOR_READINGS,
        **job_options,
    ):
        self.table = Table.scratch(spark, "streamed", layout)
        self.land = partial(land, base_dir / "landing", columns)
        self.new_job = partial(
            StreamJob, spark, str(base_dir / "checkpoint"), **job_options
        )
        self._feed = ParquetFeed(str(base_dir / "landing"), columns)
        self._store = store

    def run(self, *batches, until=Until.CAUGHT_UP) -> Counter:
        for rows in batches:
            self.land(rows)
        job = self.new_job()
        source = replace(self._feed, batch_limit=1 if len(batches) > 1 else None)
        self._store(job, job.read(source), self.table)
        return job.run(until, every=timedelta(seconds=1))


JOBS = {
    "stream_final_windows": (
        window_jobs.store_final_windows,
        window_jobs.FINAL_WINDOWS,
    ),
    "stream_window_panes": (window_jobs.store_panes, window_jobs.PANES),
    "stream_sliding_anomalies": (
        window_jobs.store_sliding_anomalies,
        window_jobs.SLIDING_ANOMALIES,
    ),
    "stream_deduplicate": (
        sensor_jobs.store_unique_readings,
        sensor_jobs.UNIQUE_READINGS,
    ),
    "stream_sensor_status": (
        sensor_jobs.store_sensor_status,
        sensor_jobs.SENSOR_STATUS,
    ),
    "stream_sensor_outages": (
        partial(sensor_jobs.store_outages, watch_until=ARCHIVE_END),
        sensor_jobs.OUTAGES,
    ),
    "stream_sustained_alerts": (
        alert_jobs.store_sustained_alerts,
        alert_jobs.SUSTAINED_ALERTS,
    ),
}


def simulate_executor_loss(spark) -> None:
    """Remove all cached blocks and shuffle output to simulate losing every executor."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_windows_close_on_publish_time_and_ticks_despite_clock_skew(
    spark, tmp_path, caplog
):
    harness = StreamingHarness(
        spark, tmp_path, window_jobs.store_final_windows, window_jobs.FINAL_WINDOWS
    )
    harness.run(
        [reading(after_noon(1)), reading(after_noon(24 * 60), publish_ts=after_noon(2))]
    )
    drop_counts = harness.run(
        [
            reading(after_noon(3), publish_ts=after_noon(19)),
            reading(after_noon(-10), publish_ts=after_noon(19)),
        ]
    )
    assert drop_counts["too_late"] == 1
    assert harness.table.read().isEmpty()

    harness.new_job().tick(after_noon(20))
    with caplog.at_level("INFO", "sunsieve"):
        harness.run()
    assert collect_sorted_tuples(
        harness.table.read(), "slot_start", "reading_count", "late_count"
    ) == [(after_noon(0), 2, 1)]
    state_sizes = [
        entry.state_rows for entry in caplog.records if entry.message == "batch done"
    ]
    assert state_sizes == [2, 1]


def test_long_running_job_replays_failed_batch_unchanged_and_reads_new_files(
    spark, tmp_path
):
    attempts = []

    def store(job, readings_df, table):
        def process_batch(batch):
            attempts.append((batch.load_id, batch.started))
            if len(attempts) != 2:
                raise ConnectionError("the job was killed")
            harness.land([reading()])

        job.for_each_batch("watch", readings_df, process_batch)

    harness = StreamingHarness(spark, tmp_path, store, window_jobs.PANES)
    harness.land([reading()])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="killed"):
            harness.run(until=Until.STOPPED)
    assert attempts[0] == attempts[1] != attempts[2]


def test_panes_are_emitted_on_close_and_include_out_of_order_readings(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, window_jobs.store_panes, window_jobs.PANES, max_disorder=MINUTE
    )
    harness.run([reading(after_noon(0, seconds)) for seconds in (0, 59, 150)])
    assert collect_sorted_tuples(
        harness.table.read(), "pane_index", "reading_count"
    ) == [(0, 2)]
    # The watermark is at 90 s. One reading is within max_disorder; the other is behind the watermark.
    harness.run(
        [reading(after_noon(0, 100)), reading(after_noon(0, 30))], until=Until.DRAINED
    )
    assert collect_sorted_tuples(
        harness.table.read(), "pane_index", "reading_count"
    ) == [(0, 2), (1, 2), (2, 1)]
    with pytest.raises(RuntimeError, match="drained"):
        harness.run()


def test_outage_opens_when_sensor_stops_reporting_and_closes_on_recovery(
    spark, tmp_path
):
    harness = StreamingHarness(
        spark, tmp_path, sensor_jobs.store_outages, sensor_jobs.OUTAGES
    )
    harness.run([reading(after_noon(0)), reading(after_noon(61), sensor_id="other")])
    assert collect_sorted_tuples(harness.table.read(), "last_heard", "back_at") == [
        (after_noon(0), None)
    ]
    harness.run([reading(after_noon(90)), reading(after_noon(121), sensor_id="other")])
    assert collect_sorted_tuples(harness.table.read(), "last_heard", "back_at") == [
        (after_noon(0), after_noon(90))
    ]


def test_late_duplicate_with_earlier_timestamp_replaces_stored_reading(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, sensor_jobs.store_unique_readings, sensor_jobs.UNIQUE_READINGS
    )
    unrelated_reading = reading(after_noon(1), event_id="other")
    harness.run(
        [reading(after_noon(5)), unrelated_reading],
        [reading(after_noon(-24 * 60)), unrelated_reading],
    )
    assert collect_sorted_tuples(harness.table.read(), "event_ts") == [
        (after_noon(-24 * 60),),
        (after_noon(1),),
    ]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "checkpoint" / "unique")
    )
    assert not re.search("double|string", state_df.schema["value"].simpleString())


def test_dead_letter_rates_include_late_records_and_alert_above_threshold(
    spark, tmp_path
):
    alerts_table = Table.scratch(spark, "alerts", alert_jobs.DEAD_LETTER_RATES)
    store = partial(alert_jobs.store_dead_letter_rates, alerts=alerts_table)
    harness = StreamingHarness(
        spark, tmp_path, store, alert_jobs.DEAD_LETTER_RATES, schemas.DEAD_LETTERS
    )
    earlier_rows, later_rows = (
        [{"failure_timestamp": after_noon(minute, 59)}] for minute in (0, 5000)
    )
    harness.run(earlier_rows * 101 + later_rows * 100)
    with crash_after_writing(alerts_table):
        harness.run(earlier_rows)
    harness.run()
    assert collect_sorted_tuples(harness.table.read(), "error_count", "alert") == [
        (100, False),
        (102, True),
    ]
    assert collect_sorted_tuples(
        alerts_table.read(), "minute_start", "error_count"
    ) == [(after_noon(0), 102)]


def test_windows_wait_for_lagging_forecast_stream(spark, tmp_path):
    forecast_source = ParquetFeed(str(tmp_path / "forecasts"), schemas.POWER_FORECASTS)

    def store(job, readings_df, table):
        window_jobs.store_forecast_deviations(
            job, readings_df, job.read(forecast_source), table
        )

    def write_forecasts(*forecasts):
        rows = [
            (forecast_id, "north", after_noon(0), issued_at, "v1", power)
            for forecast_id, issued_at, power in forecasts
        ]
        land(tmp_path / "forecasts", schemas.POWER_FORECASTS, rows)

    harness = StreamingHarness(spark, tmp_path, store, window_jobs.FORECAST_DEVIATIONS)
    write_forecasts((1, after_noon(-60), 4))
    harness.run([reading(after_noon(1)), reading(after_noon(300))])
    assert harness.table.read().isEmpty()
    write_forecasts(
        (2, after_noon(10), 5),
        (3, after_noon(10), 2),
        (4, after_noon(12), float("nan")),
        (5, after_noon(15), 4),
    )
    harness.run(until=Until.DRAINED)
    columns = "slot_start", "forecast_id", "deviation", "inverter_failure"
    assert collect_sorted_tuples(harness.table.read(), *columns) == [
        (after_noon(0), 3, 1.0, True),
        (after_noon(300), None, None, False),
    ]


def test_new_rule_settings_take_effect_without_restart(spark, tmp_path):
    settings_versions = iter(
        [[], [(1, "north", "thermal_anomaly", 0, after_noon(-60))]]
    )
    dead_letter_table = Table.scratch(spark, "dead_letters", LIVE_DEAD_LETTERS)

    def store(job, readings_df, table):
        def load_settings():
            return create_df(spark, schemas.RULE_SETTINGS, next(settings_versions))

        window_jobs.store_with_changing_rules(
            job, readings_df, load_settings, table, dead_letter_table
        )

    harness = StreamingHarness(spark, tmp_path, store, window_jobs.RULE_OUTCOMES)
    harness.run(
        [reading(after_noon(0)), reading(after_noon(30))], [reading(after_noon(60))]
    )
    assert collect_sorted_tuples(harness.table.read(), "slot_start", "failed") == [
        (after_noon(0), False),
        (after_noon(30), True),
    ]
    assert collect_sorted_tuples(dead_letter_table.read(), "slot_start") == [
        (after_noon(30),)
    ]


def make_messages(readings: list[dict]) -> list[tuple]:
    """Serialize readings as raw messages, deliberately truncating every tenth payload."""
    messages = []
    for message_id, row in enumerate(readings):
        fields = {key: value for key, value in row.items() if not key.endswith("_ts")}
        payload = make_payload(**fields, timestamp=row["event_ts"].isoformat())
        messages.append(
            (
                message_id,
                row["publish_ts"],
                payload if message_id % 10 else payload[:40],
            )
        )
    return messages


def make_live_with_all_tables(spark, panes: bool = True) -> Live:
    alerts_table, late_readings_table, *monitor_tables = (
        Table.scratch(spark, "side", layout)
        for layout in (ALERTS, LATE_READINGS, PROGRESS, LAG_ALERTS)
    )
    live_mode = create_live_run(spark, panes)
    return replace(
        live_mode,
        alerts=alerts_table,
        late_readings=late_readings_table,
        monitor=Monitor(*monitor_tables),
    )


@pytest.mark.parametrize("panes", [True, False])
def test_live_job_handles_extreme_timestamps(spark, tmp_path, panes):
    timestamps = [
        "0001-01-01T00:00:00+23:00",
        "9999-12-31T23:59:59-23:00",
        "2025-06-12T12:00:00Z",
    ]
    messages = [
        (message_id, after_noon(0), make_payload(timestamp=ts))
        for message_id, ts in enumerate(timestamps)
    ]
    land(tmp_path / "landing", schemas.RAW_MESSAGES, messages)
    source = ParquetFeed(str(tmp_path / "landing"))
    result = run_telemetry_job(spark, source, create_live_run(spark, panes))
    assert (result.windows.count(), result.dropped["too_late"]) == (2, 1)


def test_reads_file_with_old_modification_time(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, sensor_jobs.store_unique_readings, sensor_jobs.UNIQUE_READINGS
    )
    harness.run([reading(event_id="new")])
    harness.land([reading(event_id="restored")])
    os.utime(tmp_path / "landing" / "1.parquet", (1e9 - 8 * 86_400,) * 2)
    harness.run()
    assert collect_sorted_tuples(harness.table.read(), "event_id") == [
        ("new",),
        ("restored",),
    ]


def test_sensor_status_update_rewrites_only_affected_bucket(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, sensor_jobs.store_sensor_status, sensor_jobs.SENSOR_STATUS
    )
    harness.run(
        [reading(sensor_id=f"s{n}") for n in range(40)],
        [reading(after_noon(2000), sensor_id="s7")],
    )
    assert (
        len(harness.table.partitions()) > 8 and len(harness.table.unused_folders()) == 1
    )


def test_tick_does_not_advance_watermark_past_pending_files(
    spark, tmp_path, side_by_side
):
    def assert_no_dropped_readings(job_name: str) -> None:
        harness = StreamingHarness(spark, tmp_path / job_name, *JOBS[job_name])
        harness.new_job().tick(after_noon(60))
        drop_counts = harness.run(
            *([reading(after_noon(minute))] * 2 for minute in (1, 2, 3))
        )
        assert not +drop_counts
        assert (
            sum(
                count
                for (count,) in collect_sorted_tuples(
                    harness.table.read(), "reading_count"
                )
            )
            == 6
        )

    side_by_side(
        assert_no_dropped_readings, ["stream_window_panes", "stream_final_windows"]
    )


@pytest.mark.parametrize("batch_limit", [None, 1])
def test_long_running_job_flushes_last_pane_when_source_is_idle(
    spark, tmp_path, batch_limit
):
    """The source has an hour-old backlog of three files and receives no further input."""
    one_hour_ago = datetime.now(UTC) - 60 * MINUTE
    for message_id in range(3):
        overheating_payload = make_payload(
            timestamp=one_hour_ago.isoformat(), module_temp_c=90, power_mw=3
        )
        land(
            tmp_path,
            schemas.RAW_MESSAGES,
            [(message_id, one_hour_ago, overheating_payload)],
        )
    live_mode = replace(make_live_with_all_tables(spark), until=Until.STOPPED)
    source = ParquetFeed(str(tmp_path), batch_limit=batch_limit)
    processing_config = Processing(Windowing(firing_period=timedelta(seconds=2)))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_telemetry_job, spark, source, live_mode, processing_config
        )
        deadline = time.monotonic() + 120
        while not (
            live_mode.alerts.partitions()
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert not +future.result().dropped
    assert collect_sorted_tuples(live_mode.telemetry.read(), "reading_count") == [(3,)]
    assert collect_sorted_tuples(live_mode.alerts.read(), "rule_name") == [
        ("thermal_anomaly",)
    ]
    assert (one_hour_ago,) in collect_sorted_tuples(
        live_mode.monitor.samples.read(), "oldest_pending_ts"
    )
    assert ("system_lag",) in collect_sorted_tuples(
        live_mode.monitor.alerts.read(), "alert_type"
    )


@pytest.mark.parametrize("panes", [True, False])
def test_live_micro_batch_runs_at_most_eight_spark_jobs(spark, tmp_path, panes):
    land(tmp_path, schemas.RAW_MESSAGES, make_messages(READINGS))
    live_mode = create_live_run(spark, panes)
    get_job_count = spark._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    run_telemetry_job(spark, ParquetFeed(str(tmp_path)), live_mode)
    assert get_job_count() - initial_job_count <= 8
