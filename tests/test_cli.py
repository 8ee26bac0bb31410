"""Tests for the CLI and the input feeds that only the CLI uses."""

from __future__ import annotations

import json
import logging
import os
import subprocess
import sys
from pathlib import Path

import pytest

from sunsieve import cli
from sunsieve.schemas import RAW_MESSAGES
from sunsieve.sources.feeds import kafka_to_raw_messages
from tests.support import (
    NOON,
    after_noon,
    create_df,
    land,
    make_payload,
    collect_sorted_tuples,
)


@pytest.fixture
def sunsieve(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr()

    yield run_cli
    logger = logging.getLogger("sunsieve")
    logger.handlers.clear()
    logger.setLevel(logging.NOTSET)


@pytest.fixture
def messages(tmp_path):
    """Write a JSONL file with two valid messages and one line of deliberately invalid UTF-8."""
    path = tmp_path / "messages.jsonl"
    path.write_bytes(
        b"\n".join(
            [make_payload(), make_payload(plant_id="south", power_mw=1), b"\xff{}"]
        )
    )
    os.utime(path, (after_noon(1).timestamp(),) * 2)
    return path


def test_list_and_query(sunsieve, spark, data_dir, tmp_path):
    assert "report_station_power" in sunsieve("list").out
    empty_range = ["--set", "start=2020-01-01", "--set", "end=2020-01-02"]
    sunsieve(
        "query",
        "report_station_power",
        data_dir,
        *empty_range,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()
    with pytest.raises(SystemExit):
        sunsieve("query", "report_station_power", data_dir, "--set", "stop=2020-01-01")


def test_bounded_run_with_custom_rules(sunsieve, messages):
    run_args = ["run", messages, "--format", "jsonl", "--bounded"]
    stdout = sunsieve(*run_args).out
    assert "inverter_failure" in stdout and "payload: encoding" in stdout
    assert (
        "inverter_failure"
        not in sunsieve(*run_args, "--rule", "inverter_failure=0.9").out
    )


def test_table_lifecycle(sunsieve, spark, messages, tmp_path):
    def run_command(*args, now=after_noon(30)):
        return sunsieve("--table-prefix", "cli_", "--now", now.isoformat(), *args)

    streaming_args = ["--checkpoint", tmp_path / "job", "--until", "drained"]
    run_args = ["run", messages, "--format", "jsonl", *streaming_args]
    with pytest.raises(SystemExit):
        run_command(*run_args)
    run_command("create-tables", tmp_path / "tables")
    log_entries = [json.loads(line) for line in run_command(*run_args).err.splitlines()]
    assert [entry["message"] for entry in log_entries] == ["batch done", "run ended"]
    assert "south" in run_command("report", "alive").out
    assert "rejected" in run_command("replay").out

    run_command("consolidate")
    assert (
        collect_sorted_tuples(spark.table("cli_telemetry_validated"), "load_id")
        == [("full",)] * 2
    )
    unused_dirs = run_command("expire", now=after_noon(91 * 24 * 60)).out.splitlines()
    assert spark.table("cli_telemetry_validated").isEmpty()
    assert [path.split("/")[-3] for path in unused_dirs] == [
        *["telemetry_validated"] * 2,
        "dead_letter_queue",
    ]


def test_new_process_resumes_from_checkpoint_and_table_directories(
    sunsieve, spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    tables_dir = tmp_path / "tables"
    run_args = [
        "--tables",
        tables_dir,
        "run",
        feed_dir,
        "--whole-windows",
        "--checkpoint",
        tmp_path / "job",
    ]
    land(
        feed_dir,
        RAW_MESSAGES,
        [(1, after_noon(1), make_payload()), (2, after_noon(1), b"")],
    )
    sunsieve("--table-prefix", "before_", "create-tables", tables_dir)
    sunsieve("--table-prefix", "before_", *run_args, "--until", "caught-up")

    land(feed_dir, RAW_MESSAGES, [(3, after_noon(2), make_payload())])
    command = [
        sys.executable,
        "-m",
        "sunsieve",
        "--master",
        "local[2]",
        *run_args,
        "--until",
        "drained",
    ]
    environment = {**os.environ, "PYTHONPATH": str(Path(cli.__file__).parents[1])}
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)

    for report in ("alive", "dead-letters"):
        sunsieve("--table-prefix", "after_", "--tables", tables_dir, "report", report)
    assert collect_sorted_tuples(
        spark.table("after_telemetry_validated"), "reading_count"
    ) == [(2,)]
    assert collect_sorted_tuples(
        spark.table("after_dead_letter_queue"), "message_id"
    ) == [(2,)]


def test_converts_kafka_records_to_raw_messages(spark):
    columns = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    kafka_df = create_df(spark, columns, [(0, 7, NOON, b"{}"), (1, 7, NOON, None)])
    assert collect_sorted_tuples(
        kafka_to_raw_messages(kafka_df), "message_id", "publish_ts", "payload"
    ) == [
        (7, NOON, b"{}"),
        (2**48 + 7, NOON, b""),
    ]
