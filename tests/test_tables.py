"""Tests for output tables and their maintenance, including interrupted and retried runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from sunsieve import files, schemas
from sunsieve.analytics import reports
from sunsieve.contract import MESSAGE_CONTRACT
from sunsieve.operators.dead_letters import DETECT_STEP, PARSE_STEP
from sunsieve.sinks import maintenance
from sunsieve.sinks.layouts import DEAD_LETTERS, TELEMETRY
from sunsieve.sinks.table import RETAINED_VERSIONS, Table, TableError
from tests.support import (
    NOON,
    after_noon,
    create_df,
    make_payload,
    reading,
    collect_sorted_tuples,
    window,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def table(spark):
    return Table.scratch(spark, "test", TELEMETRY)


def make_telemetry_df(spark, *minute_offsets, **overrides):
    rows = [
        window(event_id=str(m), window_start=after_noon(m), **overrides)
        for m in minute_offsets
    ]
    return create_df(spark, schemas.TELEMETRY, rows)


def get_file_paths(df) -> set[Path]:
    return {
        Path(urlparse(row[0]).path)
        for row in df.select("_metadata.file_path").collect()
    }


def test_table_validates_existence_schema_and_location(spark, table, tmp_path):
    with pytest.raises(TableError, match="does not exist"):
        Table(spark, "never_made", TELEMETRY)
    with pytest.raises(TableError, match="must have the columns"):
        Table(spark, table.name, DEAD_LETTERS)
    (tmp_path / "precious").touch()
    with pytest.raises(TableError, match="not empty"):
        Table.create(spark, "never_made", TELEMETRY, str(tmp_path))


def test_appends_are_partitioned_clustered_and_idempotent(spark, table):
    df = make_telemetry_df(spark, 0, MINUTES_PER_DAY, plant_id="b").union(
        make_telemetry_df(spark, 5, plant_id="a")
    )
    table.append(df, "first")
    table.append(df, "first")
    table.append(df.limit(0), "empty")
    table.expect_rows(3)
    assert table.partitions() == {"2025-06-12", "2025-06-13"}
    [path] = get_file_paths(table.read(["2025-06-12"]))
    assert pq.ParquetFile(path).read()["plant_id"].to_pylist() == ["a", "b"]
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "ZSTD"
    with pytest.raises(TableError):
        table.expect_rows(4)


def test_reports_prune_older_partitions(spark, table):
    table.append(make_telemetry_df(spark, -MINUTES_PER_DAY, 0), "both")
    [old_file] = get_file_paths(table.read(["2025-06-11"]))
    # Deliberately corrupt the file so the query fails if this partition is scanned.
    old_file.write_bytes(b"not parquet")
    assert collect_sorted_tuples(
        reports.plants_alive(table.read(), after_noon(30)), "window_count"
    ) == [(1,)]


def test_table_instance_deletes_only_directories_it_wrote(spark, table):
    table.replace(make_telemetry_df(spark, 0))
    [preexisting_file] = get_file_paths(table.read())
    reopened_table = Table(spark, table.name, TELEMETRY)
    for _ in range(RETAINED_VERSIONS + 3):
        reopened_table.replace(make_telemetry_df(spark, 1))
    assert len(reopened_table.unused_folders()) == 1 + RETAINED_VERSIONS
    reopened_table.drop(reopened_table.partitions())
    assert len(reopened_table.unused_folders()) == 2 + RETAINED_VERSIONS
    reopened_table.purge()
    assert reopened_table.unused_folders() == [f"file:{preexisting_file.parent}"]
    assert preexisting_file.exists()


def test_retention_drops_only_fully_expired_partitions(spark, table):
    table.replace(
        make_telemetry_df(
            spark, -3 * MINUTES_PER_DAY, -2 * MINUTES_PER_DAY, MINUTES_PER_DAY
        )
    )
    retained_files = get_file_paths(table.read(["2025-06-10", "2025-06-13"]))
    assert (
        maintenance.drop_expired_partitions(
            table, after_noon(-720, -1), timedelta(days=2)
        )
        == set()
    )
    assert maintenance.drop_expired_partitions(
        table, after_noon(-720), timedelta(days=2)
    ) == {"2025-06-09"}
    assert maintenance.drop_expired_partitions(table, NOON, timedelta(days=2)) == set()
    assert get_file_paths(table.read()) == retained_files


def test_retried_backfill_does_not_lose_or_duplicate_rows(spark, table, monkeypatch):
    table.append(make_telemetry_df(spark, -MINUTES_PER_DAY, 1, 20), "one")
    table.append(make_telemetry_df(spark, 2, 20), "two")
    table.append(make_telemetry_df(spark, 3), "three")
    unaffected_files = get_file_paths(table.read(["2025-06-11"]))
    archive_df = create_df(
        spark,
        schemas.SENSOR_READINGS,
        [reading(after_noon(m)) for m in (4, 5, MINUTES_PER_DAY)],
    )

    original_alter, completed_calls = table._alter, []

    def fail_on_second_alter(change):
        if len(completed_calls) == 1:
            raise ConnectionError("the catalog went away")
        completed_calls.append(original_alter(change))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_alter", fail_on_second_alter)
        maintenance.backfill(archive_df, table)
    expected = [
        (after_noon(-MINUTES_PER_DAY), 1),
        (after_noon(4), 2),
        (after_noon(20), 1),
        (after_noon(20), 1),
        (after_noon(MINUTES_PER_DAY), 1),
    ]
    for _ in range(2):
        maintenance.backfill(archive_df, table)
        assert (
            collect_sorted_tuples(table.read(), "window_start", "reading_count")
            == expected
        )
    assert get_file_paths(table.read(["2025-06-11"])) == unaffected_files


def test_consolidates_selected_partitions_in_place(spark, table):
    for load_id in ("one", "two"):
        table.append(make_telemetry_df(spark, 0, 1, MINUTES_PER_DAY), load_id)
    maintenance.consolidate(table.read(["2025-06-12"]), table, ["2025-06-12"])
    expected = [
        ("0", "full"),
        ("1", "full"),
        (str(MINUTES_PER_DAY), "one"),
        (str(MINUTES_PER_DAY), "two"),
    ]
    assert collect_sorted_tuples(table.read(), "event_id", "load_id") == expected


def test_consolidation_rejects_missing_columns_and_nulls(spark, table):
    with pytest.raises(TableError, match="must have the columns"):
        maintenance.consolidate(make_telemetry_df(spark, 0).drop("avg_ghi"), table)
    with pytest.raises(TableError, match="lack a value"):
        maintenance.consolidate(make_telemetry_df(spark, 0, anomaly_type=None), table)


def test_dead_letter_replay_is_idempotent(spark):
    dead_letters = [
        ("a", make_payload().decode(), "timeout", NOON, PARSE_STEP),
        ("a", make_payload().decode(), "timeout", NOON, PARSE_STEP),
        ("b", make_payload().decode(), "timeout", NOON, PARSE_STEP),
        ("c", "", "empty", NOON, PARSE_STEP),
        ("d", make_payload().decode(), "no model", NOON, DETECT_STEP),
    ]
    recovered_table = Table.scratch(spark, "recovered", maintenance.RECOVERED_READINGS)
    remaining_table = Table.scratch(spark, "remaining", DEAD_LETTERS)
    for _ in range(2):
        dead_letters_df = create_df(spark, schemas.DEAD_LETTERS, dead_letters)
        outcomes_df = maintenance.replay_dead_letters(
            dead_letters_df, recovered_table, remaining_table
        )
    assert dict(collect_sorted_tuples(outcomes_df, "dead_letter_id", "outcome")) == {
        "a": "recovered",
        "b": "recovered",
        "c": "rejected",
        "d": "skipped",
    }
    assert collect_sorted_tuples(
        recovered_table.read(), "dead_letter_id", "event_ts"
    ) == [("a", NOON), ("b", NOON)]
    assert (
        collect_sorted_tuples(remaining_table.read(), *schemas.DEAD_LETTERS)
        == dead_letters[3:]
    )


def crash_after_calls(max_calls: int, func):
    """Wrap ``func`` to allow ``max_calls`` calls, then raise ``ConnectionError`` to simulate a crash."""
    remaining_calls = iter(range(max_calls))

    def wrapper(*args):
        if next(remaining_calls, None) is None:
            raise ConnectionError("the job was killed")
        return func(*args)

    return wrapper


def test_partial_append_completes_on_retry_after_maintenance(spark, table, monkeypatch):
    df = make_telemetry_df(spark, 0, MINUTES_PER_DAY)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "rename", crash_after_calls(2, files.rename))
        table.append(df, "batch")
    table.expect_rows(1)
    maintenance.backfill(
        create_df(spark, schemas.SENSOR_READINGS, [reading(after_noon(4))]), table
    )
    for _ in range(2):
        Table(spark, table.name, TELEMETRY).append(df, "batch")
        assert collect_sorted_tuples(table.read(), "window_start") == [
            (after_noon(4),),
            (after_noon(MINUTES_PER_DAY),),
        ]
        maintenance.compact(table)


def test_interrupted_compaction_never_exposes_duplicates(spark, table, monkeypatch):
    for minute in (0, 1):
        table.append(
            make_telemetry_df(spark, minute, MINUTES_PER_DAY + minute), f"load-{minute}"
        )
    expected = collect_sorted_tuples(table.read(), "event_id")
    for target, attr_name, max_calls in ((files, "rename", 1), (table, "_alter", 0)):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(
                target,
                attr_name,
                crash_after_calls(max_calls, getattr(target, attr_name)),
            )
            maintenance.compact(table)
        assert collect_sorted_tuples(table.read(), "event_id") == expected
    assert len(maintenance.compact(table)) == 2
    assert maintenance.compact(table) == set()
    assert collect_sorted_tuples(table.read(), "event_id") == expected
    assert len(get_file_paths(table.read())) == 2


def test_compaction_aborts_on_concurrent_append(spark, table, monkeypatch):
    table.append(make_telemetry_df(spark, 0), "first")
    original_write = table._write

    def write_with_concurrent_append(df):
        Table(spark, table.name, TELEMETRY).append(
            make_telemetry_df(spark, 1), "second"
        )
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_with_concurrent_append)
    with pytest.raises(TableError, match="meanwhile"):
        maintenance.compact(table)
    table.expect_rows(2)


def test_dropped_table_can_be_reregistered_from_its_location(spark, table):
    table.append(make_telemetry_df(spark, -9 * MINUTES_PER_DAY, 0, 0), "one")
    maintenance.run_table_maintenance(table, NOON, timedelta(days=2))
    table.append(make_telemetry_df(spark, 1, MINUTES_PER_DAY), "two")
    spark.sql(f"DROP TABLE {table.name}")
    with pytest.raises(TableError, match="holds no table"):
        Table.create(spark, table.name, DEAD_LETTERS, table.location)
    restored_table = Table.create(spark, table.name, TELEMETRY, table.location)
    restored_table.append(make_telemetry_df(spark, -9 * MINUTES_PER_DAY, 0, 0), "one")
    assert collect_sorted_tuples(restored_table.read(), "window_start") == [
        (after_noon(0),),
        (after_noon(1),),
        (after_noon(MINUTES_PER_DAY),),
    ]


def test_single_partition_write_does_not_list_other_partitions(
    spark, table, monkeypatch
):
    table.append(make_telemetry_df(spark, -MINUTES_PER_DAY, 0), "one")
    original_glob, listings = files.glob, []
    monkeypatch.setattr(
        files,
        "glob",
        lambda *args: listings.append(original_glob(*args)) or listings[-1],
    )
    table.append(make_telemetry_df(spark, 1), "two")
    table.upsert(make_telemetry_df(spark, 1, 2), ["event_id"], ["2025-06-12"])
    assert listings and "2025-06-11" not in str(listings)
    table.expect_rows(4)


def test_relaxed_contract_recovers_dead_letters(spark):
    dead_letters = [
        ("a", make_payload(lmd_ghi=1600).decode(), "lmd_ghi: range", NOON, PARSE_STEP)
    ]
    relaxed_contract = tuple(
        replace(f, maximum=2000) if f.name == "lmd_ghi" else f for f in MESSAGE_CONTRACT
    )
    recovered_table = Table.scratch(spark, "recovered", maintenance.RECOVERED_READINGS)
    remaining_table = Table.scratch(spark, "remaining", DEAD_LETTERS)
    for contract, expected in ((MESSAGE_CONTRACT, []), (relaxed_contract, [(1600,)])):
        dead_letters_df = create_df(spark, schemas.DEAD_LETTERS, dead_letters)
        maintenance.replay_dead_letters(
            dead_letters_df, recovered_table, remaining_table, contract
        )
        assert collect_sorted_tuples(recovered_table.read(), "lmd_ghi") == expected
