"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from sunsieve import workspace
from sunsieve.analytics.delivery import active_sensors
from sunsieve.learning.calibration import fit_plant_models
from sunsieve.plans import detection, quality, reports, telemetry
from sunsieve.sources.tables import read_table
from tests.support import collect_sorted_tuples


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain_query(query, mode: str = "formatted") -> str:
        query(spark, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_validation_parses_json_once_without_shuffle_or_python_udf(plan):
    plan_text = plan(telemetry.parse_readings)
    assert set(extract_operators(plan_text)) == {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }
    assert plan_text.count("from_json") == 1


def test_validation_codegen_stays_below_jit_method_size_limit(plan):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(telemetry.parse_readings, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_window_metrics_prunes_columns_and_preaggregates_before_single_shuffle(plan):
    plan_text = plan(telemetry.window_metrics)
    expected = ["Scan", "Project", "HashAggregate", "Exchange", "HashAggregate"]
    assert extract_operators(plan_text)[:5] == expected
    assert extract_operators(plan_text).count("Exchange") == 1
    assert re.search(r"ReadSchema: (.*)", plan_text)[1].count(":") == 5


def test_report_filters_are_pushed_down(plan):
    assert "GreaterThanOrEqual(window_start" in plan(reports.report_anomaly_summary)


@pytest.mark.parametrize(
    "query", [reports.report_dead_letter_summary, reports.lost_energy_ranking]
)
def test_top_n_limit_is_applied_before_shuffle(plan, query):
    assert extract_operators(plan(query)).count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "query",
    [detection.rule_backtest, detection.threshold_sweep, quality.contract_audit],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan(query))
    )


@pytest.mark.parametrize(
    "query", [detection.detect_anomalies, detection.plant_model_inference]
)
def test_downstream_filter_on_scored_windows_is_pushed_down(plan, query):
    plan_text = plan(
        lambda spark, data_dir: query(spark, data_dir).filter("plant_id = 'north'")
    )
    assert "EqualTo(plant_id,north)" in plan_text and "ExistingRDD" not in plan_text


def test_contract_audit_shuffles_only_by_field_id(plan):
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)", plan(quality.contract_audit))
    assert set(shuffle_keys) == {"field_id"}


def test_plant_models_scan_readings_once_without_shuffling_by_timestamp(plan):
    def fit_models(spark, data_dir):
        tables = (
            read_table(spark, data_dir, name)
            for name in ("sensor_readings", "fault_reports")
        )
        return fit_plant_models(*tables)

    plan_text = plan(fit_models)
    assert plan_text.count("sensor_readings.parquet") == 1
    assert not re.search(r"hashpartitioning\([^)]*event_ts", plan_text)


def test_distinct_estimates_are_independent_of_duplicates_and_partitioning(spark):
    def compute_estimates(num_rows: int, num_partitions: int):
        readings_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "string(id % 100000) AS event_id",
            "string(id % 100) AS plant_id",
            "string(id % 50000) AS sensor_id",
            "timestamp_seconds(id % 2 * 3600) AS event_ts",
        )
        return collect_sorted_tuples(
            active_sensors(readings_df), "grain", "sensor_estimate", "event_estimate"
        )

    baseline = compute_estimates(100_000, 1)
    assert baseline == compute_estimates(300_000, 7)
    assert baseline[0][1:] == pytest.approx((50_000, 100_000), rel=0.05)


def test_workspace_paths_use_directory_from_session_config(spark):
    configured_dir = spark.conf.get(
        workspace.CHECKPOINT_DIR_CONF, None
    ) or workspace.get_shared_dir(spark)
    assert workspace.make_unique_path(spark, "test").startswith(configured_dir)
