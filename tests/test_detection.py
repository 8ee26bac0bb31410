"""Tests for prediction, rules, alert messages, and dead-lettering of scoring or format failures."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sunsieve.operators import rules
from sunsieve.operators.dead_letters import DETECT_STEP, FORMAT_STEP
from sunsieve.operators.detection import (
    THRESHOLD_COLUMNS,
    alerts,
    detect,
    with_thresholds,
)
from sunsieve.operators.formatting import format_windows
from sunsieve.operators.prediction import python_model
from sunsieve.operators.windows import deduplicate_panes
from sunsieve.schemas import RULE_SETTINGS, TELEMETRY
from tests.support import after_noon, create_df, records, collect_sorted_tuples, window

# Each case pairs (irradiance, power, module temperature) with (prediction, anomaly type, score).
CASES = {
    "normal": ((800, 4, 25), (4, "none", 0)),
    "hot": ((1000, 3.6, 95), (3.6, "thermal_anomaly", 10 / 85)),
    "on the thermal limit": ((1000, 3.8, 85), (3.8, "none", 0)),
    "night": ((0, 0, 10), (0, "none", 0)),
    "dark but producing": ((10, 0.05, 20), (0.05, "irradiance_drop", 0.8)),
    "on the deviation limit": ((800, 3, 25), (4, "none", 0)),
    "too little power": ((600, 1, 25), (3, "inverter_failure", 2 / 3)),
    "a tie goes to the earlier rule": ((0, 1, 200), (0, "thermal_anomaly", 1)),
    "the strongest wins": ((1000, 0, 90), (3.7, "inverter_failure", 1)),
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        window(plant_id=name, avg_ghi=ghi, avg_power_mw=power, avg_module_temp_c=temp)
        for name, ((ghi, power, temp), _) in CASES.items()
    ]
    return create_df(spark, TELEMETRY, rows)


def collect_by_case(df) -> dict[str, dict]:
    return {row["plant_id"]: row for row in records(df)}


def test_default_model_and_rules(cases):
    for name, row in collect_by_case(detect(cases)).items():
        actual = row["predicted_power_mw"], row["anomaly_type"], row["anomaly_score"]
        assert actual == pytest.approx(CASES[name][1]), name
        assert row["failure"] is None


def test_custom_rules_preserve_labels_and_require_positive_score(cases):
    custom_rules = [
        rules.Rule("idle", F.col("avg_power_mw") == 0, F.lit(0.5)),
        rules.Rule("noted", F.lit(True), F.lit(-1)),
    ]
    scored = collect_by_case(detect(cases, rules=custom_rules))
    assert scored["night"]["anomaly_type"] == "idle"
    assert scored["night"]["fired_rules"] == ["idle", "noted"]
    assert (scored["hot"]["anomaly_type"], scored["hot"]["anomaly_score"]) == (
        "none",
        0,
    )


def test_each_fired_rule_emits_an_alert_message(cases):
    result = alerts(cases.filter("plant_id = 'the strongest wins' OR avg_ghi = 10"))
    assert collect_sorted_tuples(result, "is_strongest", "message") == [
        (False, "Temperatura media del módulo (90.0°C) excede umbral de 85.0°C"),
        (
            True,
            "Desviación de potencia (100.0%) excede umbral de 25%. "
            "Real: 0.00 MW, Predicho: 3.70 MW",
        ),
        (True, "GHI medio (10.0 W/m²) anormalmente bajo con potencia activa (0.05 MW)"),
    ]


def test_python_model_failures_are_isolated_per_window(cases):
    def predict(row):
        return {"hot": None, "normal": float("nan")}.get(
            row.plant_id, 1800 / row.avg_ghi
        )

    scored = collect_by_case(detect(cases, python_model(predict)))
    assert scored["too little power"]["anomaly_score"] == pytest.approx(2 / 3)
    assert scored["night"]["failure"].startswith("ZeroDivisionError")
    assert scored["night"]["anomaly_type"] is None
    assert "nan" in scored["normal"]["failure"]
    assert (scored["hot"]["predicted_power_mw"], scored["hot"]["failure"]) == (
        None,
        None,
    )


def test_routes_each_window_to_output_or_dead_letters_with_failed_step(spark):
    rows = [
        window(plant_id="fine", avg_module_temp_c=-5),
        window(plant_id="divides by zero"),
        window(plant_id="incomplete", avg_module_temp_c=-5, max_power_mw=None),
    ]
    formatted = format_windows(
        detect(create_df(spark, TELEMETRY, rows), rules=[rules.thermal_rule(0)])
    )
    assert collect_sorted_tuples(formatted.rows, "plant_id", "pane_index") == [
        ("fine", 0)
    ]
    assert collect_sorted_tuples(formatted.rows, "event_id") == collect_sorted_tuples(
        formatted.rows.repartition(2), "event_id"
    )
    dead_letters = collect_by_case(formatted.dead_letters)
    failed_steps = {plant: row["failed_step"] for plant, row in dead_letters.items()}
    assert failed_steps == {"divides by zero": DETECT_STEP, "incomplete": FORMAT_STEP}
    assert dead_letters["incomplete"]["error_message"] == "max_power_mw is required"
    assert (
        json.loads(dead_letters["divides by zero"]["original_payload"])["avg_ghi"]
        == 800
    )


def test_applies_thresholds_effective_at_slot_start(spark):
    rows = [
        window(event_id=str(minutes), window_start=after_noon(minutes))
        for minutes in (0, 15, 30)
    ]
    settings = [
        (1, "north", "thermal_anomaly", 60, after_noon(15)),
        (2, "north", "thermal_anomaly", 70, after_noon(15)),
        (3, "north", "inverter_failure", None, after_noon(15, 1)),
        (4, "north", "soiling", 1, after_noon(-60)),
        (5, "south", "irradiance_drop", 1, after_noon(-60)),
    ]
    result = with_thresholds(
        deduplicate_panes(create_df(spark, TELEMETRY, rows)),
        create_df(spark, RULE_SETTINGS, settings),
    )
    assert collect_sorted_tuples(result, "slot_start", *THRESHOLD_COLUMNS.values()) == [
        (after_noon(0), 85, 50, 0.25),
        (after_noon(15), 70, 50, 0.25),
        (after_noon(30), 70, 50, None),
    ]
