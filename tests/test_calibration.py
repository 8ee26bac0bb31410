"""Tests comparing the exact per-plant fits with iterative reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from sunsieve.learning import calibration
from sunsieve.schemas import SENSOR_READINGS
from sunsieve.sources.tables import read_table
from tests.support import assert_same_rows, create_df, reading, records


def generate_readings() -> list[dict]:
    rng = random.Random(4)

    def make_readings(plant_id: str, **columns) -> list[dict]:
        rows = zip(*columns.values())
        return [
            reading(plant_id=plant_id, **dict(zip(columns, values))) for values in rows
        ]

    ghi_values = [rng.uniform(0, 1200) for _ in range(3000)]
    return [
        *make_readings("two levels", power_mw=[1] * 6 + [5] * 6),
        *make_readings(
            "balanced", lmd_ghi=[100.1, 200.2, 300.3] * 4, power_mw=[0, 0, 9] * 4
        ),
        *make_readings("all equal", power_mw=[4] * 12),
        *make_readings("too few", power_mw=[4] * 9),
        *make_readings("exactly three deviations", module_temp_c=[25.1] * 9 + [60.3]),
        *make_readings(
            "many passes", module_temp_c=[20] * 50 + [20 + 90 / 2**i for i in range(20)]
        ),
        *make_readings(
            "noisy",
            lmd_ghi=ghi_values,
            power_mw=[
                ghi * rng.choice([0, 0.005, 0.0051, 0.0052, 0.03]) for ghi in ghi_values
            ],
            module_temp_c=[
                40 + max(-50, min(0.002 / rng.gauss(), 50)) for _ in ghi_values
            ],
        ),
    ]


@pytest.fixture(scope="module", params=["sample", "made up"])
def readings(request, spark):
    if request.param == "sample":
        return read_table(spark, request.getfixturevalue("data_dir"), "sensor_readings")
    return create_df(spark, SENSOR_READINGS, generate_readings())


def group_daytime_readings_by_plant(readings) -> dict[str, list[dict]]:
    rows_by_plant = defaultdict(list)
    for row in records(readings):
        if row["lmd_ghi"] >= 50:
            rows_by_plant[row["plant_id"]].append(row)
    return rows_by_plant


def huber_factor_by_bisection(rows: list[dict]) -> float:
    x = np.array(
        [r["lmd_ghi"] * (1 - max(r["module_temp_c"] - 25, 0) * 0.004) for r in rows]
    )
    power = np.array([row["power_mw"] for row in rows])
    root_bounds = []
    for target in (1e-9, -1e-9):
        low, high = -1.0, 4.0
        for _ in range(70):
            mid = (low + high) / 2
            is_above_target = x @ np.clip(power - mid * x, -0.25, 0.25) > target
            low, high = (mid, high) if is_above_target else (low, mid)
        root_bounds.append(low)
    return sum(root_bounds) / 2


@pytest.mark.parametrize("bucket_width", [2e-5, 3e-3])
def test_robust_factor_matches_huber_bisection(readings, bucket_width):
    expected = [
        dict(
            plant_id=plant,
            reading_count=len(rows),
            fitted_factor=huber_factor_by_bisection(rows),
        )
        for plant, rows in group_daytime_readings_by_plant(readings).items()
        if len(rows) >= 10
    ]
    factors_df = calibration.robust_plant_factor(readings, bucket_width=bucket_width)
    assert_same_rows(records(factors_df), expected)


def reference_sigma_clip(rows: list[dict]) -> dict:
    rises = [
        Fraction(repr(round(row["module_temp_c"] - row["ambient_temp_c"], 6)))
        for row in rows
    ]
    while True:
        mean = sum(rises) / len(rises)
        variance = sum((rise - mean) ** 2 for rise in rises) / len(rises)
        inliers = [rise for rise in rises if (rise - mean) ** 2 <= 9 * variance]
        if inliers == rises:
            return dict(
                kept_count=len(rises),
                mean_rise_c=float(mean),
                stddev_rise_c=variance**0.5,
            )
        rises = inliers


def test_clipped_baseline_matches_iterative_sigma_clipping(readings):
    expected = [
        dict(plant_id=plant, reading_count=len(rows), **reference_sigma_clip(rows))
        for plant, rows in group_daytime_readings_by_plant(readings).items()
    ]
    assert_same_rows(
        records(calibration.clipped_temperature_baseline(readings)), expected
    )
