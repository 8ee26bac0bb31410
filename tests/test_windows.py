"""Tests for tumbling and sliding windows, metric rounding and panes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from sunsieve.functions.times import EPOCH, MICROSECOND, MINUTE
from sunsieve.operators import panes, windows
from sunsieve.operators.skew import SKEW_THRESHOLD_CONF
from sunsieve.operators.windows import Windowing
from sunsieve.schemas import SENSOR_READINGS, TELEMETRY
from tests.support import (
    NOON,
    after_noon,
    create_df,
    reading,
    records,
    collect_sorted_tuples,
    window,
)


def test_window_metrics_aggregates_two_readings(spark):
    rows = [
        reading(after_noon(1), lmd_ghi=1000, power_mw=4, module_temp_c=40),
        reading(after_noon(2), lmd_ghi=800, power_mw=2, module_temp_c=30),
    ]
    [result] = records(windows.window_metrics(create_df(spark, SENSOR_READINGS, rows)))
    assert list(result.values()) == [
        "north",
        NOON,
        after_noon(1),
        after_noon(2),
        900,
        3,
        4,
        2,
        35,
        2,
    ]


def test_windows_are_half_open_before_and_after_epoch(spark):
    timestamps = [after_noon(15) - MICROSECOND, after_noon(15), EPOCH - MICROSECOND]
    rows = [*map(reading, timestamps), reading(plant_id=""), reading(plant_id="NORTH")]
    result_df = windows.window_metrics(create_df(spark, SENSOR_READINGS, rows))
    assert collect_sorted_tuples(result_df, "plant_id", "slot_start") == [
        ("NORTH", NOON),
        ("north", EPOCH - 15 * MINUTE),
        ("north", NOON),
        ("north", after_noon(15)),
        ("unknown", NOON),
    ]


def test_rounding_is_half_to_even_on_the_exact_decimal_mean(spark):
    rng = random.Random(3)
    groups = [[45.2, 45.3], [45.3, 45.4], [2.675], [0.35]]
    groups += [[0.00005], [0.0001, 1e-25], [0.1 + 0.2, 0]]
    for _ in range(2000):
        decimal_places = rng.choice([1, 2, 4, 5, 6, 17])
        group_size = rng.choice([1, 2, 4])
        groups.append(
            [round(rng.uniform(0, 40), decimal_places) for _ in range(group_size)]
        )
    rows = [
        reading(plant_id=str(i), lmd_ghi=value, power_mw=value, module_temp_c=-value)
        for i, values in enumerate(groups)
        for value in values
    ]
    for row in records(
        windows.window_metrics(create_df(spark, SENSOR_READINGS, rows).repartition(3))
    ):
        exact_values = [Fraction(repr(value)) for value in groups[int(row["plant_id"])]]
        mean = sum(exact_values) / len(exact_values)
        assert row["avg_ghi"] == float(round(mean, 2))
        assert row["avg_power_mw"] == float(round(mean, 4))
        assert row["avg_module_temp_c"] == float(round(-mean, 1))
        assert row["max_power_mw"] == float(round(max(exact_values), 4))


@pytest.mark.parametrize(("size", "slide"), [(15, 5), (10, 4), (3, 7)])
def test_sliding_windows_support_arbitrary_size_and_slide(spark, size, slide):
    minute_offsets = [0, 0, 2.5, 5, 14.99, 15, 31]
    readings_df = create_df(
        spark, SENSOR_READINGS, [reading(EPOCH + m * MINUTE) for m in minute_offsets]
    )
    result_df = windows.sliding_window_metrics(
        readings_df, size * MINUTE, slide * MINUTE
    )
    window_starts = range(-5 * slide, 40, slide)
    expected = Counter(
        EPOCH + s * MINUTE
        for s in window_starts
        for m in minute_offsets
        if s <= m < s + size
    )
    assert collect_sorted_tuples(result_df, "frame_start", "reading_count") == sorted(
        expected.items()
    )


def test_merge_panes_deduplicates_and_weights_by_reading_count(spark):
    first_pane = window(event_id="a", avg_power_mw=1, reading_count=3)
    second_pane = window(event_id="b", window_start=after_noon(5), avg_power_mw=5)
    next_window_pane = window(
        event_id="c", window_start=after_noon(15), avg_power_mw=0.1, reading_count=3
    )
    merged_df = windows.merge_panes(
        create_df(
            spark, TELEMETRY, [first_pane, first_pane, second_pane, next_window_pane]
        )
    )
    assert collect_sorted_tuples(
        merged_df, "pane_count", "reading_count", "avg_power_mw"
    ) == [(1, 3, 0.1), (2, 4, 2)]


def compute_expected_panes(rows: list[dict], window_config: Windowing) -> list[tuple]:
    """Compute panes sequentially in publish order. All rows must belong to the window starting at noon."""
    window_end = NOON + window_config.size
    period = window_config.firing_period
    panes_by_plant = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["publish_ts"]):
        publish_ts, plant_panes = row["publish_ts"], panes_by_plant[row["plant_id"]]
        if publish_ts >= window_end + window_config.lateness:
            continue
        if not plant_panes or publish_ts >= plant_panes[-1]["closes"]:
            close_ts = (
                min(publish_ts + period, window_end)
                if publish_ts < window_end
                else publish_ts + period
            )
            timing = (
                "late"
                if publish_ts >= window_end
                else "on_time" if publish_ts >= window_end - period else "early"
            )
            plant_panes.append({"closes": close_ts, "timing": timing, "count": 0})
        plant_panes[-1]["count"] += 1
    return sorted(
        (plant_id, pane_index, pane["timing"], pane["count"])
        for plant_id, plant_panes in panes_by_plant.items()
        for pane_index, pane in enumerate(plant_panes)
    )


@pytest.mark.parametrize(
    ("windowing", "phases"),
    [
        (Windowing(), panes.PHASES),
        (Windowing(), 7),
        (Windowing(10 * MINUTE, 2 * MINUTE, timedelta(seconds=47)), 2),
    ],
)
def test_panes_match_sequential_reference_implementation(
    spark, setting, windowing, phases
):
    setting(SKEW_THRESHOLD_CONF, 30 if phases < panes.PHASES else 1000)
    rng = random.Random(phases)
    rows = [
        reading(
            plant_id=f"{count}/{decimal_places}",
            publish_ts=after_noon(0, round(rng.uniform(-90, 1260), decimal_places)),
        )
        for count in (1, 5, 40, 300, 8000)
        for decimal_places in (-1, 0, 6)
        for _ in range(count)
    ]
    partials_df = panes.build_published_partials(
        create_df(spark, SENSOR_READINGS, rows), windowing
    )
    result_df = panes.aggregate_panes(partials_df, windowing, phases)
    expected = compute_expected_panes(rows, windowing)
    assert (
        collect_sorted_tuples(
            result_df, "plant_id", "pane_index", "timing", "reading_count"
        )
        == expected
    )


def test_window_config_rejects_zero_size():
    with pytest.raises(ValueError):
        Windowing(size=timedelta(0))
