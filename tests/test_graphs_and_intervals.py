"""Tests for connected components, fault clusters and report coverage against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from sunsieve.analytics.fault_clusters import fault_clusters
from sunsieve.operators.components import connected_components
from sunsieve.operators.coverage import with_first_report_fault_type
from sunsieve.operators.proximity import EARTH_RADIUS_KM, build_neighbourhoods
from sunsieve.plans import detection
from sunsieve.schemas import FAULT_REPORTS, PLANTS
from sunsieve.sources.tables import read_table
from tests.support import after_noon, create_df, records, collect_sorted_tuples

FAR_FUTURE = after_noon(10**9)


def test_long_shuffled_chain_and_star_graph_form_two_components(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7000, 7000),
    ]
    result = connected_components(
        create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert Counter(collect_sorted_tuples(result, "component")) == {
        (0,): 999,
        (2000,): 500,
    }


def haversine_km(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def brute_force_clusters(reports: list[dict], plants: list[dict]) -> list[tuple]:
    coordinates = {
        plant["plant_id"]: (plant["latitude"], plant["longitude"]) for plant in plants
    }

    def are_linked(a: dict, b: dict) -> bool:
        if any(
            x["started_at"] >= (y["ended_at"] or FAR_FUTURE)
            for x, y in ((a, b), (b, a))
        ):
            return False
        point_a, point_b = (
            coordinates.get(report["plant_id"], (None,)) for report in (a, b)
        )
        has_coords = None not in point_a + point_b
        return (
            a["plant_id"] == b["plant_id"]
            or has_coords
            and haversine_km(point_a, point_b) <= 10
        )

    clusters = {
        row["report_id"]: {(row["report_id"], row["plant_id"])} for row in reports
    }
    for a, b in combinations(reports, 2):
        if are_linked(a, b):
            merged = clusters[a["report_id"]] | clusters[b["report_id"]]
            clusters.update({report_id: merged for report_id, _ in merged})
    return sorted(
        (report_id, min(cluster)[0], len(cluster), len({plant for _, plant in cluster}))
        for report_id, cluster in clusters.items()
    )


def test_fault_clusters_match_brute_force_on_sample_data(spark, data_dir):
    inputs = (
        records(read_table(spark, data_dir, name))
        for name in ("fault_reports", "plants")
    )
    result = detection.fault_clusters(spark, data_dir)
    assert collect_sorted_tuples(result, *result.columns) == brute_force_clusters(
        *inputs
    )


@pytest.mark.parametrize("direct_comparisons", [1024, 16])
def test_fault_clusters_handle_pole_antimeridian_and_report_edge_cases(
    spark, direct_comparisons
):
    rng = random.Random(direct_comparisons)
    coordinates = [
        (rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2) % 360 - 180) for _ in range(120)
    ]
    coordinates += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(20)]
    coordinates += [coordinates[0]] * 5 + [(None, 180.0)] * 5
    plants = [
        {"plant_id": str(plant_id), "latitude": latitude, "longitude": longitude}
        for plant_id, (latitude, longitude) in enumerate(coordinates)
    ]
    reports = []
    for report_id in range(600):
        start, plant_id = 30 * rng.randrange(100), rng.choice(
            [0, *rng.sample(range(160), 4)]
        )
        end = after_noon(start + 30 * rng.randint(-1, 3)) if report_id % 200 else None
        reports.append(
            {
                "report_id": report_id,
                "plant_id": str(plant_id),
                "started_at": after_noon(start),
                "ended_at": end,
            }
        )
    inputs = create_df(spark, FAULT_REPORTS, reports), create_df(spark, PLANTS, plants)
    result = fault_clusters(*inputs, direct_comparisons=direct_comparisons)
    assert collect_sorted_tuples(result, *result.columns) == brute_force_clusters(
        reports, plants
    )


def test_pair_count_is_bounded_for_densely_located_plants(spark):
    plants_df = spark.range(20_000).selectExpr(
        "string(id) AS plant_id",
        "40 + id % 141 / 1e4 AS latitude",
        "id / 1e6 AS longitude",
    )
    assert build_neighbourhoods(plants_df, radius_km=10).pairs.count() <= 64


def test_assigns_fault_type_of_first_report_covering_window_midpoint(spark):
    rng = random.Random(2)
    reports = []
    for report_id in range(300):
        start = 7.5 * rng.randrange(-9000, 9000)
        end = (
            after_noon(start + 7.5 * rng.randint(-1, report_id * 3))
            if report_id < 295
            else None
        )
        reports.append(
            (report_id, rng.choice("ab"), str(report_id), after_noon(start), end, None)
        )
    slots = [
        (plant, after_noon(15 * slot))
        for plant in "abc"
        for slot in (*range(-5000, 5000, 7), 10**7)
    ]

    def get_first_fault_type(plant_id, slot_start):
        midpoint = slot_start + (after_noon(7.5) - after_noon(0))
        matches = (
            r
            for r in reports
            if r[1] == plant_id and r[3] <= midpoint < (r[4] or FAR_FUTURE)
        )
        return next((report[2] for report in matches), None)

    windows_df = create_df(
        spark, {"plant_id": "string", "slot_start": "timestamp"}, slots
    )
    result = with_first_report_fault_type(
        windows_df, create_df(spark, FAULT_REPORTS, reports)
    )
    assert collect_sorted_tuples(result, *result.columns) == [
        (*slot, get_first_fault_type(*slot)) for slot in slots
    ]
