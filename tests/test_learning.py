"""Tests for trained models: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

import tracemalloc
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from sunsieve.learning.day_profiles import cluster_profiles
from sunsieve.operators.windows import window_metrics
from sunsieve.plans.dates import ARCHIVE_HOLDOUT, HISTORY_HOLDOUT
from tests.support import (
    after_noon,
    land,
    records,
    run_reference_sql,
    write_tables,
)

GRID_KEY = ["station_id", "grid_time"]
WINDOW_KEY = ["plant_id", "slot_start"]


def table(rows, key_columns: list[str]) -> pd.DataFrame:
    collected_rows = rows if isinstance(rows, list) else records(rows)
    return pd.DataFrame(collected_rows).set_index(key_columns).sort_index()


def mean_absolute_error_mw(result: pd.DataFrame, prediction_column: str) -> float:
    assert np.isfinite(result[prediction_column]).all()
    return (result[prediction_column] - result["actual_mw"]).abs().mean()


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def grid(data_dir):
    return pd.DataFrame(run_reference_sql(data_dir, "history_grid_load"))


@pytest.fixture(scope="module")
def other_future(data_dir, tmp_path_factory):
    """Write a dataset with the same training data but different holdout power and fault reports."""
    history = read_stored_rows(data_dir, "station_history")
    for row in history:
        if (
            row["date_time"] >= HISTORY_HOLDOUT + timedelta(hours=12)
            and row["local_power_output"]
        ):
            row["local_power_output"] *= 3
    readings = read_stored_rows(data_dir, "sensor_readings")
    plant_ids = sorted({row["plant_id"] for row in readings})
    hail_reports = [
        (-1 - i, plant, "hail", ARCHIVE_HOLDOUT, None, None)
        for i, plant in enumerate(plant_ids)
    ]
    return write_tables(
        tmp_path_factory.mktemp("future"),
        station_history=history,
        sensor_readings=readings,
        fault_reports=read_stored_rows(data_dir, "fault_reports") + hail_reports,
    )


def fault_f1_score(result: pd.DataFrame) -> float:
    predicted = result["predicted_type"] != "none"
    actual = result["actual_type"] != "none"
    true_positives = (
        actual & (result["predicted_type"] == result["actual_type"])
    ).sum()
    return 2 * true_positives / (predicted.sum() + actual.sum())


@pytest.mark.parametrize(
    ("levels", "clusters"), [([0.3] * 9, 1), ([0, 1] * 500 + [1e-6, 1e-5], 4)]
)
def test_no_empty_clusters_given_enough_distinct_profiles(spark, levels, clusters):
    rows = [
        (i, after_noon().date(), [float(level)] * 24) for i, level in enumerate(levels)
    ]
    schema = "station_id long, profile_date date, shape array<double>"
    result = records(cluster_profiles(spark.createDataFrame(rows, schema)))
    assert {row["cluster_id"] for row in result} == set(range(clusters))


def test_clustering_stops_when_reassignment_rate_is_within_tolerance(spark):
    shapes = np.random.default_rng(1).random((400, 24))
    rows = [(i, after_noon().date(), shape.tolist()) for i, shape in enumerate(shapes)]
    schema = "station_id long, profile_date date, shape array<double>"
    profiles_df = spark.createDataFrame(rows, schema)
    result = table(cluster_profiles(profiles_df, unsettled=0.1), ["station_id"])
    labels = result["cluster_id"].to_numpy()
    centroids = np.array(
        [shapes[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert 0 < (distances.argmin(axis=1) != labels).mean() <= 0.1
    assert np.allclose(
        distances[np.arange(len(labels)), labels], result["centre_distance"]
    )
