"""Unsupervised outlier scoring for daytime windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.learning.window_features import (
    DEVIATIONS,
    compute_window_features,
    plant_baselines,
    with_deviations,
)
from sunsieve.operators.prediction import DAYLIGHT_GHI
from sunsieve.operators.windows import WINDOW_KEY
from sunsieve.workspace import checkpoint_dataframe

_MIN_SPREAD = 0.01


def outlier_scores(readings: DataFrame) -> DataFrame:
    """Compute an ``outlier_score`` from 0 to 1 for each window with daylight or positive power.

    Each deviation from the plant's baseline is centred on the fleet median and scaled by the fleet
    interdecile range. The score increases with that vector's Euclidean norm and is 0.5 at norm 1.
    """
    windows = checkpoint_dataframe(
        compute_window_features(readings).filter(
            f"avg_ghi >= {DAYLIGHT_GHI} OR avg_power_mw > 0"
        )
    )
    features = with_deviations(windows, plant_baselines(windows))
    # Deviations are bounded and rounded, so their cardinality is low enough for exact percentiles.
    fleet_percentiles = (
        features.unpivot([], list(DEVIATIONS), "name", "value")
        .groupBy("name", "value")
        .count()
        .groupBy("name")
        .agg(F.percentile("value", [0.1, 0.5, 0.9], F.col("count")).alias("deciles"))
        .agg(F.map_from_entries(F.collect_list(F.struct("name", "deciles"))))
        .scalar()
    )
    squared_terms = (
        f"""pow(({name} - fleet.{name}[1])
            / greatest(fleet.{name}[2] - fleet.{name}[0], {_MIN_SPREAD}), 2)"""
        for name in DEVIATIONS
    )
    return (
        features.withColumn("fleet", fleet_percentiles)
        .selectExpr(*WINDOW_KEY, f"sqrt({' + '.join(squared_terms)}) AS distance")
        .selectExpr(*WINDOW_KEY, "distance / (distance + 1) AS outlier_score")
    )
