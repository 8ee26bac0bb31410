"""Spatial self-join that finds nearby plants without enumerating all pairs in dense areas.

Coordinates are converted to 3D Cartesian points, so a great-circle radius becomes a chord length
and the poles and date line need no special handling. Results are expressed as *zones*: a zone is a
single site or a grid cell, and two zones are paired only if all their plants are within the radius
of each other. Cell pairs that are only partly within range are subdivided until they are entirely
in or out of range, or contain few enough sites to compare directly.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.functions.literals import double
from sunsieve.workspace import checkpoint_dataframe

EARTH_RADIUS_KM = 6371.0
MAX_DIRECT_COMPARISONS = 1024
_AXES = "xyz"


class Neighbourhoods(NamedTuple):
    """Plants are neighbours iff one is in a ``zone`` and the other is in its ``near_zone``."""

    members: DataFrame
    """Maps ``plant_id`` to ``zone``; each plant belongs to a few zones."""
    pairs: DataFrame
    """Pairs of ``zone`` and ``near_zone``, listed in both directions."""


def build_neighbourhoods(
    plants_df: DataFrame,
    radius_km: float,
    max_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> Neighbourhoods:
    """Assign plants with coordinates to zones and pair the zones within ``radius_km``."""
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    points_df = _to_cartesian(plants_df)
    sites_df = checkpoint_dataframe(points_df.select("site", *_AXES).distinct())
    member_dfs = [points_df.selectExpr("plant_id", "site AS zone")]
    pair_dfs = []
    dense_pairs_df = None
    for level in count():
        cell_sql = _grid_cell_sql(chord_km / 2**level)
        site_cells_df = sites_df.selectExpr("*", f"{cell_sql} AS cell")
        bounds_df = site_cells_df.groupBy("cell").agg(
            F.expr(f"{_BOUNDING_BOX_SQL} AS box")
        )
        candidates_df = (
            _pair_adjacent_cells(bounds_df)
            if dense_pairs_df is None
            else _subdivide_cell_pairs(bounds_df, dense_pairs_df)
        )
        classified_df = checkpoint_dataframe(
            _classify_cell_pairs(candidates_df, chord_km, max_comparisons)
        )

        def zone_id_sql(cell_expr: str, level: int = level) -> str:
            return f"concat('cell {level} ', string({cell_expr}))"

        member_dfs.append(
            points_df.selectExpr("plant_id", f"{zone_id_sql(cell_sql)} AS zone")
        )
        near_pairs_df = classified_df.filter("verdict = 'near'")
        pair_dfs.append(
            near_pairs_df.selectExpr(
                f"{zone_id_sql('cell')} zone", f"{zone_id_sql('other')} near_zone"
            )
        )
        pair_dfs.append(
            _find_nearby_sites(
                classified_df.filter("verdict = 'few'"), site_cells_df, chord_km
            )
        )
        dense_pairs_df = classified_df.filter("verdict = 'crowded'")
        if dense_pairs_df.isEmpty():
            return Neighbourhoods(
                reduce(DataFrame.union, member_dfs), reduce(DataFrame.union, pair_dfs)
            )


_BOUNDING_BOX_SQL = "struct(count(*) AS sites, {})".format(
    ", ".join(f"min({axis}) AS min_{axis}, max({axis}) AS max_{axis}" for axis in _AXES)
)


def _to_cartesian(plants_df: DataFrame) -> DataFrame:
    radius = double(EARTH_RADIUS_KM)
    return plants_df.filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    ).selectExpr(
        "plant_id",
        "concat('site ', latitude, ' ', longitude) AS site",
        f"{radius} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{radius} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{radius} * sin(radians(latitude)) AS z",
    )


def _per_axis_sql(template: str) -> str:
    return (
        f"struct({', '.join(f'{template.format(axis)} AS {axis}' for axis in _AXES)})"
    )


def _within_distance_sql(offset_template: str, chord_km: float) -> str:
    """Build SQL testing that a vector, given as a per-axis template, has norm <= ``chord_km``."""
    squared_distance = " + ".join(
        f"pow({offset_template.format(axis)}, 2)" for axis in _AXES
    )
    return f"({squared_distance} <= {double(chord_km**2)})"


def _grid_cell_sql(cell_size_km: float) -> str:
    return _per_axis_sql(f"floor({{0}} / {double(cell_size_km)})")


def _pair_adjacent_cells(bounds_df: DataFrame) -> DataFrame:
    """Pair each cell with itself and up to 26 adjacent cells."""
    offsets = ", ".join(
        f"struct({x} x, {y} y, {z} z)" for x, y, z in product((-1, 0, 1), repeat=3)
    )
    return (
        bounds_df.selectExpr("*", f"explode(array({offsets})) AS step")
        .selectExpr("cell", "box", f"{_per_axis_sql('cell.{0} + step.{0}')} AS other")
        .join(bounds_df.selectExpr("cell AS other", "box AS other_box"), "other")
    )


def _subdivide_cell_pairs(bounds_df: DataFrame, dense_pairs_df: DataFrame) -> DataFrame:
    """Expand each dense pair from the previous level into up to 64 pairs of child cells."""
    parent_sql = _per_axis_sql("shiftright(cell.{0}, 1)")
    other_cells_df = bounds_df.selectExpr(
        f"{parent_sql} AS other_parent", "cell AS other", "box AS other_box"
    )
    return (
        dense_pairs_df.selectExpr("cell AS parent", "other AS other_parent")
        .join(bounds_df.selectExpr(f"{parent_sql} AS parent", "cell", "box"), "parent")
        .join(other_cells_df, "other_parent")
    )


def _classify_cell_pairs(
    candidates_df: DataFrame, chord_km: float, max_comparisons: int
) -> DataFrame:
    gap = (
        "greatest(box.min_{0} - other_box.max_{0}, other_box.min_{0} - box.max_{0}, 0)"
    )
    extent = "greatest(box.max_{0}, other_box.max_{0}) - least(box.min_{0}, other_box.min_{0})"
    category_sql = f"""
        CASE WHEN {_within_distance_sql(extent, chord_km)} THEN 'near'
             WHEN box.sites * other_box.sites <= {max_comparisons} THEN 'few'
             ELSE 'crowded'
        END"""
    return candidates_df.filter(_within_distance_sql(gap, chord_km)).selectExpr(
        "cell", "other", f"{category_sql} verdict"
    )


def _find_nearby_sites(
    cell_pairs_df: DataFrame, site_cells_df: DataFrame, chord_km: float
) -> DataFrame:
    return (
        cell_pairs_df.join(
            site_cells_df.selectExpr("cell", "struct(*) AS here"), "cell"
        )
        .join(site_cells_df.selectExpr("cell AS other", "struct(*) AS there"), "other")
        .filter(_within_distance_sql("here.{0} - there.{0}", chord_km))
        .selectExpr("here.site AS zone", "there.site AS near_zone")
    )
