"""Cluster fault reports that overlap in time at neighbouring plants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.functions.times import HOUR, to_micros
from sunsieve.operators.components import connected_components
from sunsieve.operators.coverage import OPEN_END_SENTINEL
from sunsieve.operators.ordered import running_max
from sunsieve.operators.proximity import MAX_DIRECT_COMPARISONS, build_neighbourhoods
from sunsieve.workspace import checkpoint_dataframe


def fault_clusters(
    reports: DataFrame,
    plants: DataFrame,
    radius_km: float = 10,
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Assign each report to a cluster using connected components.

    Two reports share an edge if each starts before the other ends, at the same plant or at plants
    within ``radius_km``. The cluster id is the smallest ``report_id`` in the cluster.
    """
    zone_members, zone_pairs = build_neighbourhoods(
        plants, radius_km, direct_comparisons
    )
    components = connected_components(
        _build_spanning_edges(reports, zone_members, zone_pairs)
    )
    clustered = reports.join(components, F.expr("report_id = node"), "left").selectExpr(
        "report_id", "plant_id", "coalesce(component, report_id) AS cluster_id"
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("report_count"),
        F.count_distinct("plant_id").alias("plant_count"),
    )
    return clustered.join(cluster_sizes, "cluster_id").select(
        "report_id", "cluster_id", "report_count", "plant_count"
    )


def _build_spanning_edges(
    reports: DataFrame, zone_members: DataFrame, zone_pairs: DataFrame
) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full overlap graph.

    In each nearby zone, a report is linked to the earlier report with the latest end time, if that
    one is still open. Any other open report in the zone overlaps it too, so is already in the same
    component.
    """
    nearby_zones = checkpoint_dataframe(zone_members.join(zone_pairs, "zone"))
    # A plant without coordinates gets a singleton zone, adjacent only to itself.
    fallback_zone_sql = "concat('plant ', plant_id)"
    intervals = reports.selectExpr(
        "report_id",
        "plant_id",
        "unix_micros(started_at) AS start",
        f"coalesce(unix_micros(ended_at), {OPEN_END_SENTINEL}) AS end",
    )

    def assign_zones(zone_col: str) -> DataFrame:
        zones = nearby_zones.select("plant_id", zone_col).distinct()
        zone = F.expr(f"coalesce({zone_col}, {fallback_zone_sql})")
        return intervals.join(zones, "plant_id", "left").withColumn("zone", zone)

    start_events = (
        assign_zones("zone")
        .filter("start < end")
        .selectExpr("zone", "start AS time", "struct(end, report_id) AS entry")
    )
    # A report with zero or negative duration can only overlap reports that started before its end.
    probes = assign_zones("near_zone").selectExpr(
        "zone", "if(start < end, start, end - 1) AS time", "start", "report_id"
    )
    timeline = (
        start_events.unionByName(
            probes.select("zone", "time"), allowMissingColumns=True
        )
        .groupBy("zone", "time")
        .agg(F.max("entry").alias("entry"))
        .withColumn("hour", F.floor(F.col("time") / to_micros(HOUR)))
    )
    latest_ending = running_max(
        checkpoint_dataframe(timeline), ["zone"], "hour", ["time"], "entry"
    )
    return (
        probes.join(latest_ending, ["zone", "time"])
        .selectExpr("report_id", "start", "explode(array(max_before, entry)) AS other")
        .filter("other.end > start")
        .selectExpr("report_id AS a", "other.report_id AS b")
    )
