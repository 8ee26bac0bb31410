"""Delivery quality metrics: duplicates, delays, lateness, missing windows and active sensors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunsieve.functions import times
from sunsieve.functions.times import DAY, HOUR, MINUTE, SLOT
from sunsieve.operators.windows import WINDOW_KEY, with_window_key
from sunsieve.schemas import READING, SENSOR_KEY

LATENESS_CHOICES_MINUTES = (0, 1, 2, 5, 10, 30, 60, 360)
DELAY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
SLOTS_PER_DAY = DAY // SLOT

# Sketch sizes: about 0.14% rank error for quantiles and 0.8% error for distinct counts.
_QUANTILE_SKETCH_K = 2048
_DISTINCT_SKETCH_BITS = 14
# Pre-aggregate each group's sketches in this many buckets so that no single task merges them all.
_SKETCH_MERGE_BUCKETS = 64


def audit_duplicates(readings: DataFrame) -> DataFrame:
    """Find duplicate event ids and classify each as redelivered, resent or conflicting."""
    versions = readings.groupBy(*READING).agg(
        F.count("*").alias("copies"),
        F.min("publish_ts").alias("first"),
        F.max("publish_ts").alias("last"),
    )
    duplicate_kind = F.expr("""
        CASE WHEN version_count > 1 THEN 'conflict'
             WHEN first_published < last_published THEN 'resent'
             ELSE 'redelivered'
        END""")
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_published"),
            F.max("last").alias("last_published"),
        )
        .filter("row_count > 1")
        .withColumn("kind", duplicate_kind)
    )


def lateness_profile(
    readings: DataFrame, lateness_minutes: Sequence[int] = LATENESS_CHOICES_MINUTES
) -> DataFrame:
    """Count the readings and windows each allowed-lateness setting would drop, in one pass."""
    lateness_sql = (
        f"unix_micros(publish_ts) - unix_micros(slot_start) - {times.to_micros(SLOT)}"
    )
    dropped_counts = [
        F.expr(
            f"count_if({lateness_sql} >= {times.to_micros(minutes * MINUTE)}) AS dropped{i}"
        )
        for i, minutes in enumerate(lateness_minutes)
    ]
    metric_structs = [
        f"""struct(
            {minutes} AS lateness_minutes,
            coalesce(sum(dropped{i}), 0) AS dropped_readings,
            sum(dropped{i}) / sum(readings) AS dropped_share,
            count_if(dropped{i} > 0) AS affected_windows,
            count_if(dropped{i} = readings) AS lost_windows)"""
        for i, minutes in enumerate(lateness_minutes)
    ]
    windows = (
        with_window_key(readings)
        .groupBy(*WINDOW_KEY)
        .agg(F.count("*").alias("readings"), *dropped_counts)
    )
    return windows.selectExpr(
        f"array({', '.join(metric_structs)}) AS costs"
    ).selectExpr("inline(costs)")


def window_completeness(
    readings: DataFrame, plants: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count slots with readings and find the longest gap per registered plant and UTC day."""
    slot_of_day = F.pmod(times.period_number("event_ts", SLOT), SLOTS_PER_DAY)
    filled_slots = (
        readings.filter(F.col("event_ts") >= times.midnight(first_day))
        .filter(F.col("event_ts") < times.midnight(last_day) + DAY)
        .groupBy("plant_id", times.utc_date("event_ts").alias("report_date"))
        .agg(F.collect_set(slot_of_day).alias("at"))
    )
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("report_date")
    gaps_sql = f"""zip_with(
        array_append(slots, {SLOTS_PER_DAY}L), array_prepend(slots, -1L),
        (next, previous) -> next - previous - 1)"""
    return (
        plants.select("plant_id", days)
        .join(filled_slots, ["plant_id", "report_date"], "left")
        .withColumn("slots", F.expr("sort_array(coalesce(at, array()))"))
        .selectExpr(
            "plant_id",
            "report_date",
            "size(slots) AS filled_slots",
            f"size(slots) / {SLOTS_PER_DAY} AS completeness",
            f"int(array_max({gaps_sql})) AS longest_gap_slots",
        )
    )


def unregistered_plants(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return reporting plant ids missing from the registry, with any case-insensitive match.

    Ids are case-sensitive everywhere else, so readings from a sensor that uses different casing
    are excluded from that plant's windows.
    """
    id_lookup = plants.groupBy(F.lower("plant_id").alias("folded")).agg(
        F.min("plant_id").alias("likely_plant_id")
    )
    return (
        readings.groupBy("plant_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
        .join(plants, "plant_id", "left_anti")
        .join(id_lookup, F.lower("plant_id") == F.col("folded"), "left")
        .selectExpr(
            "plant_id", "likely_plant_id", "sensors AS sensor_count", "reading_count"
        )
    )


def delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of the event-to-publish delay, per plant and for the fleet."""
    scopes_sql = "stack(2, 'plant', plant_id, 'fleet', 'ALL') AS (scope, plant_id)"
    delay = times.seconds_between("event_ts", "publish_ts").alias("delay")
    partial_sketches = (
        readings.select(F.expr(scopes_sql), delay, _sketch_merge_bucket())
        .groupBy("scope", "plant_id", "part")
        .agg(
            F.count("*").alias("readings"),
            F.kll_sketch_agg_double("delay", _QUANTILE_SKETCH_K).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_K)
    return partial_sketches.groupBy("scope", "plant_id").agg(
        F.sum("readings").alias("reading_count"),
        *(
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(quantile)).alias(name)
            for name, quantile in DELAY_QUANTILES.items()
        ),
    )


def active_sensors(readings: DataFrame) -> DataFrame:
    """Estimate distinct sensor and event counts per UTC hour and day.

    Daily estimates merge the hourly sketches. A theta sketch keeps the smallest hashes, so its
    estimate is unaffected by row order and duplicates.
    """
    key_hashes = {
        "sensor_estimate": F.xxhash64(*SENSOR_KEY),
        "event_estimate": F.xxhash64("event_id"),
    }
    sketches = (
        F.theta_sketch_agg(key, _DISTINCT_SKETCH_BITS) for key in key_hashes.values()
    )
    hourly = readings.groupBy(
        times.floor_to("event_ts", HOUR).alias("hour"), _sketch_merge_bucket()
    ).agg(
        F.count("*").alias("readings"),
        *(sketch.alias(name) for name, sketch in zip(key_hashes, sketches)),
    )
    return (
        hourly.withColumn("day", times.floor_to("hour", DAY))
        .unpivot(["readings", *key_hashes], ["hour", "day"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("reading_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _DISTINCT_SKETCH_BITS)
                ).alias(name)
                for name in key_hashes
            ),
        )
    )


def _sketch_merge_bucket() -> Column:
    """Assign each input partition to a merge bucket. Any assignment gives a valid estimate."""
    return (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("part")
