"""Energy production and losses per plant, region and fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.times import HOUR, MINUTE, SLOT, to_micros, utc_date
from sunsieve.operators.prediction import expected_power
from sunsieve.operators.quantiles import exact_quantiles
from sunsieve.operators.rules import NO_ANOMALY
from sunsieve.operators.windows import merge_panes

SLOT_HOURS = SLOT / HOUR
UNKNOWN_REGION = "unknown"
POWER_QUANTILES = {"p10_mw": 0.1, "median_mw": 0.5, "p90_mw": 0.9}
# Compare losses (MWh) to this many decimal places so floating-point error cannot affect ranking.
_LOSS_DIGITS = 6


def daily_energy(telemetry: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute energy, insolation and performance ratio per plant and local day."""
    local_time_sql = f"""timestamp_micros(
        unix_micros(slot_start) + coalesce(utc_offset_minutes, 0) * {to_micros(MINUTE)}L)"""
    ratio_sql = """if(capacity_mw > 0 AND insolation_kwh_m2 > 0,
        try_divide(energy_mwh, capacity_mw * insolation_kwh_m2), NULL)"""
    return (
        merge_panes(telemetry)
        .join(plants, "plant_id", "left")
        .groupBy(
            "plant_id", utc_date(local_time_sql).alias("local_date"), "capacity_mw"
        )
        .agg(
            F.count("*").alias("slot_count"),
            (F.sum("avg_power_mw") * SLOT_HOURS).alias("energy_mwh"),
            (F.sum("avg_ghi") * SLOT_HOURS / 1000).alias("insolation_kwh_m2"),
            F.max("max_power_mw").alias("peak_power_mw"),
        )
        .withColumn("performance_ratio", F.expr(ratio_sql))
        .drop("capacity_mw")
    )


def fleet_rollup(telemetry: DataFrame, plants: DataFrame) -> DataFrame:
    """Roll up slots, anomalous slots and energy per UTC day at plant, region and fleet level."""
    is_anomalous = F.bool_or(F.col("anomaly_type") != NO_ANOMALY).alias("anomalous")
    plant_days = (
        merge_panes(telemetry, is_anomalous)
        .groupBy(utc_date("slot_start").alias("window_date"), "plant_id")
        .agg(
            F.count("*").alias("slots"),
            F.count_if("anomalous").alias("anomalous_slots"),
            (F.sum("avg_power_mw") * SLOT_HOURS).alias("energy"),
        )
    )
    levels = ["window_date", "grid_region", "plant_id"]
    sum_cols = {
        "slot_count": "slots",
        "anomalous_count": "anomalous_slots",
        "energy_mwh": "energy",
    }
    return (
        _with_region(plant_days, plants)
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            F.count("*").alias("plant_count"),
            *(F.sum(col).alias(alias) for alias, col in sum_cols.items()),
        )
        .selectExpr(
            "window_date",
            "nvl2(plant_id, 'plant', nvl2(grid_region, 'region', 'fleet')) AS scope",
            "coalesce(grid_region, 'ALL') AS grid_region",
            "coalesce(plant_id, 'ALL') AS plant_id",
            "plant_count",
            *sum_cols,
        )
    )


def lost_energy_ranking(
    telemetry: DataFrame, plants: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each region's top plants by shortfall against predicted energy, ignoring surplus."""
    shortfall = F.greatest(expected_power() - F.col("avg_power_mw"), F.lit(0))
    losses = (
        merge_panes(telemetry)
        .groupBy("plant_id")
        .agg(
            (F.sum(shortfall) * SLOT_HOURS).alias("lost_mwh"),
            (F.sum(expected_power()) * SLOT_HOURS).alias("expected_mwh"),
        )
        .filter(F.col("lost_mwh") > 10**-_LOSS_DIGITS)
    )
    rank_window = Window.partitionBy("grid_region").orderBy(
        F.bround("lost_mwh", _LOSS_DIGITS).desc(), "plant_id"
    )
    return (
        _with_region(losses, plants)
        .withColumn("loss_rank", F.row_number().over(rank_window))
        .filter(F.col("loss_rank") <= top_n)
        .select("grid_region", "loss_rank", "plant_id", "lost_mwh", "expected_mwh")
    )


def power_curve(readings: DataFrame, ghi_bin_width: int = 50) -> DataFrame:
    """Compute exact power quantiles per plant and irradiance bin."""
    ghi_bin = (F.floor(F.col("lmd_ghi") / ghi_bin_width) * ghi_bin_width).cast("int")
    return exact_quantiles(
        readings.withColumn("ghi_from", ghi_bin),
        ["plant_id", "ghi_from"],
        "power_mw",
        POWER_QUANTILES,
        bucket_width=0.05,
    ).withColumnRenamed("value_count", "reading_count")


def _with_region(df: DataFrame, plants: DataFrame) -> DataFrame:
    joined = df.join(plants.select("plant_id", "grid_region"), "plant_id", "left")
    return joined.fillna({"grid_region": UNKNOWN_REGION})
