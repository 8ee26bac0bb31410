"""Detect individual sensor faults that range checks and plant-level averages miss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.times import DAY, MINUTE, SLOT, seconds_between, shift_time
from sunsieve.operators import ordered
from sunsieve.operators.prediction import DAYLIGHT_GHI
from sunsieve.operators.quantiles import quantiles_by_rank
from sunsieve.operators.skew import apply_by_group_size
from sunsieve.operators.windows import WINDOW_KEY, window_metrics, with_window_key
from sunsieve.schemas import SENSOR_KEY
from sunsieve.workspace import checkpoint_dataframe


def stuck_sensors(readings: DataFrame, min_samples: int = 6) -> DataFrame:
    """Find runs of consecutive samples in which a sensor reported identical values."""
    values = F.struct("lmd_ghi", "power_mw", "module_temp_c", "ambient_temp_c")

    def find_runs(df: DataFrame, block_size: timedelta | None) -> DataFrame:
        samples = df.groupBy(*SENSOR_KEY, "event_ts").agg(F.min(values).alias("values"))
        return ordered.runs(samples, SENSOR_KEY, "event_ts", "values", block_size)

    return (
        apply_by_group_size(
            readings,
            SENSOR_KEY,
            quiet=lambda df: find_runs(df.repartition(*SENSOR_KEY), block_size=None),
            busy=lambda df: find_runs(df, block_size=SLOT),
        )
        .filter(F.col("row_count") >= min_samples)
        .selectExpr(
            *SENSOR_KEY,
            "first_time AS stuck_from",
            "last_time AS stuck_until",
            "row_count AS sample_count",
            "state.module_temp_c",
        )
    )


def peer_deviation(
    readings: DataFrame,
    max_temp_gap_c: float = 5,
    max_ghi_share: float = 0.15,
    min_peers: int = 3,
) -> DataFrame:
    """Compare each sensor with the per-slot median of its plant's sensors and flag outliers."""
    means = checkpoint_dataframe(
        with_window_key(readings)
        .groupBy(*WINDOW_KEY, "sensor_id")
        .agg(F.avg("module_temp_c").alias("temp"), F.avg("lmd_ghi").alias("ghi"))
    )
    peer_stats = apply_by_group_size(
        means, WINDOW_KEY, _with_medians, _with_medians_by_rank
    )
    is_temp_outlier = F.expr("abs(own_temp_c - peer_temp_c)") > max_temp_gap_c
    is_ghi_outlier = F.expr("abs(own_ghi - peer_ghi)") > max_ghi_share * F.col(
        "peer_ghi"
    )
    return (
        peer_stats.filter(F.col("peers") >= min_peers)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.count("*").alias("slot_count"),
            F.avg("temp").alias("own_temp_c"),
            F.avg("median_temp").alias("peer_temp_c"),
            F.avg("ghi").alias("own_ghi"),
            F.avg("median_ghi").alias("peer_ghi"),
        )
        .withColumn("suspect", is_temp_outlier | is_ghi_outlier)
    )


def _with_medians(means: DataFrame) -> DataFrame:
    window = Window.partitionBy(*WINDOW_KEY)
    medians = {
        f"median_{metric}": F.median(metric).over(window) for metric in ("temp", "ghi")
    }
    return means.withColumns({"peers": F.count("*").over(window), **medians})


def _with_medians_by_rank(means: DataFrame) -> DataFrame:
    temp_df, ghi_df = (
        quantiles_by_rank(
            means, WINDOW_KEY, metric, {f"median_{metric}": 0.5}, bucket_width=0.1
        )
        for metric in ("temp", "ghi")
    )
    medians = temp_df.withColumnRenamed("value_count", "peers").join(ghi_df, WINDOW_KEY)
    return means.join(medians.drop("value_count"), WINDOW_KEY)


def irradiance_drop_causes(
    readings: DataFrame, drop_ratio: float = 0.5, steady_ratio: float = 0.7
) -> DataFrame:
    """Classify abrupt irradiance drops as ``sensor`` if power held steady, otherwise ``sky``."""
    plant_window = Window.partitionBy("plant_id").orderBy("slot_start")
    previous_slot = F.lag(F.struct("slot_start", "avg_ghi", "avg_power_mw")).over(
        plant_window
    )
    return (
        window_metrics(readings)
        .withColumn("before", previous_slot)
        .filter(shift_time("before.slot_start", SLOT) == F.col("slot_start"))
        .filter(f"before.avg_ghi >= {DAYLIGHT_GHI} AND before.avg_power_mw > 0")
        .selectExpr(
            *WINDOW_KEY,
            "try_divide(avg_ghi, before.avg_ghi) AS ghi_ratio",
            "try_divide(avg_power_mw, before.avg_power_mw) AS power_ratio",
        )
        .filter(F.col("ghi_ratio") < drop_ratio)
        .withColumn(
            "cause", F.expr(f"if(power_ratio >= {steady_ratio}D, 'sensor', 'sky')")
        )
    )


def detect_clock_skew(
    readings: DataFrame, max_ahead: timedelta = MINUTE, max_behind: timedelta = DAY
) -> DataFrame:
    """Find sensors whose event time is too far ahead of or behind the publish time.

    Readings from a clock that runs ahead keep windows open; those from one that runs behind are
    dropped as late data. ``worst_offset_s`` is event time minus publish time.
    """
    offset = seconds_between("publish_ts", "event_ts")
    is_skewed = (offset > max_ahead.total_seconds()) | (
        offset < -max_behind.total_seconds()
    )
    return (
        readings.filter(is_skewed)
        .groupBy(
            *SENSOR_KEY,
            F.when(offset > 0, "ahead").otherwise("behind").alias("direction"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.max_by(offset, F.abs(offset)).alias("worst_offset_s"),
            F.min("publish_ts").alias("first_published"),
            F.max("publish_ts").alias("last_published"),
        )
    )
