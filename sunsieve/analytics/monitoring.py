"""Streaming job health metrics: lag, throughput and write latency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.functions.times import HOUR, MINUTE, floor_to, seconds_between
from sunsieve.operators import ordered
from sunsieve.operators.windows import WINDOW_KEY, deduplicate_panes

# Alert thresholds: oldest pending message age (s), watermark lag (s) and backlog size (messages).
ALERT_LIMITS = {"system_lag": 300, "watermark_lag": 600, "backlog": 10_000}
SLOW_WRITE_SECONDS = 300

_SAMPLE_KEY = ["job_id", "sampled_at"]
_BLOCK_DURATION = 10 * MINUTE


def lag_alerts(
    progress: DataFrame, limits: Mapping[str, float] = ALERT_LIMITS
) -> DataFrame:
    """Return one row per sample and metric that exceeds its limit."""
    metrics = progress.select(
        *_SAMPLE_KEY,
        seconds_between("oldest_pending_ts", "sampled_at").alias("system_lag"),
        seconds_between("watermark_ts", "sampled_at").alias("watermark_lag"),
        F.col("backlog_messages").cast("double").alias("backlog"),
    )
    breaches = metrics.withColumns(
        {
            name: F.when(F.col(name) > limit, F.col(name))
            for name, limit in limits.items()
        }
    )
    return (
        breaches.unpivot(_SAMPLE_KEY, list(limits), "alert_type", "observed")
        .filter("observed IS NOT NULL")
        .groupBy(*_SAMPLE_KEY, "alert_type")
        .agg(F.max("observed").alias("observed"))
    )


def lag_incidents(
    progress: DataFrame, limit: float = ALERT_LIMITS["system_lag"]
) -> DataFrame:
    """Return one row per run of a job's consecutive samples with system lag above ``limit``."""
    lag = F.zeroifnull(seconds_between("oldest_pending_ts", "sampled_at"))
    samples = progress.groupBy(*_SAMPLE_KEY).agg(F.max(lag).alias("lag"))
    return (
        ordered.runs(
            samples,
            ["job_id"],
            "sampled_at",
            f"lag > {limit}",
            _BLOCK_DURATION,
            peak="lag",
        )
        .filter("state")
        .selectExpr(
            "job_id",
            "first_time AS started_at",
            "next_time AS resolved_at",
            "row_count AS sample_count",
            "peak AS peak_lag_s",
        )
    )


def job_throughput(progress: DataFrame) -> DataFrame:
    """Compute hourly throughput per job from a cumulative counter that resets on restart."""
    samples = (
        progress.filter("messages_total IS NOT NULL")
        .groupBy(*_SAMPLE_KEY)
        .agg(F.max("messages_total").alias("total"))
    )
    sample_pairs = ordered.with_previous_row(
        samples, ["job_id"], "sampled_at", ["total"], _BLOCK_DURATION
    )
    message_count = F.expr(
        "sum(if(total < previous.total, total, total - previous.total))"
    )
    elapsed_seconds = F.sum(seconds_between("previous.sampled_at", "sampled_at"))
    return (
        sample_pairs.filter("previous IS NOT NULL")
        .groupBy("job_id", floor_to("sampled_at", HOUR).alias("hour_start"))
        .agg(
            message_count.alias("message_count"),
            F.expr("count_if(total < previous.total) AS restart_count"),
            (message_count / elapsed_seconds).alias("messages_per_second"),
        )
    )


def write_latency(
    telemetry: DataFrame, slow_seconds: float = SLOW_WRITE_SECONDS
) -> DataFrame:
    """Compute panes per window and latency from last reading to write, per ingestion hour."""
    latency = seconds_between("window_end", "ingestion_timestamp")
    pane_count = F.count("*")
    window_count = F.count_distinct(*WINDOW_KEY)
    return (
        deduplicate_panes(telemetry)
        .groupBy(floor_to("ingestion_timestamp", HOUR).alias("hour_start"))
        .agg(
            pane_count.alias("pane_count"),
            window_count.alias("window_count"),
            (pane_count / window_count).alias("panes_per_window"),
            F.avg(latency).alias("avg_latency_s"),
            F.max(latency).alias("max_latency_s"),
            F.count_if(latency > slow_seconds).alias("slow_count"),
        )
    )
