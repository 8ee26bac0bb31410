"""Streaming window aggregations, emitted once per window or incrementally as panes.

Readings are assigned to windows by the sensor's ``event_ts``, but windows close on the job clock,
which tracks ``publish_ts``. A reading published at or after its window's expiry is dropped and
counted as ``too_late``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunsieve.functions.times import to_micros
from sunsieve.operators import panes, windows
from sunsieve.operators.windows import MEASURES, WINDOW_KEY, Windowing
from sunsieve.streaming.carry import BatchStateStore
from sunsieve.streaming.job import ROW_COUNTER, MicroBatch, StreamJob

WINDOW_INPUT_COLUMNS = ["plant_id", "event_ts", *MEASURES, "publish_ts"]

WindowFinalizer = Callable[[MicroBatch, DataFrame], DataFrame]


def final_windows(
    job: StreamJob, readings: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Return a stream with one row of metrics per plant and tumbling window, emitted on expiry.

    ``late_count`` counts readings published after the window end but within the allowed lateness.
    """
    keyed_df = windows.with_window_key(
        job.watermarked(readings.select(*WINDOW_INPUT_COLUMNS)), windowing.size
    )
    unexpired_df = drop_expired_readings(job, keyed_df, windowing, "slot_start")
    return aggregate_until_expiry(
        unexpired_df, WINDOW_KEY, F.expr("count_if(is_late) AS late_count")
    )


def sliding_windows(
    job: StreamJob,
    readings: DataFrame,
    slide: timedelta,
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Like :func:`final_windows`, but for sliding windows that start every ``slide``.

    A reading can be too late for one of its windows and still be included in the next.
    """
    keyed_df = windows.with_window_key(
        job.watermarked(readings.select(*WINDOW_INPUT_COLUMNS))
    )
    exploded_df = windows.explode_sliding_frames(
        keyed_df, "event_ts", windowing.size, slide
    )
    unexpired_df = drop_expired_readings(job, exploded_df, windowing, "frame_start")
    return aggregate_until_expiry(unexpired_df, ["plant_id", "frame_start"])


def drop_expired_readings(
    job: StreamJob, readings: DataFrame, windowing: Windowing, start_col: str
) -> DataFrame:
    """Add ``expiry`` and ``is_late`` for the window at ``start_col``, and drop expired readings."""
    with_expiry_df = readings.withColumns(
        {
            "expiry": windowing.expiry(start_col),
            "is_late": F.col("publish_ts") >= windowing.end(start_col),
        }
    )
    return job.without_late(with_expiry_df, "publish_ts >= expiry")


def aggregate_until_expiry(
    df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate by key; emit each group and evict its state when the watermark reaches its expiry.

    Spark compares the watermark with the grouping column that carries the watermark metadata.
    ``F.window`` propagates that metadata to a window over the watermarked column itself; copying
    it to ``expiry`` has the same effect for an event-time window.
    """
    watermark_metadata = df.schema["publish_ts"].metadata
    grouped = (
        df.drop("publish_ts")
        .withMetadata("expiry", watermark_metadata)
        .groupBy(*keys, "expiry")
    )
    return windows.finalize_metrics(
        grouped.agg(*windows.partial_aggregates(), *extra_aggs).drop("expiry")
    )


def too_late(windowing: Windowing) -> Column:
    """Return a predicate for readings that arrived at or after their window's expiry.

    Requires ``slot_start`` and the ``arrived`` column of a clocked batch.
    """
    return F.col("arrived") >= windowing.expiry()


def make_lookback_transform(
    job: StreamJob, windowing: Windowing, lookback: timedelta
) -> WindowFinalizer:
    """Return a function that unions a batch's closed panes or windows with ``lookback`` history.

    ``is_new`` distinguishes the current batch's rows from historical ones, which are retained in
    state for as long as a window that depends on them can still be open.
    """
    state_store = BatchStateStore(job, "recent")

    def with_lookback(batch: MicroBatch, closed_df: DataFrame) -> DataFrame:
        metrics_df = closed_df.withColumn("is_new", F.lit(True))
        if lookback:
            metrics_df = state_store.plus(batch, metrics_df)
            in_lookback = F.unix_micros(windowing.expiry()) > batch.clock - to_micros(
                lookback
            )
            state_store.save(
                batch, metrics_df.filter(in_lookback).withColumn("is_new", F.lit(False))
            )
        return metrics_df

    return with_lookback


def window_closer(
    job: StreamJob, windowing: Windowing = Windowing()
) -> WindowFinalizer:
    """Return a function that computes metrics for the windows that expire in a clocked batch.

    Unlike :func:`final_windows`, it leaves the batch's readings available for other outputs. The
    state holds one partial aggregate per open window.
    """
    state_store = BatchStateStore(job, "windows")

    def finalize_windows(batch: MicroBatch, readings: DataFrame) -> DataFrame:
        merged_df = (
            _get_open_partials(state_store, batch, readings, windowing)
            .groupBy(*WINDOW_KEY)
            .agg(
                F.min("published").alias("published"),
                *windows.partial_merge_aggregates(),
            )
            .withColumns(
                {"pane_index": F.lit(0), "closes": F.unix_micros(windowing.expiry())}
            )
        )
        return _finalize_due_partials(batch, state_store.save(batch, merged_df))

    return finalize_windows


def pane_cutter(job: StreamJob, windowing: Windowing = Windowing()) -> WindowFinalizer:
    """Return a function that computes metrics for the panes that close in a clocked batch.

    The state holds one partial aggregate per pane of each open window, plus partials whose publish
    time is still ahead of the clock. A reading that arrives behind the clock is treated as
    published now, so it cannot be assigned to a pane that was already emitted.
    """
    state_store = BatchStateStore(job, "panes")

    def finalize_panes(batch: MicroBatch, readings: DataFrame) -> DataFrame:
        pending_df = _get_open_partials(state_store, batch, readings, windowing)
        # Partials buffered ahead of the clock are not included in this batch's row count.
        max_rows = None if job.max_disorder else batch.counts[ROW_COUNTER]
        due_df = pending_df.filter(f"published <= {batch.clock}")
        state_df = panes.aggregate_panes(due_df, windowing, at_most=max_rows)
        # With no out-of-order tolerance, nothing in the first batch can be ahead of the clock.
        if job.max_disorder or batch.number:
            buffered_df = pending_df.filter(f"published > {batch.clock}")
            state_df = state_df.unionByName(buffered_df, allowMissingColumns=True)
        return _finalize_due_partials(batch, state_store.save(batch, state_df))

    return finalize_panes


def _get_open_partials(
    state_store: BatchStateStore,
    batch: MicroBatch,
    readings: DataFrame,
    windowing: Windowing,
) -> DataFrame:
    new_partials_df = panes.build_published_partials(
        readings.withColumn("publish_ts", F.col("arrived")), windowing
    )
    return state_store.plus(batch, new_partials_df).filter(
        F.unix_micros(windowing.expiry()) > batch.since
    )


def _finalize_due_partials(batch: MicroBatch, partials_df: DataFrame) -> DataFrame:
    due_df = partials_df.filter(f"closes > {batch.since} AND closes <= {batch.clock}")
    return windows.finalize_metrics(due_df.drop("published"))
