"""Skew-resistant ordered computations that avoid sending all rows of a key to one task.

``Window.partitionBy(key)`` sorts a hot key in a single task. These functions split each key's rows
into consecutive blocks, process the blocks in parallel, and pass only one or two rows per block
through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sunsieve.functions.times import period_number


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    block: timedelta,
) -> DataFrame:
    """Add ``previous``, a struct of ``time_col`` and ``columns`` from the key's preceding row.

    Timestamps must be unique within a key. ``previous`` is null on each key's first row.
    """
    previous = F.lag(F.struct(time_col, *columns))
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    lagged = df.withColumn("_block", period_number(time_col, block)).withColumns(
        {
            "previous": previous.over(block_window),
            "_is_last": F.lead(time_col).over(block_window).isNull(),
        }
    )
    block_starts = (
        lagged.filter("previous IS NULL OR _is_last")
        .withColumn(
            "_earlier", previous.over(Window.partitionBy(*keys).orderBy(time_col))
        )
        .filter("previous IS NULL")
        .select(*df.columns, F.col("_earlier").alias("previous"))
    )
    return (
        lagged.filter("previous IS NOT NULL")
        .select(*df.columns, "previous")
        .union(block_starts)
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state: str,
    block: timedelta | None,
    peak: str = "0",
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``state`` expression value into one row.

    Timestamps must be unique within a key. The result has the keys, ``state``, ``first_time``,
    ``last_time``, ``row_count``, the maximum of the ``peak`` expression, and ``next_time``, the
    start of the next run. ``block`` may be None if every key is known to have few rows.
    """
    row_segments = df.selectExpr(
        *keys,
        f"{state} AS state",
        f"{time_col} AS first_time",
        f"{time_col} AS last_time",
        "1L AS row_count",
        f"{peak} AS peak",
        "timestamp(NULL) AS next_time",
    )
    if block is None:
        return _merge_adjacent_segments(row_segments, keys).drop("_run")
    blocked = row_segments.withColumn("_block", period_number("first_time", block))
    segments = _merge_adjacent_segments(blocked, [*keys, "_block"]).drop("_block")
    is_boundary = F.expr("_run = 1 OR next_time IS NULL")
    boundary_runs = _merge_adjacent_segments(segments.filter(is_boundary), keys)
    return segments.filter(~is_boundary).unionByName(boundary_runs).drop("_run")


def _merge_adjacent_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each segment into the previous one if that has the same state and no ``next_time``."""
    key_window = Window.partitionBy(*keys).orderBy("first_time")
    continues_run = F.lag("state").over(key_window).eqNullSafe(
        F.col("state")
    ) & F.isnull(F.lag("next_time").over(key_window))
    return (
        segments.withColumns(
            {
                "_continues": continues_run,
                "next_time": F.coalesce(
                    "next_time", F.lead("first_time").over(key_window)
                ),
            }
        )
        .withColumn("_run", F.expr("count_if(NOT _continues)").over(key_window))
        .groupBy(*keys, "_run", "state")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("max(peak) AS peak"),
            F.expr("max_by(next_time, first_time) AS next_time"),
        )
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Sum ``value_col`` per key over preceding rows (``sum_before``) and all rows (``sum_of_all``).

    The ``block`` column must be non-decreasing when sorted by ``order_by``.
    """
    block_totals = df.groupBy(*keys, block).agg(F.sum(value_col).alias("_total"))
    offsets = block_totals.select(
        *keys,
        block,
        F.sum("_total").over(preceding_rows_window(keys, [block])).alias("_offset"),
        F.sum("_total").over(Window.partitionBy(*keys)).alias("sum_of_all"),
    )
    local_sum = F.sum(value_col).over(preceding_rows_window([*keys, block], order_by))
    return (
        df.join(offsets, [*keys, block])
        .withColumn("sum_before", F.zeroifnull("_offset") + F.zeroifnull(local_sum))
        .drop("_offset")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``max_before``, the maximum of ``value_col`` over the key's preceding rows.

    The ``block`` column must be non-decreasing when sorted by ``order_by``.
    """
    block_maxima = df.groupBy(*keys, block).agg(F.max(value_col).alias("_peak"))
    prefix_maxima = block_maxima.withColumn(
        "_peak", F.max("_peak").over(preceding_rows_window(keys, [block]))
    )
    local_max = F.max(value_col).over(preceding_rows_window([*keys, block], order_by))
    return (
        df.join(prefix_maxima, [*keys, block])
        .withColumn("max_before", F.greatest("_peak", local_max))
        .drop("_peak")
    )


def preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window spec over all preceding rows of a key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
