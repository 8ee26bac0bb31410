"""Split windows into panes: partial aggregates of the readings since the previous pane.

A window's earliest unassigned reading opens a pane, which includes everything published within the
next firing period but never crosses the window's end or expiry. Each pane start therefore depends
on the previous one, and finding them requires a sequential scan of the window in a single task.

Hot windows are first pre-aggregated in parallel. Their timestamps are bucketed by *phase*, a
thousandth of the firing period. A timestamp can only start a pane if it is the first of its phase
in some period, or the first at or after the close of a pane started by another candidate in that
phase. Each phase merges its remaining timestamps into these candidates, and scanning only the
candidates yields the same pane starts. Group sizes at both levels depend on the clock resolution
and on how long the window is open, not on the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.functions.times import to_micros
from sunsieve.operators import windows
from sunsieve.operators.skew import apply_by_group_size
from sunsieve.operators.windows import PARTIAL_COLUMNS, WINDOW_KEY, Windowing

PHASES = 1000


def build_published_partials(
    readings: DataFrame, config: Windowing = Windowing()
) -> DataFrame:
    """Build a partial per reading within allowed lateness, with ``published`` in microseconds."""
    return (
        windows.with_window_key(readings, config.size)
        .filter(F.col("publish_ts") < config.expiry())
        .selectExpr(
            *WINDOW_KEY,
            "unix_micros(publish_ts) AS published",
            *windows.SINGLE_READING_PARTIAL_EXPRS,
        )
    )


def aggregate_panes(
    partials: DataFrame,
    config: Windowing = Windowing(),
    num_phases: int = PHASES,
    at_most: int | None = None,
) -> DataFrame:
    """Merge the output of :func:`build_published_partials` into one partial aggregate per pane.

    ``published`` becomes the pane's start and ``closes`` its exclusive end, in microseconds. Panes
    can be re-aggregated with later partials and keep their ``pane_index``. ``at_most`` is an upper
    bound on the number of readings in ``partials``, if known.
    """
    period = to_micros(config.firing_period)
    end = f"(unix_micros(slot_start) + {to_micros(config.size)})"
    expiry = f"({end} + {to_micros(config.lateness)})"

    def pane_end_expr(start: str) -> str:
        return f"least({start} + {period}, if({start} < {end}, {end}, {expiry}))"

    def pre_aggregate(hot_partials: DataFrame) -> DataFrame:
        is_candidate = f"""
            walk.previous < now - pmod(now, {period})
            OR exists(walk.kept, kept -> {pane_end_expr("kept")} BETWEEN walk.previous + 1 AND now)"""
        per_timestamp = (
            hot_partials.groupBy(*WINDOW_KEY, "published")
            .agg(*windows.partial_merge_aggregates())
            .selectExpr(
                "*", f"pmod(published, {period}) * {num_phases} div {period} AS phase"
            )
        )
        return _merge_into_retained_partials(
            per_timestamp, [*WINDOW_KEY, "phase"], is_candidate
        ).select(*hot_partials.columns)

    candidates = apply_by_group_size(
        partials, WINDOW_KEY, lambda df: df, pre_aggregate, at_most
    )
    is_pane_start = f"now >= {pane_end_expr('element_at(walk.kept, -1)')}"
    timing = f"""
        CASE WHEN published >= {end} THEN 'late'
             WHEN published >= {end} - {period} THEN 'on_time'
             ELSE 'early'
        END"""
    return _merge_into_retained_partials(
        candidates, WINDOW_KEY, is_pane_start
    ).selectExpr(
        "* EXCEPT (position)",
        "position AS pane_index",
        f"{pane_end_expr('published')} AS closes",
        f"{timing} AS timing",
    )


def _merge_into_retained_partials(
    partials: DataFrame, keys: list[str], predicate: str
) -> DataFrame:
    """Scan each group in timestamp order, merging each partial into the latest retained one.

    The first timestamp is always retained. The SQL ``predicate`` decides whether to retain the
    current timestamp, ``now``, given the preceding one, ``walk.previous``, and those already
    retained, ``walk.kept``. ``position`` is a retained timestamp's zero-based index in its group.
    """
    retained_expr = f"""
        aggregate(
            sort_array(parts.published),
            named_struct('previous', bigint(NULL), 'kept', cast(array() AS array<bigint>)),
            (walk, now) -> named_struct(
                'previous', now,
                'kept', if(walk.previous IS NULL OR {predicate}, walk.kept || array(now), walk.kept)),
            walk -> walk.kept)"""
    return (
        partials.groupBy(*keys)
        .agg(
            F.expr(
                f"collect_list(struct(published, {', '.join(PARTIAL_COLUMNS)})) AS parts"
            )
        )
        .selectExpr(*keys, "parts", f"{retained_expr} AS kept")
        .selectExpr(*keys, "kept", "inline(parts)")
        .groupBy(
            *keys,
            F.expr("size(filter(kept, start -> start <= published)) - 1 AS position"),
        )
        .agg(F.expr("min(published) AS published"), *windows.partial_merge_aggregates())
    )
