"""Calibrate the power formula and the thermal limit for each plant from its daytime readings.

All three fits are exact and work on aggregated sums, so no task needs all of a plant's readings.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunsieve import workspace
from sunsieve.functions.literals import double
from sunsieve.operators.coverage import filter_uncovered_rows
from sunsieve.operators.ordered import preceding_rows_window
from sunsieve.operators.prediction import DAYLIGHT_GHI, RATED_TEMP_C, expected_power
from sunsieve.schemas import to_ddl

MIN_READINGS = 10
# Minimum range of excess temperature (degrees above rated) required to fit a heat loss.
MIN_HEAT_SPAN_C = 1

_CLIPPED_BASELINE_COLUMNS = {
    "plant_id": "string",
    "reading_count": "bigint",
    "kept_count": "bigint",
    "mean_rise_c": "double",
    "stddev_rise_c": "double",
    "settled": "boolean",
    "low": "bigint",
    "high": "bigint",
}


def fit_plant_models(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Fit ``fitted_factor`` and ``heat_loss`` per plant by least squares.

    The model is ``power = factor * ghi - heat_loss * ghi * heat``, where heat is the module
    temperature in excess of the rated temperature. Readings covered by a fault report are excluded.
    """
    terms = _filter_daytime(readings).selectExpr(
        "plant_id",
        "event_ts",
        "lmd_ghi AS g",
        "power_mw AS p",
        f"greatest(module_temp_c - {RATED_TEMP_C}, 0) AS heat",
        "g * heat AS h",
    )
    products = {
        name: f"{name[0]} * {name[1]}" for name in ("gg", "gh", "hh", "gp", "hp", "pp")
    }
    sums = (
        filter_uncovered_rows(terms, reports, "event_ts")
        .groupBy("plant_id")
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr(f"max(heat) - min(heat) >= {MIN_HEAT_SPAN_C} AS fits_heat"),
            *(
                F.expr(f"sum({product}) AS {name}")
                for name, product in products.items()
            ),
        )
    )
    return (
        sums.filter(F.col("reading_count") >= MIN_READINGS)
        .selectExpr(
            "*",
            "if(fits_heat, (gh * gp - gg * hp) / (gg * hh - gh * gh), 0) AS heat_loss",
            "(gp + heat_loss * gh) / gg AS fitted_factor",
            "sqrt(greatest(pp - fitted_factor * gp + heat_loss * hp, 0) / reading_count) rmse_mw",
        )
        .select("plant_id", "reading_count", "fitted_factor", "heat_loss", "rmse_mw")
    )


def robust_plant_factor(
    readings: DataFrame, huber_delta_mw: float = 0.25, bucket_width: float = 2e-5
) -> DataFrame:
    """Fit each plant's power factor by minimising Huber loss, for robustness to outages and spikes.

    The loss is minimal where its negative gradient crosses 0. The gradient is piecewise linear in
    the factor: each reading changes its slope at the two *knots* where the residual enters and
    leaves the quadratic region. Instead of iterating, one pass aggregates the slope changes per
    factor bucket to bracket the root, and a second pass scans the knots in that bucket.
    ``bucket_width`` only affects how the work is split, not the result.
    """
    delta = double(huber_delta_mw)
    knots = (
        _filter_daytime(readings)
        .withColumn("x", expected_power(1, ghi="lmd_ghi", temperature="module_temp_c"))
        .selectExpr("plant_id", "x", "power_mw", "explode(array(1, -1)) AS side")
        .selectExpr(
            "*", f"(power_mw - side * {delta}) / x AS knot", "side * x * x AS bend"
        )
        .withColumn("bucket", F.floor(F.col("knot") / bucket_width))
    )
    coefficient_aggs = [F.expr("sum(bend) AS bend"), F.expr("sum(bend * knot) AS lift")]
    buckets = knots.groupBy("plant_id", "bucket").agg(
        *coefficient_aggs,
        F.expr("max(knot) AS knot"),
        F.expr("count_if(side = 1) AS readings"),
        F.expr(f"sum(if(side = 1, {delta} * x, 0)) AS full_pull"),
    )
    plant_window = Window.partitionBy("plant_id")
    plant_buckets = buckets.withColumns(
        {
            "reading_count": F.sum("readings").over(plant_window),
            "full_pull": F.sum("full_pull").over(plant_window),
        }
    ).selectExpr("*", "full_pull AS height", "0D AS slope")
    # The gradient may be 0 over an interval, so find the crossings just above and just below 0.
    levels_expr = "explode(array(1e-11 * full_pull, -1e-11 * full_pull)) AS level"
    brackets = _first_crossing(
        _with_line_coefficients(
            plant_buckets.filter(F.col("reading_count") >= MIN_READINGS), ["plant_id"]
        ).selectExpr("*", levels_expr)
    )
    bracket_cols = ["plant_id", "level", "reading_count", "bucket", "height", "slope"]
    candidate_knots = (
        knots.join(
            workspace.stage_as_parquet(brackets.select(*bracket_cols), "brackets"),
            ["plant_id", "bucket"],
        )
        .groupBy(*bracket_cols, "knot")
        .agg(*coefficient_aggs)
    )
    return (
        _first_crossing(_with_line_coefficients(candidate_knots, ["plant_id", "level"]))
        .groupBy("plant_id", "reading_count")
        .agg(F.expr("avg(height / slope) AS fitted_factor"))
    )


def _with_line_coefficients(knots: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Accumulate the preceding knots into the negative gradient ``height - slope * factor``."""
    preceding_window = preceding_rows_window(partition_cols, ["knot"])
    return knots.withColumns(
        {
            "height": F.col("height")
            + F.zeroifnull(F.sum("lift").over(preceding_window)),
            "slope": F.col("slope")
            + F.zeroifnull(F.sum("bend").over(preceding_window)),
        }
    )


def _first_crossing(knots: DataFrame) -> DataFrame:
    """Per plant and level, return the segment where the negative gradient first falls to the level.

    A row that aggregates a bucket is evaluated at its last knot, after all of its slope changes.
    """
    return (
        knots.filter("height + lift - (slope + bend) * knot <= level")
        .groupBy("plant_id", "level", "reading_count")
        .agg(
            *(
                F.min_by(name, "knot").alias(name)
                for name in ("bucket", "height", "slope")
            )
        )
    )


def clipped_temperature_baseline(
    readings: DataFrame, num_sigmas: int = 3, bucket_micro_c: int = 1000
) -> DataFrame:
    """Estimate each plant's baseline module temperature rise over ambient by sigma clipping.

    Rises are integer microdegrees, so all comparisons are exact. They are aggregated into buckets,
    whose number per plant is bounded by the temperature range. Clipping iterates on the buckets
    until it converges or a bound splits a bucket. Only the latter requires another pass over the
    plant's rises, and it can only happen if the sensor resolution is finer than the bucket width.
    """
    rises = _filter_daytime(readings).selectExpr(
        "plant_id",
        "bigint(rint((module_temp_c - ambient_temp_c) * 1e6)) AS rise",
        "bigint(NULL) AS first_count",
    )
    converged_results = []
    while True:
        # Use offsets from the bucket start so that the sum of squares fits in a long.
        buckets = (
            rises.withColumn("over", F.pmod("rise", bucket_micro_c))
            .groupBy("plant_id", "first_count", F.expr("rise - over AS start"))
            .agg(
                F.expr("min(rise) AS low"),
                F.expr("max(rise) AS high"),
                F.expr("count(*) AS n"),
                F.expr("sum(over) AS total"),
                F.expr("sum(over * over) AS squares"),
            )
        )
        clipped = workspace.checkpoint_dataframe(
            buckets.groupBy("plant_id").applyInArrow(
                _make_sigma_clipper(num_sigmas), to_ddl(_CLIPPED_BASELINE_COLUMNS)
            )
        )
        converged_results.append(
            clipped.filter("settled").drop("settled", "low", "high")
        )
        pending_bounds = clipped.filter("NOT settled")
        if pending_bounds.isEmpty():
            return reduce(DataFrame.union, converged_results)
        rises = workspace.checkpoint_dataframe(
            rises.join(pending_bounds, "plant_id")
            .filter("rise BETWEEN low AND high")
            .selectExpr("plant_id", "rise", "reading_count AS first_count")
        )


def _make_sigma_clipper(num_sigmas: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that sigma-clips a plant's buckets, using Python ints to avoid overflow."""
    output_cols = list(_CLIPPED_BASELINE_COLUMNS)

    def sigma_clip(table: pa.Table) -> pa.Table:
        buckets = table.sort_by("start").to_pydict()
        bucket_mins = buckets["low"]
        bucket_maxes = buckets["high"]
        bucket_sums = [
            (n, n * start + total, (n * start + 2 * total) * start + sum_squares)
            for start, n, total, sum_squares in zip(
                buckets["start"], buckets["n"], buckets["total"], buckets["squares"]
            )
        ]
        prefix_sums = [[0, *accumulate(column)] for column in zip(*bucket_sums)]
        first, stop = 0, len(bucket_mins)
        while True:
            n, total, sum_squares = (
                column[stop] - column[first] for column in prefix_sums
            )
            scaled_variance = n * sum_squares - total * total
            scaled_margin = math.isqrt(num_sigmas**2 * scaled_variance)
            low = -((scaled_margin - total) // n)
            high = (total + scaled_margin) // n
            converged = low <= bucket_mins[first] and bucket_maxes[stop - 1] <= high
            first = bisect_left(bucket_maxes, low, first, stop)
            stop = bisect_right(bucket_mins, high, first, stop)
            if converged or bucket_mins[first] < low or bucket_maxes[stop - 1] > high:
                break
        counts = buckets["first_count"][0] or prefix_sums[0][-1], n
        moments = total / n / 1e6, math.sqrt(scaled_variance) / n / 1e6
        bounds = max(low, bucket_mins[first]), min(high, bucket_maxes[stop - 1])
        row = (buckets["plant_id"][0], *counts, *moments, converged, *bounds)
        return pa.Table.from_pylist([dict(zip(output_cols, row))])

    return sigma_clip


def _filter_daytime(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("lmd_ghi") >= DAYLIGHT_GHI)
