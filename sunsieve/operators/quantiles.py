"""Exact quantiles per key, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.functions import literals
from sunsieve.operators.ordered import running_sum
from sunsieve.operators.skew import apply_by_group_size


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: float,
) -> DataFrame:
    """Return one row per key with ``value_count`` and one column per named quantile.

    Quantiles interpolate linearly between the sorted values. The built-in ``percentile`` collects
    a group's distinct values in one task, so skewed groups use :func:`quantiles_by_rank` instead.
    """

    def aggregate_with_percentile(unskewed_df: DataFrame) -> DataFrame:
        percentiles = F.percentile(value_col, list(quantiles.values()))
        quantile_cols = (percentiles[i].alias(name) for i, name in enumerate(quantiles))
        return unskewed_df.groupBy(*keys).agg(
            F.count("*").alias("value_count"), *quantile_cols
        )

    def aggregate_by_rank(skewed_df: DataFrame) -> DataFrame:
        return quantiles_by_rank(skewed_df, keys, value_col, quantiles, bucket_width)

    return apply_by_group_size(df, keys, aggregate_with_percentile, aggregate_by_rank)


def quantiles_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: float,
) -> DataFrame:
    """Compute the same result as :func:`exact_quantiles` by ranking values within buckets.

    ``bucket_width`` only controls how the work is partitioned and does not affect the result.
    """
    value_counts_df = (
        df.groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn("bucket", F.floor(F.col("value") / bucket_width))
    )
    ranked_df = running_sum(value_counts_df, keys, "bucket", ["value"], "copies")

    def value_at_rank_sql(rank: str) -> str:
        return f"max(value) FILTER (WHERE sum_before <= {rank})"

    quantile_cols = []
    for name, quantile in quantiles.items():
        position = f"({literals.double(quantile)} * (sum_of_all - 1))"
        low = value_at_rank_sql(f"floor({position})")
        high = value_at_rank_sql(f"ceil({position})")
        quantile_cols.append(
            F.expr(f"{low} + ({high} - {low}) * ({position} % 1) AS {name}")
        )
    return (
        ranked_df.groupBy(*keys, "sum_of_all")
        .agg(*quantile_cols)
        .withColumnRenamed("sum_of_all", "value_count")
    )
