"""Per-key linear regression, fitted from aggregated cross products.

A standard aggregation computes the sufficient statistics for the normal equations, so a key may
have any number of rows. Only those statistics, a few dozen per key, are sent to the Python solver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    ridge_penalty: float,
    weight: str = "1",
) -> DataFrame:
    """Fit least-squares ``coefficients`` per key, in ``features`` order, with no intercept.

    ``ridge_penalty`` shrinks all but the first coefficient towards 0, so a key with few rows falls
    back on its first feature.
    """
    xtx_exprs = [
        f"sum({weight} * {a} * {b})"
        for a, b in combinations_with_replacement(features, 2)
    ]
    xty_exprs = [f"sum({weight} * {feature} * {target})" for feature in features]
    sums_df = df.groupBy(key).agg(
        F.expr(f"array({', '.join(xtx_exprs + xty_exprs)}) AS sums")
    )
    return sums_df.select(
        key, _make_solver(len(features), ridge_penalty)("sums").alias("coefficients")
    )


def fit_robust_linear(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    ridge_penalty: float,
    tolerance: float,
) -> DataFrame:
    """Fit once, then refit with Huber weights that downweight residuals beyond ``tolerance``."""
    abs_residual = F.abs(F.col(target) - linear_prediction(features))
    weighted_df = df.join(
        fit_linear(df, key, features, target, ridge_penalty), key
    ).withColumn("_weight", tolerance / F.greatest(abs_residual, F.lit(tolerance)))
    return fit_linear(
        weighted_df, key, features, target, ridge_penalty, weight="_weight"
    )


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the prediction as the dot product of the feature columns and ``coefficients``."""
    return F.expr(
        " + ".join(f"coefficients[{i}] * {name}" for i, name in enumerate(features))
    )


def _make_solver(num_features: int, ridge_penalty: float):
    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        stats = np.stack(sums.to_numpy())
        row_idx, col_idx = np.triu_indices(num_features)
        xtx = np.zeros((len(stats), num_features, num_features))
        xtx[:, row_idx, col_idx] = xtx[:, col_idx, row_idx] = stats[:, :-num_features]
        xtx += np.diag([0.0] + [ridge_penalty] * (num_features - 1))
        coefficients = (
            np.linalg.pinv(xtx, hermitian=True) @ stats[:, -num_features:, None]
        )
        return pd.Series(list(coefficients[:, :, 0]))

    return solve
