"""Small numeric helpers. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def array_median(values: str) -> Column:
    """Return the median of a non-empty array, averaging the middle two if its size is even."""
    sorted_arr = f"sort_array({values})"
    size = f"size({values})"
    return F.expr(
        f"({sorted_arr}[int(({size} - 1) div 2)] + {sorted_arr}[int({size} div 2)]) / 2"
    )


def clamp(value: str, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.expr(f"nvl2({value}, least(greatest({value}, {low}D), {high}D), NULL)")
