"""Exact, mergeable means of decimal measurements, rounded half to even.

Floating-point sums are order-dependent, so a mean that lies on a rounding tie, as 45.25 does for
45.2 and 45.3, could round either way between runs. Here each value is treated as its shortest
decimal representation and summed in two exact parts: a fixed-point long in ten-thousandths, which
covers normal sensor precision, and any remainder as a decimal with up to 28 places.

The functions take SQL expressions and return SQL expressions.
"""

from __future__ import annotations

FIXED_POINT_DIGITS = 4
_FIXED_POINT_SCALE = 10**FIXED_POINT_DIGITS


def to_fixed_point(value: str) -> str:
    """Convert a value to a fixed-point long, rounded to the nearest ten-thousandth."""
    return f"bigint(rint({value} * {_FIXED_POINT_SCALE}))"


def fixed_point_remainder(value: str) -> str:
    """Return the remainder from :func:`to_fixed_point` in ten-thousandths, or null if exact."""
    exact = f"cast({value} AS decimal(32, 28)) * {_FIXED_POINT_SCALE}BD"
    return f"""
        CASE WHEN {to_fixed_point(value)} / {_FIXED_POINT_SCALE} <> {value}
        THEN cast({exact} - cast({to_fixed_point(value)} AS decimal(9, 0)) AS decimal(38, 24)) END"""


def mean(fixed_point_sum: str, remainder_sum: str, count: str, digits: int) -> str:
    """Compute the mean, rounded half to even to ``digits`` decimal places.

    The inputs are the sums of :func:`to_fixed_point` and :func:`fixed_point_remainder`.
    """
    if not 0 <= digits <= FIXED_POINT_DIGITS:
        raise ValueError(f"digits must lie between 0 and {FIXED_POINT_DIGITS}")
    # The total in half fixed-point units determines the result; finer digits only rule out a tie.
    divisor = f"({count} * {10 ** (FIXED_POINT_DIGITS - digits)})"
    doubled = f"(cast({remainder_sum} AS decimal(36, 24)) * 2BD)"
    numerator = (
        f"(2 * {fixed_point_sum} + coalesce(bigint(floor({doubled})), 0) + {divisor})"
    )
    half_up = f"(({numerator} - pmod({numerator}, 2 * {divisor})) div (2 * {divisor}))"
    odd_tie = f"pmod({numerator}, 4 * {divisor}) = 2 * {divisor} AND {doubled} <=> floor({doubled})"
    return f"({half_up} - int({odd_tie})) / {10**digits}"
