"""Time arithmetic in UTC that does not depend on the session time zone.

Arguments named ``ts`` are a column name or any SQL expression that evaluates to a timestamp.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
SLOT = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return to_micros(as_utc(dt) - EPOCH)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def shift_time(ts: str, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed offset."""
    return F.expr(f"timestamp_micros(unix_micros({ts}) + {to_micros(offset)})")


def floor_to(ts: str, period: timedelta, offset: timedelta = timedelta(0)) -> Column:
    """Floor ``ts + offset`` to the start of its epoch-aligned period."""
    return F.expr(f"timestamp_micros({_floored_micros(ts, period, offset)})")


def period_number(
    ts: str, period: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the number of periods between the epoch and ``ts + offset``, rounded down."""
    return F.expr(f"{_floored_micros(ts, period, offset)} div {to_micros(period)}")


def utc_date(ts: str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.expr(
        f"date_from_unix_date(int({_floored_micros(ts, DAY)} div {to_micros(DAY)}))"
    )


def hours_into_day(ts: str) -> Column:
    """Return the fractional hours since midnight UTC."""
    return F.expr(f"pmod(unix_micros({ts}), {to_micros(DAY)}) / {to_micros(HOUR)}")


def seconds_between(start_ts: str, end_ts: str) -> Column:
    """Return the fractional seconds from ``start_ts`` to ``end_ts``."""
    return F.expr(f"(unix_micros({end_ts}) - unix_micros({start_ts})) / 1e6")


def _floored_micros(
    ts: str, period: timedelta, offset: timedelta = timedelta(0)
) -> str:
    micros = (
        f"(unix_micros({ts}) + {to_micros(offset)})" if offset else f"unix_micros({ts})"
    )
    return f"({micros} - pmod({micros}, {to_micros(period)}))"
