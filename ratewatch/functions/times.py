"""Turning user-supplied times into exact, time-zone-free values and literals."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = datetime | date | str | int | float


def to_epoch_micros(value: TimeLike) -> int:
    """Epoch microseconds of a time given as a datetime (naive means UTC), an ISO
    string (no offset means UTC), a date (its UTC midnight), or epoch seconds."""
    if isinstance(value, bool):
        raise TypeError("a time cannot be a bool")
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, date):
        return (value - date(1970, 1, 1)).days * 86400 * 1_000_000
    raise TypeError(f"cannot read a time from {value!r}")


def to_epoch_seconds(value: TimeLike) -> int:
    """Whole epoch seconds at or below the given time."""
    return to_epoch_micros(value) // 1_000_000


def ts_lit(value: TimeLike) -> Column:
    """A TIMESTAMP literal for an exact instant, independent of time zones."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def to_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)
