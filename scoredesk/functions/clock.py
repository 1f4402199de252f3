"""Timestamp arithmetic in integer microseconds since the epoch.

Nothing here depends on the session time zone, so minutes, hours and days are always UTC.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_epoch_us(timestamp: datetime | str) -> int:
    """Convert a datetime or ISO string to epoch microseconds, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_epoch_us(epoch_us: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=epoch_us)


def seconds_to_us(seconds: float | None) -> int | None:
    """Convert seconds to microseconds, passing None through."""
    return None if seconds is None else round(seconds * SECOND)


def parse_duration_us(text: str) -> int:
    """Parse a duration such as ``7 days`` into microseconds."""
    units = {
        "second": SECOND,
        "minute": MINUTE,
        "hour": HOUR,
        "day": DAY,
        "week": 7 * DAY,
    }
    match = re.fullmatch(rf"\s*([1-9]\d*)\s+({'|'.join(units)})s?\s*", text.lower())
    if match is None:
        raise ValueError(f"expected a duration such as '7 days', got {text!r}")
    return int(match[1]) * units[match[2]]


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a timestamp literal, treating naive values as UTC."""
    return F.timestamp_micros(F.lit(to_epoch_us(timestamp)))


def elapsed_us(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_microseconds(timestamp: Column | str, offset_us: Column | int) -> Column:
    """Add ``offset_us`` microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_us)


def truncating_divide(value: Column, divisor: int) -> Column:
    """Divide an integer column by ``divisor``, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def time_bucket_start(timestamp: Column | str, width_us: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket of width ``width_us``."""
    epoch_us = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_us - F.pmod(epoch_us, F.lit(width_us)))


def time_bucket_index(timestamp: Column | str, width_us: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, counted from the epoch."""
    return truncating_divide(
        F.unix_micros(time_bucket_start(timestamp, width_us)), width_us
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def is_on_days(ts_col: str, days: Iterable[date | str] | None) -> Column:
    """Build a filter for the given UTC days (None for all), using ranges for predicate pushdown."""
    if days is None:
        return F.lit(True)
    predicate = F.lit(False)
    for day in days:
        start = datetime.fromisoformat(str(day))
        end = start + timedelta(days=1)
        predicate |= (F.col(ts_col) >= timestamp_literal(start)) & (
            F.col(ts_col) < timestamp_literal(end)
        )
    return predicate


def parse_interval_seconds(text: Column | str) -> Column:
    """Parse a trigger interval such as ``10 seconds``; null if it is not a positive duration."""
    pattern = r"(?i)\A *([0-9]{1,6}) +(second|minute|hour)s? *\z"
    count = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    unit = F.lower(F.regexp_extract(text, pattern, 2))
    unit_seconds = F.when(unit == "hour", 3600).when(unit == "minute", 60).otherwise(1)
    return F.when(count > 0, count * unit_seconds)
