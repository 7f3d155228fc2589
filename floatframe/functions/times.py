"""Arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_micros`` all convert through the session time zone, which shifts times
that fall in a daylight-saving gap. These helpers avoid that by using only casts and intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, expr, floor, lit, trunc, unix_micros

DateTimeLike = dt.datetime | dt.date | str

EPOCH = dt.date(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_now() -> dt.datetime:
    return as_utc(dt.datetime.now(dt.UTC))


def as_utc(value: DateTimeLike) -> dt.datetime:
    """Convert a datetime, a date (as midnight) or an ISO string to a naive UTC datetime."""
    parsed = dt.datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    return parsed.astimezone(dt.UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def timestamp_literal(value: DateTimeLike) -> Column:
    """Build a timestamp literal that supports Parquet predicate pushdown."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def end_of_day_exclusive(day: dt.date) -> Column:
    """Return the start of the day after ``day``."""
    return date_add(lit(day.isoformat()), 1).cast("timestamp_ntz")


def truncate_to_day(time_col: str = "measurement_date") -> Column:
    return col(time_col).cast("date")


def truncate_to_month(time_col: str = "measurement_date") -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(time_col), "month")


def epoch_hours(time_col: str = "measurement_date") -> Column:
    """Return whole hours since the Unix epoch, used as a bucketing key for long time series."""
    return floor((col(time_col) - timestamp_literal(EPOCH)).cast("long") / 3600)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(time_col: str = "measurement_date") -> Column:
    return micros_between(timestamp_literal(EPOCH), col(time_col))


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_DAY


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp, such as a file's modification time, to a UTC ``timestamp_ntz``."""
    return timestamp_literal(EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        timestamp
    )
