"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
# Epoch milliseconds of 0001-01-01 and 10000-01-01: the representable date range.
MIN_DATE_MS = -62_135_596_800_000
END_DATE_MS = 253_402_300_800_000


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; NULL when NULL or outside years 1-9999."""
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    return F.when((ms >= MIN_DATE_MS) & (ms < END_DATE_MS), F.date_from_unix_date(days))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(US_PER_DAY))


def date_lit(value) -> Column:
    """A date literal from a ``date``, an ISO string, or the current date for None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def timestamp_lit(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO string; naive values are UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def month_boundaries(start: Column, end: Column) -> Column:
    """Month boundaries crossed from start to end (31 Jan to 1 Feb is 1)."""
    return (
        (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    ).cast("long")


def newest_instant(rows: DataFrame, column: str) -> dt.datetime | None:
    """The greatest timestamp of ``column``, in UTC whatever the time zone of this process."""
    micros = rows.agg(F.max(F.unix_micros(column))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
