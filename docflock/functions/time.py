"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def utc_hour(timestamp: Column | str) -> Column:
    """Return the start of the UTC hour, as a timestamp."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch (1970-01-01)."""
    return F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month, as a date."""
    return F.trunc(F.date_from_unix_date(utc_day_number(timestamp)), "month")
