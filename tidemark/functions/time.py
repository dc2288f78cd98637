"""Exact time arithmetic that does not depend on the session time zone.

Elapsed time is the difference of epoch microseconds, so a 23-hour DST day counts as 23
hours. Day boundaries are UTC midnights, computed from epoch microseconds as well, so a
session configured for another zone still grades by UTC days.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600 * US_PER_SECOND
US_PER_DAY = 86_400 * US_PER_SECOND


def instant_micros(text: str) -> int:
    """Epoch microseconds of a 'yyyy-MM-dd[ HH:mm:ss[.ffffff]]' text read as UTC."""
    value = _dt.datetime.fromisoformat(text.strip())
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    seconds = calendar.timegm(value.timetuple())
    return seconds * US_PER_SECOND + value.microsecond


def instant(text: str | None) -> Column:
    """A UTC instant literal; None means the current time of the query."""
    if text is None:
        return F.current_timestamp()
    return F.timestamp_micros(F.lit(instant_micros(text)))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp (floor, exact)."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(ts: Column) -> Column:
    """The timestamp truncated to midnight UTC."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_DAY)))


def date_midnight(d: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(US_PER_DAY))


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return (F.pmod(F.unix_micros(ts), F.lit(US_PER_DAY)) / F.lit(US_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def elapsed_us(later: Column, earlier: Column) -> Column:
    """Elapsed microseconds from earlier to later; negative when later is before earlier."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_days(us: Column) -> Column:
    """Whole days in a microsecond span, rounded toward zero."""
    sign = F.signum(us).cast("long")
    magnitude = F.abs(us)
    return sign * ((magnitude - F.pmod(magnitude, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("long")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from one date to another (later minus earlier)."""
    return F.datediff(later, earlier)


def utc_weekday(ts: Column) -> Column:
    """UTC weekday of a timestamp with Sunday = 0 ... Saturday = 6."""
    return F.pmod(utc_day_number(ts) + F.lit(4), F.lit(7))
