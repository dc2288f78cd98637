"""Strict, error-free parsing of load times held as text or numbers.

Every parser returns NULL for text it cannot read, including impossible dates, and never
raises, so one bad value cannot fail a whole aggregate under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
COMPACT_DATE = r"^\d{8}\z"
DOTTED_MINUTES = r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}\z"


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def iso_seconds_utc(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a UTC instant."""
    return F.when(
        text.rlike(ISO_SECONDS),
        F.try_make_timestamp(
            _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
            _int(text, 12, 2), _int(text, 15, 2), _int(text, 18, 2).cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )


def compact_date_utc(text: Column) -> Column:
    """'yyyyMMdd' read as midnight UTC of that date."""
    return F.when(
        text.rlike(COMPACT_DATE),
        F.try_make_timestamp(
            _int(text, 1, 4), _int(text, 5, 2), _int(text, 7, 2),
            F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"),
        ),
    )


def load_text_to_timestamp(text: Column) -> Column:
    """A text load time: 'yyyy-MM-dd HH:mm:ss', else 'yyyyMMdd' at midnight, else NULL (UTC)."""
    return F.coalesce(iso_seconds_utc(text), compact_date_utc(text))


def date_number_to_timestamp(number: Column) -> Column:
    """An integer yyyyMMdd as midnight UTC of that date, NULL if it is not a valid date."""
    return compact_date_utc(number.cast("long").cast("string"))


def task_text_to_timestamp_ntz(text: Column) -> Column:
    """A task time without zone: 'yyyy-MM-dd HH:mm:ss', else 'dd.MM.yyyy HH:mm', else NULL."""
    iso = F.when(
        text.rlike(ISO_SECONDS),
        F.try_make_timestamp_ntz(
            _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
            _int(text, 12, 2), _int(text, 15, 2), _int(text, 18, 2).cast("decimal(16,6)"),
        ),
    )
    dotted = F.when(
        text.rlike(DOTTED_MINUTES),
        F.try_make_timestamp_ntz(
            _int(text, 7, 4), _int(text, 4, 2), _int(text, 1, 2),
            _int(text, 12, 2), _int(text, 15, 2), F.lit(0).cast("decimal(16,6)"),
        ),
    )
    return F.coalesce(iso, dotted)
