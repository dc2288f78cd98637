"""Freshness policy: cadence codes, their age limits and the site-specific exceptions.

Codes are stored in the registry's `periodicl` column. All letters are Cyrillic except the
Latin X, which marks a table that is listed but not graded. Codes compare exactly: a
trailing blank, another case or a look-alike letter makes an unknown code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400

# Age limit in seconds of every cadence code that has one (OK when younger, strictly).
AGE_LIMIT_SECONDS = {
    "5МИН": 300,
    "10МИН": 600,
    "20МИН": 1_200,
    "ЧС": 3_600,
    "ЕЖ": DAY_SECONDS,
    "РД": DAY_SECONDS,
    "ДН": 14 * DAY_SECONDS,
    "МС": 30 * DAY_SECONDS,
    "КВ": 90 * DAY_SECONDS,
    "ПГ": 180 * DAY_SECONDS,
    "ГД": 365 * DAY_SECONDS,
    "ПН": 7 * DAY_SECONDS,
    "ВТ": 7 * DAY_SECONDS,
    "СР": 7 * DAY_SECONDS,
    "ЧТ": 7 * DAY_SECONDS,
    "ПТ": 7 * DAY_SECONDS,
    "СБ": 7 * DAY_SECONDS,
    "ВС": 7 * DAY_SECONDS,
}

# Russian weekday names of the calendar's dow_name column and their weekly cadence codes,
# Monday first.
WEEKDAY_CODES = {
    "Понедельник": "ПН",
    "Вторник": "ВТ",
    "Среда": "СР",
    "Четверг": "ЧТ",
    "Пятница": "ПТ",
    "Суббота": "СБ",
    "Воскресенье": "ВС",
}

WEEKLY_CODES = tuple(WEEKDAY_CODES.values())
MONTHLY_CODE = "МС"
WORKDAY_CODE = "РД"
UNGRADED_CODE = "X"
# Cyrillic capital Ha (U+0425): looks like the Latin X but is an unknown code.
LOOKALIKE_UNGRADED = "Х"
KNOWN_CODES = tuple(AGE_LIMIT_SECONDS) + (UNGRADED_CODE,)

# Flows whose monthly tables get a grace period up to the 26th of the next month.
DEFAULT_MONTHLY_GRACE_FLOWS = ("RST.022.A", "MSH.008.A")
# Table passed on Sundays and Mondays whatever its age.
DEFAULT_EXEMPT_TABLE = "currency_rate"
# Weekdays of the exemption, Sunday = 0.
DEFAULT_EXEMPT_WEEKDAYS = (0, 1)

OK, WARNING, UNGRADED = "OK", "WARNING", "X"
MONTHLY_GRACE_DAYS = 30
WEEKLY_GRACE_DAYS = 7


@dataclass(frozen=True)
class Policy:
    """Grading policy. The defaults reproduce the freshness report's built-in rules."""

    age_limit_seconds: dict = field(default_factory=lambda: dict(AGE_LIMIT_SECONDS))
    monthly_grace_flows: tuple = DEFAULT_MONTHLY_GRACE_FLOWS
    exempt_tables: tuple = (DEFAULT_EXEMPT_TABLE,)
    exempt_weekdays: tuple = DEFAULT_EXEMPT_WEEKDAYS
    # 'shared': one deadline per weekly code, set by its stalest table; 'table': per table.
    weekly_scope: str = "shared"


DEFAULT_POLICY = Policy()


def limit_us(code: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Age limit in microseconds of a cadence code; NULL for X and unknown codes."""
    pairs = []
    for key, seconds in policy.age_limit_seconds.items():
        pairs += [F.lit(key), F.lit(int(seconds) * 1_000_000)]
    return F.try_element_at(F.create_map(*pairs), code)


def weekday_code(dow_name: Column) -> Column:
    """Weekly cadence code of a Russian weekday name; NULL for any other value."""
    pairs = []
    for name, code in WEEKDAY_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), dow_name)
