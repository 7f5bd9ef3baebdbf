"""Date and time column expressions.

All of them are independent of the session time zone: dates are derived from
epoch micro-/seconds, so a job gives the same UTC dates wherever it runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86_400).cast("int"))


def month_start(d) -> Column:
    """First day of the month of a date (stays a DATE)."""
    return F.trunc(_col(d), "month")


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    23 hours late is 0 and 25 hours early is -1; NULL when either side is NULL.
    Counting midnights (``datediff``) would be wrong here.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (micros / F.lit(_MICROS_PER_DAY)).cast("long")


def month_diff(later, earlier) -> Column:
    """Calendar-month difference: boundaries crossed, 31 Jan -> 1 Feb is 1."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("long")


def followup_complete(cohort_month, months: int, cutoff: _dt.date) -> Column:
    """True when the whole month ``months`` after the cohort month ends by ``cutoff``."""
    return F.last_day(F.add_months(_col(cohort_month), months)) <= F.lit(cutoff)


def parse_month_end(value) -> _dt.date:
    """Parse a cutoff and refuse anything that is not the last day of a month."""
    if isinstance(value, _dt.datetime):
        raise ValueError(f"cutoff must be a date, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        day = value
    else:
        try:
            day = _dt.date.fromisoformat(str(value))
        except ValueError as exc:
            raise ValueError(f"cutoff must be a YYYY-MM-DD date: {value!r}") from exc
    if (day + _dt.timedelta(days=1)).month == day.month:
        raise ValueError(f"cutoff must be the last day of a month: {day.isoformat()}")
    return day


def parse_date(value) -> _dt.date:
    """Parse a date parameter given as a date or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def first_of_month(day: _dt.date) -> _dt.date:
    return day.replace(day=1)
