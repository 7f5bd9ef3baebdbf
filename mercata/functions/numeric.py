"""Safe arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercata.functions.dates import month_diff


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator, denominator) -> Column:
    """Division that is NULL for a zero or NULL denominator (ANSI ``/`` would throw)."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_away(value, scale: int = 2) -> Column:
    """Round to ``scale`` places, halves away from zero; NULL stays NULL."""
    return F.round(_col(value), scale)


def growth_pct(current, previous, period, previous_period) -> Column:
    """Period-over-period growth in percent, rounded to 2 places.

    NULL unless the previous value exists and the previous period is exactly one
    calendar month earlier; NULL when the previous value is 0.
    """
    current, previous = _col(current), _col(previous)
    consecutive = month_diff(period, previous_period) == 1
    change = safe_div(current - previous, previous) * 100
    return F.when(previous.isNotNull() & consecutive, F.round(change, 2))
