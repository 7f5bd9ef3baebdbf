"""Column expressions shared by the jobs: dates, safe arithmetic, text, statistics."""

from mercata.functions.dates import (
    followup_complete,
    month_diff,
    month_start,
    parse_month_end,
    utc_date,
    whole_days_between,
)
from mercata.functions.numeric import growth_pct, round_half_away, safe_div
from mercata.functions.text import extract_numbers, has_text

__all__ = [
    "extract_numbers",
    "followup_complete",
    "growth_pct",
    "has_text",
    "month_diff",
    "month_start",
    "parse_month_end",
    "round_half_away",
    "safe_div",
    "utc_date",
    "whole_days_between",
]
