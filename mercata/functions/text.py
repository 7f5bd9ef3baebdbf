"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) makes \S Unicode aware, so tab, no-break space and other
# Unicode white space all count as blank.
_NON_BLANK = r"(?U)\S"

# ISO dates (dddd-dd-dd) are removed before numbers are read from commentary.
ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"

# A number: optional ASCII minus directly before the digits, optional
# comma-grouped thousands, optional decimal part.
NUMBER_PATTERN = r"-?\d+(?:,\d{3})*(?:\.\d+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c) -> Column:
    """True when the value is non-NULL and holds a non-white-space character."""
    c = _col(c)
    return c.isNotNull() & c.rlike(_NON_BLANK)


def extract_numbers(c) -> Column:
    """All numbers written in a text, left to right, as doubles.

    ISO dates are removed first so that 2018-07-01 does not read as 2018, -07,
    -01.  Thousands commas are dropped.  NULL text gives NULL.
    """
    stripped = F.regexp_replace(_col(c), ISO_DATE_PATTERN, "")
    found = F.regexp_extract_all(stripped, F.lit(NUMBER_PATTERN), 0)
    return F.transform(found, lambda s: F.regexp_replace(s, ",", "").cast("double"))
